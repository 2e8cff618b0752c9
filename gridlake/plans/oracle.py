"""Reference SQL (DuckDB dialect) stating what the main queries return.

The statements in ``sql/`` read the input tables by name. Shared relations
(typed demand, both silver tables, the fact and the daily rollup) are prepended as common table expressions, so each report file holds
only its own logic. They serve as an independent statement of each query's
result for tests. Some also read the calendar as a table named ``dim_date``.
"""

from __future__ import annotations

from importlib import resources

# Shared relations in dependency order.
BASE_RELATIONS = [
    "valid_demand", "silver_demand", "silver_carbon", "fct_demand_halfhourly", "agg_daily_carbon",
]

# Query name -> statement file, where the two differ.
QUERY_FILES = {
    "build_silver_demand": "silver_demand",
    "build_silver_carbon": "silver_carbon",
    "build_fct_demand_halfhourly": "fct_demand_halfhourly",
    "build_agg_daily_carbon": "agg_daily_carbon",
}

# Queries that return silver demand of other rows than all landings -> those rows.
SILVER_OVER = {
    "withdraw_demand_landing": "(select * from valid_demand where target_date <> date '2024-04-11')",
    "load_demand_archive": """(
        select * from valid_demand union all by name
        select * from demand_archive where "SETTLEMENT_DATE" is not null and "SETTLEMENT_PERIOD" between 1 and 48)""",
}


def statement(name: str) -> str:
    return resources.files("gridlake.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    files = sorted(p.name[:-4] for p in resources.files("gridlake.plans").joinpath("sql").iterdir() if p.name.endswith(".sql"))
    names = [n for n in files if n not in BASE_RELATIONS]
    return sorted(names + list(QUERY_FILES) + list(SILVER_OVER))


def oracle_sql(name: str) -> str:
    """A complete DuckDB statement for query ``name``."""
    body_name = "silver_demand" if name in SILVER_OVER else QUERY_FILES.get(name, name)
    text = statement(body_name).replace("from valid_demand", f"from {SILVER_OVER.get(name, 'valid_demand')}")
    body = f"select * from (\n{text}\n)"
    bases = BASE_RELATIONS[: BASE_RELATIONS.index(body_name)] if body_name in BASE_RELATIONS else BASE_RELATIONS
    ctes: list[str] = []
    for base in reversed(bases):  # only those that the statement, or a relation it uses, reads
        if any(base in text for text in [body, *ctes]):
            ctes.insert(0, f"{base} as (\n{statement(base)}\n)")
    return ("with " + ",\n".join(ctes) + "\n" if ctes else "") + body


def needs_calendar(name: str) -> bool:
    """Whether the statement reads ``dim_date``."""
    return "dim_date" in oracle_sql(name)
