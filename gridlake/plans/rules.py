"""The warehouse's declared quality rules, as data.

Every column of every silver and gold table must be filled; keys must be
unique; coded values must come from their lists; every fact date must exist in
the calendar. A failed rule on a silver table marks the gold table built from
it as blocked.
"""

from __future__ import annotations

from gridlake.operators.quality import Rule
from gridlake.plans.gold import AGG_DAILY_CARBON_COLUMNS, DIM_DATE_COLUMNS, FCT_COLUMNS
from gridlake.schemas import CARBON_BANDS, PERIOD_HI, PERIOD_LO, SILVER_CARBON, SILVER_DEMAND

SILVER_DEMAND_MODEL = "silver_demand"
SILVER_CARBON_MODEL = "silver_carbon_intensity"

# Which gold tables each model feeds.
DOWNSTREAM = {
    SILVER_DEMAND_MODEL: ("fct_demand_halfhourly",),
    SILVER_CARBON_MODEL: ("agg_daily_carbon",),
    "dim_date": ("fct_demand_halfhourly", "agg_daily_carbon"),
}

TABLE_COLUMNS = {
    SILVER_DEMAND_MODEL: [f.name for f in SILVER_DEMAND.fields],
    SILVER_CARBON_MODEL: [f.name for f in SILVER_CARBON.fields],
    "dim_date": DIM_DATE_COLUMNS,
    "fct_demand_halfhourly": FCT_COLUMNS,
    "agg_daily_carbon": AGG_DAILY_CARBON_COLUMNS,
}


def _rule(model, check, columns, **kw) -> Rule:
    return Rule(model, check, tuple(columns), blocks=DOWNSTREAM.get(model, ()), **kw)


def warehouse_rules() -> list[Rule]:
    rules = [
        _rule(model, "not_null", [c]) for model, cols in TABLE_COLUMNS.items() for c in cols
    ]
    rules += [
        _rule(SILVER_DEMAND_MODEL, "accepted_values", ["settlement_period"], values=tuple(range(PERIOD_LO, PERIOD_HI + 1))),
        _rule(SILVER_DEMAND_MODEL, "unique_combination", ["zone_id", "settlement_date", "settlement_period"]),
        _rule(SILVER_CARBON_MODEL, "accepted_values", ["index"], values=tuple(CARBON_BANDS)),
        _rule(SILVER_CARBON_MODEL, "unique_combination", ["zone_id", "from_ts"]),
        _rule("dim_date", "unique", ["date_key"]),
        _rule("dim_date", "unique", ["full_date"]),
        _rule("dim_date", "accepted_values", ["month"], values=tuple(range(1, 13))),
        _rule("dim_date", "accepted_values", ["quarter"], values=(1, 2, 3, 4)),
        _rule("dim_date", "accepted_values", ["day_of_week"], values=tuple(range(1, 8))),
        _rule("fct_demand_halfhourly", "relationships", ["date_key"], parent=("dim_date", "date_key")),
        _rule("agg_daily_carbon", "unique_combination", ["zone_id", "date_key"]),
        _rule("agg_daily_carbon", "unique_combination", ["zone_id", "full_date"]),
    ]
    return rules
