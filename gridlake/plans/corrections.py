"""Changes to a warehouse that is already built: late landings, older archives and withdrawn landings.

Every change can be stopped at any point and run again. Silver rows carry the landing day they came
from, so what is still to do follows from the stored tables, and gold months know which silver data
they were made from.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.dates import as_date
from gridlake.plans import silver
from gridlake.plans.warehouse import (
    LOAD,
    Warehouse,
    build_agg_daily_carbon,
    build_dim_date,
    build_fct,
    quarantine_and_type,
    quarantine_schema,
    read_silver_carbon,
    read_silver_demand,
    store_rejects,
)
from gridlake.schemas import CALENDAR_START, DEMAND_KEY, DEMAND_RAW
from gridlake.sources import storage

ARCHIVE = "archive"


def _unchanged(counts: dict[str, int]) -> list[str]:
    return [month for month, n in counts.items() if n == 0]


def merge_demand_rows(spark: SparkSession, wh: Warehouse, bronze: DataFrame, load: str) -> dict[str, int]:
    """Quarantine rejects and merge the rest so that each key keeps its best row; changed keys by month."""
    source = quarantine_and_type(bronze, wh, load)
    return storage.merge_changes(spark, wh.silver_demand, source, silver.DEMAND_ORDER, silver.SILVER_DEMAND_COLUMNS)


def _month_counts(table_name: str, rows: DataFrame, day: str, changed: dict[str, int]) -> DataFrame:
    """Rows of a gold table by month, with the silver keys that changed in it."""
    changes = rows.sparkSession.createDataFrame([(int(m), n) for m, n in changed.items()], "key int, changed_keys bigint")
    months = rows.groupBy(F.trunc(day, "month").alias("month")).agg(F.count("*").alias("n_rows"))
    joined = months.join(changes, storage.month_partition("month")() == F.col("key"), "left")
    count = F.coalesce("changed_keys", F.lit(0))
    return joined.select(
        F.lit(table_name).alias("table_name"), "month", "n_rows", count.alias("changed_keys"), (count > 0).alias("rewritten")
    )


def refresh_changed_months(
    spark: SparkSession, wh: Warehouse, bronze_demand: DataFrame, bronze_carbon: DataFrame, calendar_end=None
) -> DataFrame:
    """Merge late landings of both feeds into silver, then rewrite the gold months they changed.

    A key keeps whichever row, stored or new, ranks first. Returns one row for each month of both
    gold tables: (table_name, month, n_rows, changed_keys, rewritten). After a stop between silver
    and gold, another run still rewrites the months, though it finds no changed key to count.
    """
    demand = merge_demand_rows(spark, wh, bronze_demand, "landings")
    carbon = storage.merge_changes(
        spark, wh.silver_carbon, silver.silver_carbon(bronze_carbon), silver.CARBON_ORDER, silver.SILVER_CARBON_COLUMNS
    )
    calendar = build_dim_date(spark, wh, CALENDAR_START, calendar_end)
    fact = build_fct(spark, wh, calendar, changed_only=True, same=_unchanged(demand))
    daily = build_agg_daily_carbon(spark, wh, calendar, changed_only=True, same=_unchanged(carbon))
    return _month_counts("fct_demand_halfhourly", fact, "settlement_date", demand).unionByName(
        _month_counts("agg_daily_carbon", daily, "full_date", carbon)
    )


def _rebuild_fact(spark: SparkSession, wh: Warehouse, calendar_end, same: Collection[str] = ()) -> None:
    build_fct(spark, wh, build_dim_date(spark, wh, CALENDAR_START, calendar_end), changed_only=True, same=same)


def load_demand_archive(spark: SparkSession, wh: Warehouse, archive: DataFrame, calendar_end=None) -> DataFrame:
    """Load older landings, stored with other types and fewer columns, and return stored silver demand.

    The rows take the raw zone's types and are kept there, in a table of their own. An archive row
    replaces a stored one only if it ranks higher, and then as a whole: columns the archive lacks
    become null. Loading the archive before or after other landings gives the same table.
    """
    rows = storage.sync_schema(archive, DEMAND_RAW)
    storage.replace_groups(spark, wh.raw_demand_archive, DEMAND_RAW, rows, ["zone_id", "target_date"], F.col("target_date"))
    landed = storage.read(spark, wh.raw_demand_archive, DEMAND_RAW)
    changed = merge_demand_rows(spark, wh, silver.bronze_demand(landed), ARCHIVE)
    _rebuild_fact(spark, wh, calendar_end, _unchanged(changed))
    return read_silver_demand(spark, wh)


def _without(spark: SparkSession, path: str, days: Collection[str]) -> DataFrame:
    """The landings of a raw zone but those of some days, whose files aren't read."""
    version = storage.current(spark, path)
    return storage.read(spark, path, DEMAND_RAW, [p for p in (version.partitions if version else {}) if p not in days])


def withdraw_demand_landings(spark: SparkSession, wh: Warehouse, days: Collection, calendar_end=None) -> DataFrame:
    """Undo the demand landings of these days as if they had never been made; returns stored silver demand.

    Only keys whose stored row came from a withdrawn landing can change. Each takes its best row among
    the landings that remain, or disappears if there is none. The landings also leave the raw zone and
    the quarantine table, and the fact's months that changed are rewritten. Days that never landed, or
    are withdrawn already, change nothing.
    """
    names = {as_date(d).isoformat() for d in days}
    gone = [F.lit(as_date(d)) for d in names]
    remaining = _without(spark, wh.raw_demand, names).unionByName(_without(spark, wh.raw_demand_archive, names))
    table = wh.silver_demand
    lost = storage.read_table(spark, table).where(F.col(silver.LANDING_DATE).isin(gone)).select(*DEMAND_KEY).persist()
    if names and not lost.isEmpty():
        candidates = silver.conform_demand(silver.bronze_demand(remaining)).join(lost, DEMAND_KEY, "left_semi")
        best = silver.dedup_demand(candidates)
        storage.replace_groups(spark, table.path, table.schema, best, DEMAND_KEY, table.partition_value(), lost)
    lost.unpersist()
    for path in (wh.raw_demand, wh.raw_demand_archive):
        storage.drop_partitions(spark, path, list(names))
    rejected = storage.read(spark, wh.quarantine_demand, quarantine_schema(DEMAND_RAW))
    groups = rejected.where(F.col("target_date").isin(gone)).select("zone_id", "target_date", LOAD).distinct()
    if names and not groups.isEmpty():
        storage.replace_groups(
            spark, wh.quarantine_demand, rejected.schema, rejected.limit(0), groups.columns,
            storage.month_partition("target_date")(), groups,
        )
    _rebuild_fact(spark, wh, calendar_end)
    return read_silver_demand(spark, wh)


def repair_carbon_readings(spark: SparkSession, wh: Warehouse, bronze: DataFrame, load: str, calendar_end=None) -> DataFrame:
    """Load carbon readings whose interval text may be malformed; returns stored silver carbon.

    Interval bounds are read however they are written, and one that is missing follows from the other.
    Readings that still cannot enter go to the quarantine table, unchanged and with a reason.
    """
    repaired = silver.repaired_carbon(bronze)
    rejected = repaired.where(F.col("reason").isNotNull()).select(*bronze.columns, "reason")
    store_rejects(bronze, rejected, wh.quarantine_carbon, load)
    source = silver.dedup_carbon(silver.carbon_columns(repaired.where(F.col("reason").isNull()), "from_ts", "to_ts"))
    changed = storage.merge_changes(spark, wh.silver_carbon, source, silver.CARBON_ORDER, silver.SILVER_CARBON_COLUMNS)
    calendar = build_dim_date(spark, wh, CALENDAR_START, calendar_end)
    build_agg_daily_carbon(spark, wh, calendar, changed_only=True, same=_unchanged(changed))
    return read_silver_carbon(spark, wh)
