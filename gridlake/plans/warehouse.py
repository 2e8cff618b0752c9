"""The stored warehouse: where each layer lives and the steps that build it.

A warehouse is one folder::

    raw/demand, raw/carbon          day-partitioned raw zone (by target_date)
    raw/demand_archive              older landings, loaded from another table
    silver/silver_demand            keyed, partitioned by settlement month
    silver/silver_carbon_intensity  keyed, partitioned by interval month
    silver/quarantine_demand, silver/quarantine_carbon
                                    rows silver could not take, with a reason
    silver/demand_history           every version of each half-hour's figures
    gold/dim_date, gold/fct_demand_halfhourly, gold/agg_daily_carbon
    quality/quality_report, quality/run_log
    logs/payload_status             one row per fetched payload

Silver is merged by key; gold is rebuilt in full. Every table is stored as
``gridlake.sources.storage`` describes, and readers see whole versions only. The
calendar ends today unless a job is told otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.functions.dates import as_date
from gridlake.operators.joins import join_calendar
from gridlake.plans import gold, silver
from gridlake.schemas import CALENDAR_START, CARBON_RAW, DEMAND_RAW
from gridlake.sources import storage
from gridlake.sources.tables import read_table


@dataclass(frozen=True)
class Warehouse:
    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw_demand(self) -> str:
        return self.path("raw", "demand")

    @property
    def raw_carbon(self) -> str:
        return self.path("raw", "carbon")

    @property
    def silver_demand(self) -> storage.KeyedTable:
        return silver.silver_demand_table(self.path("silver", "silver_demand"))

    @property
    def silver_carbon(self) -> storage.KeyedTable:
        return silver.silver_carbon_table(self.path("silver", "silver_carbon_intensity"))

    @property
    def raw_demand_archive(self) -> str:
        return self.path("raw", "demand_archive")

    @property
    def quarantine_demand(self) -> str:
        return self.path("silver", "quarantine_demand")

    @property
    def quarantine_carbon(self) -> str:
        return self.path("silver", "quarantine_carbon")

    @property
    def demand_history(self) -> str:
        return self.path("silver", "demand_history")

    def gold(self, name: str) -> str:
        return self.path("gold", name)

    @property
    def quality_report(self) -> str:
        return self.path("quality", "quality_report")

    @property
    def run_log(self) -> str:
        return self.path("quality", "run_log")

    @property
    def payload_status(self) -> str:
        return self.path("logs", "payload_status")


# ---------------------------------------------------------------- silver steps


LOAD = "_load"
LANDINGS = "landings"


def quarantine_schema(raw: T.StructType) -> T.StructType:
    """A feed's raw columns, the reason, and the load the row came with."""
    return T.StructType(raw.fields + [T.StructField("reason", T.StringType()), T.StructField(LOAD, T.StringType())])


def store_rejects(bronze: DataFrame, rejected: DataFrame, path: str, load: str = LANDINGS) -> DataFrame:
    """Store rejected rows of ``bronze``, which has their raw columns, partitioned by landing month.

    ``load`` names where the rows come from, such as a micro-batch. What the same load had stored for
    the zone-days in ``bronze`` is replaced: a corrected landing or a replay leaves nothing behind,
    and equal rows of different loads all stay. Returns the rejected rows as stored.
    """
    group = ["zone_id", "target_date", LOAD]
    return storage.replace_groups(
        bronze.sparkSession, path, quarantine_schema(bronze.schema), rejected.withColumn(LOAD, F.lit(load)), group,
        storage.month_partition("target_date")(), bronze.withColumn(LOAD, F.lit(load)).select(*group),
    )


def write_quarantine(bronze: DataFrame, wh: Warehouse, load: str = LANDINGS) -> DataFrame:
    """Store the demand rows silver cannot take beside silver, as ``store_rejects`` does."""
    return store_rejects(bronze, silver.quarantine_demand(bronze), wh.quarantine_demand, load)


def quarantine_and_type(bronze: DataFrame, wh: Warehouse, load: str = LANDINGS) -> DataFrame:
    """Store the rejects of ``bronze`` and return the rest as silver demand.

    Finding the rejects tests every measure text, so typing tests them again only if one was not a
    number, and then fails the job.
    """
    rejects = write_quarantine(bronze, wh, load)
    return silver.silver_demand(bronze, numbers_ok=rejects.where(F.col("reason") == "bad_number").isEmpty())


def write_carbon_quarantine(bronze: DataFrame, wh: Warehouse, load: str = LANDINGS) -> None:
    """Store the carbon readings silver cannot take beside silver, as ``store_rejects`` does."""
    store_rejects(bronze, silver.quarantine_carbon(bronze), wh.quarantine_carbon, load)


def merge_silver_demand(spark: SparkSession, wh: Warehouse, bronze: DataFrame, keep: str = "source", load: str = LANDINGS) -> None:
    """Quarantine rejects, then merge the deduplicated demand into stored silver."""
    source = quarantine_and_type(bronze, wh, load)
    storage.merge_upsert(spark, wh.silver_demand, source, keep=keep, order=silver.DEMAND_ORDER)


def merge_silver_carbon(spark: SparkSession, wh: Warehouse, bronze: DataFrame, keep: str = "source") -> None:
    source = silver.silver_carbon(bronze)
    storage.merge_upsert(spark, wh.silver_carbon, source, keep=keep, order=silver.CARBON_ORDER)


def read_silver_demand(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return silver.public_columns(storage.read_table(spark, wh.silver_demand), "demand")


def read_silver_carbon(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return silver.public_columns(storage.read_table(spark, wh.silver_carbon), "carbon")


def read_quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return storage.read(spark, wh.quarantine_demand, quarantine_schema(DEMAND_RAW)).drop(LOAD)


def read_carbon_quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return storage.read(spark, wh.quarantine_carbon, quarantine_schema(CARBON_RAW)).drop(LOAD)


# ---------------------------------------------------------------- gold steps


def write_gold(spark: SparkSession, df: DataFrame, wh: Warehouse, name: str, partition_value=None) -> DataFrame:
    """Overwrite a gold table in full and return the stored rows."""
    return storage.materialize_table(spark, df, wh.gold(name), partition_value)


def build_dim_date(spark: SparkSession, wh: Warehouse, start=CALENDAR_START, end=None) -> gold.Calendar:
    cal = gold.dim_date(spark, start, end)
    stored = write_gold(spark, cal.df, wh, "dim_date")
    return gold.Calendar(stored, cal.start, cal.end)


def _made_from(spark: SparkSession, silver_table: storage.KeyedTable, calendar: gold.Calendar) -> dict[str, str]:
    """What each gold month follows from: silver's data folder of that month and the month's days in the calendar."""
    version, found = storage.current(spark, silver_table.path), {}
    for month, folder in (version.partitions if version else {}).items():
        first = dt.date(int(month) // 100, int(month) % 100, 1)
        last = (first + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
        found[month] = f"{folder} {max(first, as_date(calendar.start))} {min(last, as_date(calendar.end))}"
    return found


def _write_gold_months(
    spark: SparkSession, wh: Warehouse, name: str, silver_table: storage.KeyedTable, calendar: gold.Calendar,
    model: Callable[[DataFrame], DataFrame], day: str, changed_only: bool, same: Collection[str],
) -> DataFrame:
    path, made_from = wh.gold(name), _made_from(spark, silver_table, calendar)
    version = storage.current(spark, path)
    rows = lambda months: model(storage.read_table(spark, silver_table, months))
    schema, stale, kept = rows([]).schema, list(made_from), {}
    if changed_only and version and version.schema == schema:
        stale = [m for m in made_from if version.made_from.get(m) != made_from[m] and not (m in same and m in version.made_from)]
        kept = {m: f for m, f in version.partitions.items() if m in made_from and m not in stale}
        if not stale and version.made_from == made_from:
            return storage.read(spark, path)
    new = storage.write_partitions(rows(stale), path, storage.month_partition(day)()) if stale else {}
    storage.publish(spark, path, schema, kept | new, made_from)
    return storage.read(spark, path)


def build_fct(
    spark: SparkSession, wh: Warehouse, calendar: gold.Calendar, changed_only: bool = False, same: Collection[str] = ()
) -> DataFrame:
    """The stored fact, in files by settlement month, whose date ranges let a scan skip other months.

    With ``changed_only`` a month is rewritten only if silver's data of that month, or the calendar's
    days in it, aren't those it was made from, whichever run changed them. Months in ``same`` are
    known to hold the same rows as before.
    """
    model = lambda rows: gold.fct_demand_halfhourly(silver.public_columns(rows, "demand"), calendar)
    return _write_gold_months(
        spark, wh, "fct_demand_halfhourly", wh.silver_demand, calendar, model, "settlement_date", changed_only, same
    )


def build_agg_daily_carbon(
    spark: SparkSession, wh: Warehouse, calendar: gold.Calendar, changed_only: bool = False, same: Collection[str] = ()
) -> DataFrame:
    """The stored daily rollup, in files by month; ``changed_only`` and ``same`` as in ``build_fct``."""
    model = lambda rows: gold.agg_daily_carbon(silver.public_columns(rows, "carbon"), calendar)
    return _write_gold_months(
        spark, wh, "agg_daily_carbon", wh.silver_carbon, calendar, model, "full_date", changed_only, same
    )


# ---------------------------------------------------------------- lazy inputs


class Inputs:
    """The layers derived from the raw tables of a data folder, as lazy DataFrames.

    Nothing is stored: each report composes into one plan from the raw scan,
    so Catalyst prunes columns and pushes filters down to the Parquet files.
    Pass a ``Warehouse`` to read stored silver and gold tables instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        run_ts=None,
        calendar_start=CALENDAR_START,
        calendar_end=None,
        warehouse: Warehouse | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.run_ts = run_ts
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.warehouse = warehouse

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def bronze_demand(self) -> DataFrame:
        return silver.bronze_demand(self.table("demand_records"), self.run_ts)

    @cached_property
    def bronze_carbon(self) -> DataFrame:
        return silver.bronze_carbon(self.table("carbon_records"), self.run_ts)

    @cached_property
    def silver_demand(self) -> DataFrame:
        if self.warehouse:
            return read_silver_demand(self.spark, self.warehouse)
        return silver.public_columns(silver.silver_demand(self.bronze_demand), "demand")

    @cached_property
    def silver_carbon(self) -> DataFrame:
        if self.warehouse:
            return read_silver_carbon(self.spark, self.warehouse)
        return silver.public_columns(silver.silver_carbon(self.bronze_carbon), "carbon")

    @cached_property
    def silver_demand_keys(self) -> DataFrame:
        """Every row that enters silver demand, before deduplication (key, stamps and measures).

        Its key set, and the greatest stamp and date per zone, equal silver's:
        each key's winner carries the key's greatest stamp. Reports that need
        only those skip the deduplication shuffle of whole rows.
        """
        if self.warehouse:
            return self.silver_demand
        return silver.conform_demand(self.bronze_demand)

    @cached_property
    def silver_carbon_keys(self) -> DataFrame:
        """Every reading that enters silver carbon, before deduplication (see ``silver_demand_keys``)."""
        if self.warehouse:
            return self.silver_carbon
        return silver.parse_carbon(self.bronze_carbon)

    @cached_property
    def fct_keys(self) -> DataFrame:
        """(zone_id, settlement_date) of every fact row, possibly repeated: silver keys dated in the calendar."""
        if self.warehouse:
            return self.fct.select("zone_id", "settlement_date")
        keys = self.silver_demand_keys.select("zone_id", "settlement_date")
        return join_calendar(keys, self.calendar.df, F.col("settlement_date")).select(
            "zone_id", "settlement_date"
        )

    @cached_property
    def carbon_day_keys(self) -> DataFrame:
        """(zone_id, date_key, full_date) of every daily carbon row: zone-days with a reading in the calendar."""
        if self.warehouse:
            return self.agg_daily_carbon.select("zone_id", "date_key", "full_date")
        keys = self.silver_carbon_keys.select("zone_id", F.to_date("from_ts").alias("_day")).distinct()
        return join_calendar(keys, self.calendar.df, F.col("_day"), columns=("date_key", "full_date")).select(
            "zone_id", "date_key", "full_date"
        )

    @cached_property
    def calendar(self) -> gold.Calendar:
        return gold.dim_date(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def fct(self) -> DataFrame:
        if self.warehouse:
            return storage.read(self.spark, self.warehouse.gold("fct_demand_halfhourly"))
        return gold.fct_demand_halfhourly(self.silver_demand, self.calendar)

    @cached_property
    def agg_daily_carbon(self) -> DataFrame:
        if self.warehouse:
            return storage.read(self.spark, self.warehouse.gold("agg_daily_carbon"))
        return gold.agg_daily_carbon(self.silver_carbon, self.calendar)

    @cached_property
    def fct_with_calendar(self) -> DataFrame:
        """Fact rows with the calendar's attributes, joined on ``date_key``."""
        return self.fct.join(self.calendar.df.drop("full_date"), "date_key")
