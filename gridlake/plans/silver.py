"""Bronze views and the keyed silver tables of both feeds.

Bronze exposes the raw zone as one stamped table, read with the feed's fixed
schema. Silver types, validates and deduplicates it: one row per key, the
newest landing winning. Rows that cannot be typed go to a quarantine table
with a reason instead of silently disappearing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.functions import parsing as P
from gridlake.operators.dedup import latest_by_key
from gridlake.operators.transforms import stamp_extracted_at
from gridlake.schemas import (
    BIGINT_MEASURES,
    CARBON_KEY,
    CARBON_RAW,
    DEMAND_FIELDS,
    DEMAND_KEY,
    DEMAND_RAW,
    DOUBLE_MEASURES,
    MEASURES,
    PERIOD_HI,
    PERIOD_LO,
    SILVER_CARBON,
    SILVER_DEMAND,
)
from gridlake.sources.storage import KeyedTable, month_partition
from gridlake.functions.dates import utc_now

# Stored silver rows also carry the raw landing day that supplied them, so a
# later merge can rank a stored row against a new one exactly as a full build would.
LANDING_DATE = "_landing_date"

DEMAND_ORDER = ["_extracted_at", LANDING_DATE, *MEASURES]
CARBON_ORDER = [
    "_extracted_at", LANDING_DATE, "to_ts", "actual_gco2_per_kwh", "forecast_gco2_per_kwh", "index",
]

SILVER_DEMAND_COLUMNS = [f.name for f in SILVER_DEMAND.fields]
SILVER_CARBON_COLUMNS = [f.name for f in SILVER_CARBON.fields]
DEMAND_RAW_COLUMNS = [f.name for f in DEMAND_RAW.fields]

QUARANTINE_REASONS = ["null_date", "bad_date", "null_period", "bad_period", "period_out_of_range", "bad_number"]


def silver_demand_table(path: str) -> KeyedTable:
    schema = T.StructType(SILVER_DEMAND.fields + [T.StructField(LANDING_DATE, T.DateType())])
    return KeyedTable(path, schema, tuple(DEMAND_KEY), month_partition("settlement_date"))


def silver_carbon_table(path: str) -> KeyedTable:
    schema = T.StructType(SILVER_CARBON.fields + [T.StructField(LANDING_DATE, T.DateType())])
    return KeyedTable(path, schema, tuple(CARBON_KEY), month_partition("from_ts"))


# ---------------------------------------------------------------- bronze


def scan_raw(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every landed file of a feed as one table, read with one fixed schema.

    ``path`` is a raw-zone folder (partitioned by ``target_date``), a glob or a
    single file. Fields missing from a file read as null.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f"`{f.name}`" for f in schema.fields])


def bronze_demand(raw: DataFrame, run_ts=None) -> DataFrame:
    """Raw demand rows, unchanged, with a null ``_extracted_at`` set to ``run_ts``."""
    return stamp_extracted_at(raw, run_ts or utc_now()).select(*[f"`{c}`" for c in DEMAND_RAW_COLUMNS])


def bronze_carbon(raw: DataFrame, run_ts=None) -> DataFrame:
    """Raw carbon rows, unchanged and nested, with a null ``_extracted_at`` set to ``run_ts``."""
    cols = [f.name for f in CARBON_RAW.fields]
    return stamp_extracted_at(raw, run_ts or utc_now()).select(*[f"`{c}`" for c in cols])


# ---------------------------------------------------------------- demand


def _key_reason(date: Column, period: Column) -> Column:
    return (
        F.when(F.col("SETTLEMENT_DATE").isNull(), "null_date")
        .when(date.isNull(), "bad_date")
        .when(F.col("SETTLEMENT_PERIOD").isNull(), "null_period")
        .when(period.isNull(), "bad_period")
        .when(~period.between(PERIOD_LO, PERIOD_HI), "period_out_of_range")
    )


def _typed_measures(m: str) -> Column:
    text = F.col(m.upper())
    return P.number_as_double(text) if m in DOUBLE_MEASURES else P.number_as_bigint(text)


def _numbers_ok() -> Column:
    """All measure texts are null or numbers."""
    return P.all_numbers([F.col(m.upper()) for m in MEASURES])


def with_reject_reason(bronze: DataFrame) -> DataFrame:
    """Raw demand rows plus ``reason``: the first reason a row cannot enter silver, or null.

    Reasons in order: null_date, bad_date, null_period, bad_period,
    period_out_of_range, bad_number (a measure present but not a number). A
    null measure is not a reason; a date outside the calendar is not either.
    """
    date = P.iso_date(F.col("SETTLEMENT_DATE"))
    period = P.integer(F.col("SETTLEMENT_PERIOD"))
    reason = F.coalesce(_key_reason(date, period), F.when(~_numbers_ok(), F.lit("bad_number")))
    return bronze.withColumn("reason", reason)


def conform_demand(bronze: DataFrame, numbers_ok: bool = False) -> DataFrame:
    """Typed, valid demand rows with lower-case names, ready for deduplication.

    Rows with a missing or unreadable date or period, or a period outside
    1-48, are left out (see ``quarantine_demand``). Measures are typed as double
    (the first seven) or bigint (the rest). A measure that is present but not a
    number fails the job; the check rides on the ``nd`` projection, which every
    silver row carries, so the filter itself tests only the key. ``numbers_ok``
    says that the caller has tested the measures already.
    """
    if numbers_ok:
        # Like the test's own lambda, this one keeps the casts of all fields out of one method too long to compile.
        nd = F.transform(F.array("ND"), P.number_as_double)[0]
    else:
        nd = P.fail_if(
            ~_numbers_ok(), "demand measure text is not a number; see the quarantine table", _typed_measures("nd")
        )
    typed = bronze.select(
        "zone_id",
        P.iso_date(F.col("SETTLEMENT_DATE")).alias("_date"),
        P.integer(F.col("SETTLEMENT_PERIOD")).alias("_period"),
        nd.alias("_t_nd"),
        *[_typed_measures(m).alias(f"_t_{m}") for m in MEASURES[1:]],
        "_extracted_at",
        F.col("target_date").alias(LANDING_DATE),
    )
    valid = typed.where(F.col("_date").isNotNull() & F.col("_period").between(PERIOD_LO, PERIOD_HI))
    return valid.select(
        "zone_id",
        F.col("_date").alias("settlement_date"),
        F.col("_period").alias("settlement_period"),
        *[F.col(f"_t_{m}").alias(m) for m in MEASURES],
        "_extracted_at",
        LANDING_DATE,
    )


def quarantine_demand(bronze: DataFrame) -> DataFrame:
    """Raw demand rows that cannot enter silver, repeats kept, with the first reason that applies."""
    typed = with_reject_reason(bronze)
    return typed.where(F.col("reason").isNotNull()).select(
        *[f"`{c}`" for c in DEMAND_RAW_COLUMNS], "reason"
    )


def dedup_demand(conformed: DataFrame) -> DataFrame:
    """One row per (zone_id, settlement_date, settlement_period).

    The winner has the greatest ``_extracted_at``, then landing day, then
    measures in column order, null lowest.
    """
    return latest_by_key(conformed, DEMAND_KEY, DEMAND_ORDER, [*SILVER_DEMAND_COLUMNS, LANDING_DATE])


def silver_demand(bronze: DataFrame, numbers_ok: bool = False) -> DataFrame:
    """Typed, valid, deduplicated demand with the landing day (``_landing_date``) kept for merges."""
    return dedup_demand(conform_demand(bronze, numbers_ok)).select(*SILVER_DEMAND_COLUMNS, LANDING_DATE)


# ---------------------------------------------------------------- carbon


def parse_carbon(bronze: DataFrame) -> DataFrame:
    """Carbon readings flattened, with interval bounds parsed; rows without an actual dropped.

    Interval text that is not ``yyyy-MM-ddTHH:mmZ`` fails the job.
    """
    def strict(name: str) -> Column:
        text = F.col(name)
        ts = P.interval_ts(text)
        return P.fail_if(text.isNotNull() & ts.isNull(), f"carbon '{name}' is not yyyy-MM-ddTHH:mmZ", ts)

    parsed = bronze.where(F.col("intensity.actual").isNotNull()).withColumns({"_from": strict("from"), "_to": strict("to")})
    return carbon_columns(parsed, "_from", "_to")


def carbon_columns(readings: DataFrame, from_ts: str, to_ts: str) -> DataFrame:
    """Silver's columns of raw readings, with interval bounds from two columns that hold them parsed."""
    return readings.select(
        "zone_id",
        F.col(from_ts).alias("from_ts"),
        F.col(to_ts).alias("to_ts"),
        F.col("intensity.forecast").alias("forecast_gco2_per_kwh"),
        F.col("intensity.actual").alias("actual_gco2_per_kwh"),
        F.col("intensity.index").alias("index"),
        "_extracted_at",
        F.col("target_date").alias(LANDING_DATE),
    )


def quarantine_carbon(bronze: DataFrame) -> DataFrame:
    """Raw carbon readings that cannot enter silver, repeats kept, with the first reason that applies.

    Reasons in order: missing_actual; bad_from and bad_to for text that is null or not
    ``yyyy-MM-ddTHH:mmZ``. A null forecast and any index are fine.
    """
    reason = (
        F.when(F.col("intensity.actual").isNull(), "missing_actual")
        .when(P.interval_ts(F.col("from")).isNull(), "bad_from")
        .when(P.interval_ts(F.col("to")).isNull(), "bad_to")
    )
    return bronze.withColumn("reason", reason).where(F.col("reason").isNotNull())


def repaired_carbon(bronze: DataFrame) -> DataFrame:
    """Raw carbon readings with ``from_ts`` and ``to_ts`` however they were written, and ``reason``.

    A bound that is missing or unreadable lies half an hour from the other. Readings that still cannot
    enter silver have a reason: missing_actual, unreadable_interval, or not_half_hour for bounds that
    aren't half an hour apart.
    """
    half_hour = F.expr("INTERVAL '30' MINUTE")
    first, last = P.any_instant(F.col("from")), P.any_instant(F.col("to"))
    read = bronze.withColumns({"_from": first, "_to": last}).withColumns(
        {"from_ts": F.coalesce("_from", F.col("_to") - half_hour), "to_ts": F.coalesce("_to", F.col("_from") + half_hour)}
    )
    reason = (
        F.when(F.col("intensity.actual").isNull(), "missing_actual")
        .when(F.col("from_ts").isNull(), "unreadable_interval")
        .when(F.col("to_ts") != F.col("from_ts") + half_hour, "not_half_hour")
    )
    return read.withColumn("reason", reason).drop("_from", "_to")


def dedup_carbon(parsed: DataFrame) -> DataFrame:
    """One reading per (zone_id, from_ts), the newest landing winning."""
    return latest_by_key(
        parsed, CARBON_KEY, CARBON_ORDER, [*SILVER_CARBON_COLUMNS, LANDING_DATE]
    ).select(*SILVER_CARBON_COLUMNS, LANDING_DATE)


def silver_carbon(bronze: DataFrame) -> DataFrame:
    """One reading per (zone_id, from_ts) that has an actual, the newest landing winning.

    Order: greatest ``_extracted_at``, landing day, ``to_ts``, actual, forecast,
    index, null lowest. Readings without an actual never enter, so a later
    landing without one cannot replace one that has it.
    """
    return dedup_carbon(parse_carbon(bronze))


def public_columns(df: DataFrame, kind: str) -> DataFrame:
    """A silver table's published columns (without the landing day)."""
    cols = SILVER_DEMAND_COLUMNS if kind == "demand" else SILVER_CARBON_COLUMNS
    return df.select(*cols)
