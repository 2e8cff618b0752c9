"""Every version of each half-hour's demand figures, with the time for which it was the current one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.dates import instant
from gridlake.operators.dedup import latest_by_key
from gridlake.plans import silver
from gridlake.plans.warehouse import Warehouse
from gridlake.schemas import DEMAND_KEY, MEASURES
from gridlake.sources import storage

HISTORY_COLUMNS = [*DEMAND_KEY, "version", "valid_from", "valid_to", *MEASURES]


def demand_versions(bronze: DataFrame) -> DataFrame:
    """One row per version of each (zone_id, settlement_date, settlement_period).

    Rows of one load stamp count as one, the row that silver would take. A stamp whose measures all
    equal those of the stamp before it makes no version; a return to earlier values does. valid_to is
    the next version's valid_from, null for the current one.

    Each key's rows are reduced to one per stamp before the windows, whose partitions hold a single
    half-hour's revisions.
    """
    rows = latest_by_key(silver.conform_demand(bronze), [*DEMAND_KEY, "_extracted_at"], [silver.LANDING_DATE, *MEASURES])
    in_time = Window.partitionBy(*DEMAND_KEY).orderBy("_extracted_at")
    figures = F.struct(*MEASURES)
    changes = rows.withColumn("_before", F.lag(figures).over(in_time)).where(~F.col("_before").eqNullSafe(figures))
    return changes.select(
        *DEMAND_KEY, F.row_number().over(in_time).alias("version"), F.col("_extracted_at").alias("valid_from"),
        F.lead("_extracted_at").over(in_time).alias("valid_to"), *MEASURES,
    )


def valid_at(moment) -> Column:
    """Whether a version was the current one at an instant."""
    at = F.lit(instant(moment))
    return (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))


def demand_as_of(history: DataFrame, moment) -> DataFrame:
    """The keys and measures that silver demand held once all rows stamped up to ``moment`` were loaded."""
    return history.where(valid_at(moment)).select(*DEMAND_KEY, *MEASURES)


def store_demand_history(spark: SparkSession, wh: Warehouse, bronze: DataFrame) -> DataFrame:
    """Store the versions, in files by settlement month, and return them."""
    month = storage.month_partition("settlement_date")()
    return storage.materialize_table(spark, demand_versions(bronze), wh.demand_history, month)
