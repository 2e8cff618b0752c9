"""Row-level operators: stamping, date ranges and reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.dates import as_date, instant


def stamp_extracted_at(df: DataFrame, run_ts) -> DataFrame:
    """Fill ``_extracted_at`` with the run's start where the row has none; keep stamps rows carry."""
    stamp = F.lit(instant(run_ts))
    if "_extracted_at" in df.columns:
        return df.withColumn("_extracted_at", F.coalesce(F.col("_extracted_at"), stamp))
    return df.withColumn("_extracted_at", stamp)


def filter_date_range(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Inclusive date range, applied only when both bounds are given."""
    if start is None or end is None:
        return df
    return df.where(F.col(column).between(F.lit(as_date(start)), F.lit(as_date(end))))


def unpivot_series(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str, value: str
) -> DataFrame:
    """Wide to long: one row per id row and column, ``name`` holding the column name.

    Null values keep their rows.
    """
    return df.unpivot(list(ids), list(columns), name, value)
