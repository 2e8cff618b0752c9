"""Joins to the calendar dimension, which is small enough for Spark to broadcast by itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_calendar(df: DataFrame, dim: DataFrame, day: Column, columns=("date_key",)) -> DataFrame:
    """Many-to-one inner join of ``df`` to the calendar on ``day`` (a date expression).

    Rows whose day is not in the calendar are dropped.
    """
    cal = dim.select(F.col("full_date").alias("_cal_date"), *[F.col(c) for c in columns])
    return df.join(cal, day == F.col("_cal_date"), "inner").drop("_cal_date")


def outside_calendar(df: DataFrame, dim: DataFrame, day: Column) -> DataFrame:
    """Rows of ``df`` whose day has no calendar row (what ``join_calendar`` drops)."""
    return df.join(dim.select(F.col("full_date").alias("_cal_date")), day == F.col("_cal_date"), "left_anti")
