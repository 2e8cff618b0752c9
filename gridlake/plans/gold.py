"""Gold tables: calendar dimension, half-hourly demand fact and daily carbon rollup."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions import dates as D
from gridlake.operators.joins import join_calendar, outside_calendar
from gridlake.schemas import CALENDAR_START, MEASURES

DIM_DATE_COLUMNS = [
    "date_key", "full_date", "year", "month", "month_name", "quarter",
    "day_of_week", "day_name", "is_weekend", "financial_year",
]
FCT_COLUMNS = ["date_key", "zone_id", "settlement_date", "settlement_period", *MEASURES]
AGG_DAILY_CARBON_COLUMNS = [
    "zone_id", "date_key", "full_date",
    "avg_forecast_gco2_per_kwh", "min_forecast_gco2_per_kwh", "max_forecast_gco2_per_kwh",
    "avg_actual_gco2_per_kwh", "min_actual_gco2_per_kwh", "max_actual_gco2_per_kwh",
    "carbon_index",
]


@dataclass(frozen=True)
class Calendar:
    """The calendar dimension with its bounds, which fix its row count."""

    df: DataFrame
    start: object
    end: object


def dim_date(spark: SparkSession, start=CALENDAR_START, end=None) -> Calendar:
    """One row per day from ``start`` to ``end`` (default: today, UTC), both included."""
    end = end or D.utc_now().date()
    day = F.col("full_date")
    df = D.date_spine(spark, start, end).select(
        D.date_key(day).alias("date_key"),
        day,
        F.year(day).cast("int").alias("year"),
        F.month(day).cast("int").alias("month"),
        D.month_name(day).alias("month_name"),
        F.quarter(day).cast("int").alias("quarter"),
        D.iso_day_of_week(day).alias("day_of_week"),
        D.day_name(day).alias("day_name"),
        D.is_weekend(day).alias("is_weekend"),
        D.financial_year(day).alias("financial_year"),
    )
    return Calendar(df, start, end)


def fct_demand_halfhourly(silver_demand: DataFrame, calendar: Calendar) -> DataFrame:
    """Silver demand with its calendar key; rows dated outside the calendar are dropped."""
    joined = join_calendar(silver_demand, calendar.df, F.col("settlement_date"))
    return joined.select(*FCT_COLUMNS)


def silver_outside_calendar(silver_demand: DataFrame, calendar: Calendar) -> DataFrame:
    """Silver demand rows the fact table loses because their date is not a calendar day."""
    return outside_calendar(silver_demand, calendar.df, F.col("settlement_date"))


def agg_daily_carbon(silver_carbon: DataFrame, calendar: Calendar) -> DataFrame:
    """One row per zone and UTC day of ``from_ts`` with readings.

    Mean, min and max of forecast and actual skip nulls; ``carbon_index`` is
    the day's most frequent band text, the lowest in binary order on a tie.
    All statistics, the mode included, are aggregated partially before the
    shuffle, so a busy zone does not gather its readings in one task.
    """
    joined = join_calendar(
        silver_carbon, calendar.df, F.to_date(F.col("from_ts")),
        columns=("date_key", "full_date"),
    )
    f, a = F.col("forecast_gco2_per_kwh"), F.col("actual_gco2_per_kwh")
    return joined.groupBy("zone_id", "date_key", "full_date").agg(
        F.avg(f).alias("avg_forecast_gco2_per_kwh"),
        F.min(f).alias("min_forecast_gco2_per_kwh"),
        F.max(f).alias("max_forecast_gco2_per_kwh"),
        F.avg(a).alias("avg_actual_gco2_per_kwh"),
        F.min(a).alias("min_actual_gco2_per_kwh"),
        F.max(a).alias("max_actual_gco2_per_kwh"),
        F.mode(F.col("index"), deterministic=True).alias("carbon_index"),
    ).select(*AGG_DAILY_CARBON_COLUMNS)
