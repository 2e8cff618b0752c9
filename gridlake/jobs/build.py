"""Jobs that build and store the warehouse layers from a folder of raw tables.

Each job writes into a new warehouse folder under the session's checkpoint
folder (see ``gridlake.session``) unless one is given, and returns the stored
table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.plans.warehouse import (
    Inputs,
    Warehouse,
    build_agg_daily_carbon as _store_agg,
    build_dim_date as _store_dim,
    build_fct as _store_fct,
    merge_silver_carbon,
    merge_silver_demand,
    read_silver_carbon,
    read_silver_demand,
)
from gridlake.schemas import CALENDAR_START
from gridlake.session import new_workspace
from gridlake.sources.storage import materialize_view


def _warehouse(spark: SparkSession, name: str, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse(new_workspace(spark, name))


def bronze_demand(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """The whole demand raw zone as the ``bronze_demand`` view, stamped, nothing else changed."""
    return materialize_view(Inputs(spark, data_dir, run_ts).bronze_demand, "bronze_demand")


def bronze_carbon(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """The whole carbon raw zone as the ``bronze_carbon`` view, stamped, intensity nested."""
    return materialize_view(Inputs(spark, data_dir, run_ts).bronze_carbon, "bronze_carbon")


def build_silver_demand(spark: SparkSession, data_dir: str, run_ts=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Type, validate, deduplicate and merge raw demand into stored silver; return the table."""
    wh = _warehouse(spark, "silver_demand", warehouse)
    merge_silver_demand(spark, wh, Inputs(spark, data_dir, run_ts).bronze_demand)
    return read_silver_demand(spark, wh)


def build_silver_carbon(spark: SparkSession, data_dir: str, run_ts=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Flatten, parse, filter, deduplicate and merge raw carbon readings into stored silver."""
    wh = _warehouse(spark, "silver_carbon", warehouse)
    merge_silver_carbon(spark, wh, Inputs(spark, data_dir, run_ts).bronze_carbon)
    return read_silver_carbon(spark, wh)


def build_dim_date(
    spark: SparkSession, data_dir: str | None = None, start=CALENDAR_START, end=None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Store and return the calendar dimension from ``start`` to ``end``."""
    wh = _warehouse(spark, "dim_date", warehouse)
    return _store_dim(spark, wh, start, end).df


def build_fct_demand_halfhourly(
    spark: SparkSession, data_dir: str, run_ts=None, calendar_end=None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Silver demand, then the calendar, then the half-hourly fact stored by overwrite."""
    wh = _warehouse(spark, "fct_demand_halfhourly", warehouse)
    merge_silver_demand(spark, wh, Inputs(spark, data_dir, run_ts).bronze_demand)
    calendar = _store_dim(spark, wh, CALENDAR_START, calendar_end)
    return _store_fct(spark, wh, calendar)


def build_agg_daily_carbon(
    spark: SparkSession, data_dir: str, run_ts=None, calendar_end=None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Silver carbon, then the calendar, then the daily rollup stored by overwrite."""
    wh = _warehouse(spark, "agg_daily_carbon", warehouse)
    merge_silver_carbon(spark, wh, Inputs(spark, data_dir, run_ts).bronze_carbon)
    calendar = _store_dim(spark, wh, CALENDAR_START, calendar_end)
    return _store_agg(spark, wh, calendar)


def daily_carbon_statistics(spark: SparkSession, data_dir: str, calendar_end=None) -> DataFrame:
    """The daily carbon rollup as one lazy plan from the raw readings, nothing stored."""
    return Inputs(spark, data_dir, calendar_end=calendar_end).agg_daily_carbon
