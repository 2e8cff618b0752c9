"""Jobs that build a warehouse from a folder of raw tables and then change it.

Given a ``warehouse`` that is already built, a job only makes its change.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from gridlake.plans import corrections, history, refresh
from gridlake.plans.warehouse import (
    Inputs,
    Warehouse,
    build_dim_date,
    build_fct,
    merge_silver_demand,
    read_carbon_quarantine,
    write_carbon_quarantine,
)
from gridlake.schemas import CALENDAR_START
from gridlake.session import new_workspace
from gridlake.sources.tables import read_table


def _demand_warehouse(spark: SparkSession, data_dir: str, name: str, calendar_end) -> Warehouse:
    """A new warehouse with the demand raw zone, silver and the fact."""
    wh = Warehouse(new_workspace(spark, name))
    refresh.import_raw(spark, wh, read_table(spark, data_dir, "demand_records"))
    merge_silver_demand(spark, wh, Inputs(spark, data_dir).bronze_demand)
    build_fct(spark, wh, build_dim_date(spark, wh, CALENDAR_START, calendar_end))
    return wh


def withdraw_demand_landing(
    spark: SparkSession, data_dir: str, days: Collection, calendar_end=None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Take the demand landings of some days out of the warehouse; returns silver demand."""
    wh = warehouse or _demand_warehouse(spark, data_dir, "withdraw", calendar_end)
    return corrections.withdraw_demand_landings(spark, wh, days, calendar_end)


def load_demand_archive(
    spark: SparkSession, data_dir: str, calendar_end=None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load ``demand_archive`` into the warehouse without losing newer figures; returns silver demand."""
    wh = warehouse or _demand_warehouse(spark, data_dir, "archive", calendar_end)
    return corrections.load_demand_archive(spark, wh, read_table(spark, data_dir, "demand_archive"), calendar_end)


def demand_revision_history(spark: SparkSession, data_dir: str, run_ts=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Store every version of each half-hour's demand figures with its period of validity; returns them."""
    wh = warehouse or Warehouse(new_workspace(spark, "history"))
    return history.store_demand_history(spark, wh, Inputs(spark, data_dir, run_ts).bronze_demand)


def quarantine_carbon_rows(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the readings of both carbon tables that silver cannot take, with reasons; returns them."""
    wh = warehouse or Warehouse(new_workspace(spark, "quarantine_carbon"))
    for name in ("carbon_records", "carbon_backlog"):
        write_carbon_quarantine(read_table(spark, data_dir, name), wh, name)
    return read_carbon_quarantine(spark, wh)


def repair_carbon_backlog(
    spark: SparkSession, data_dir: str, calendar_end=None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Repair held-back carbon readings and load them beside the regular ones; returns silver carbon."""
    wh = warehouse or Warehouse(new_workspace(spark, "repair_carbon"))
    for name in ("carbon_records", "carbon_backlog"):
        silver = corrections.repair_carbon_readings(spark, wh, read_table(spark, data_dir, name), name, calendar_end)
    return silver
