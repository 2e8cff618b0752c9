"""Quality and audit jobs: rule reports, singular tests and feed audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators import quality as Q
from gridlake.plans import audits as AU
from gridlake.plans import gold, rules
from gridlake.plans.refresh import evaluate_quality
from gridlake.plans.warehouse import Inputs, Warehouse, read_quarantine, write_quarantine
from gridlake.session import new_workspace


def _inputs(spark, data_dir, warehouse=None, calendar_end=None) -> Inputs:
    return Inputs(spark, data_dir, calendar_end=calendar_end, warehouse=warehouse)


def quality_report(spark: SparkSession, data_dir: str, calendar_end=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Evaluate every declared rule over silver and gold, store the report and return it."""
    from gridlake.plans.gold import agg_daily_carbon, fct_demand_halfhourly
    from gridlake.sources.storage import materialize_table, remove

    i = _inputs(spark, data_dir, warehouse, calendar_end)
    wh = warehouse or Warehouse(new_workspace(spark, "quality_report"))
    if warehouse is None:
        # Tables whose derivation shuffles (both silver tables and the daily
        # rollup) are computed once and written into the job's folder, so the
        # rules (several aggregates per table) read them instead of re-deriving
        # silver from the raw files for every rule. The calendar and the fact
        # (a broadcast join over stored silver) stay lazy.
        def store(df, name):
            return materialize_table(spark, df, wh.path("checked", name))

        silver_demand = store(i.silver_demand, "silver_demand")
        silver_carbon = store(i.silver_carbon, "silver_carbon_intensity")
        calendar = i.calendar
        tables = {
            rules.SILVER_DEMAND_MODEL: silver_demand,
            rules.SILVER_CARBON_MODEL: silver_carbon,
            "dim_date": calendar.df,
            "fct_demand_halfhourly": fct_demand_halfhourly(silver_demand, calendar),
            "agg_daily_carbon": store(agg_daily_carbon(silver_carbon, calendar), "agg_daily_carbon"),
        }
    else:
        tables = {
            rules.SILVER_DEMAND_MODEL: i.silver_demand,
            rules.SILVER_CARBON_MODEL: i.silver_carbon,
            "dim_date": i.calendar.df,
            "fct_demand_halfhourly": i.fct,
            "agg_daily_carbon": i.agg_daily_carbon,
        }
    report = evaluate_quality(spark, wh, tables)
    if warehouse is None:
        remove(spark, wh.path("checked"))
    return report


def silver_demand_duplicate_settlements(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    silver = _inputs(spark, data_dir, warehouse).silver_demand
    return Q.check_unique_combination(silver, ["zone_id", "settlement_date", "settlement_period"])


def fct_demand_orphan_dates(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    i = _inputs(spark, data_dir, warehouse)
    orphans = Q.check_relationship(i.fct, "date_key", i.calendar.df, "date_key")
    return orphans.select("date_key", "zone_id", "settlement_date", "settlement_period")


def silver_outside_calendar(
    spark: SparkSession, data_dir: str, calendar_end=None, warehouse: Warehouse | None = None
) -> DataFrame:
    i = _inputs(spark, data_dir, warehouse, calendar_end)
    return gold.silver_outside_calendar(i.silver_demand, i.calendar)


def carbon_duplicate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.carbon_duplicate_intervals(_inputs(spark, data_dir).table("carbon_records"))


def raw_demand_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.raw_null_profile(_inputs(spark, data_dir).table("demand_records"))


def carbon_index_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.carbon_index_violations(_inputs(spark, data_dir).table("carbon_records"))


def demand_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.demand_completeness(_inputs(spark, data_dir).table("demand_records"))


def missing_demand_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.missing_demand_periods(_inputs(spark, data_dir).table("demand_records"))


def carbon_feed_outages(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return AU.carbon_feed_outages(_inputs(spark, data_dir, warehouse).silver_carbon)


def quarantine_demand_rows(spark: SparkSession, data_dir: str, run_ts=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the raw demand rows silver cannot take, with reasons, beside silver; return them."""
    wh = warehouse or Warehouse(new_workspace(spark, "quarantine"))
    write_quarantine(Inputs(spark, data_dir, run_ts).bronze_demand, wh)
    return read_quarantine(spark, wh)


def dedup_superseded_rows(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    return AU.dedup_superseded_rows(Inputs(spark, data_dir, run_ts).bronze_demand)


def revision_counts(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    return AU.revision_counts(Inputs(spark, data_dir, run_ts).bronze_demand)


def demand_revision_latency(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    return AU.demand_revision_latency(Inputs(spark, data_dir, run_ts).bronze_demand)


def late_actuals_report(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    return AU.late_actuals_report(Inputs(spark, data_dir, run_ts).bronze_carbon)
