"""Dashboard and analytics jobs over a folder of raw tables.

Without a stored warehouse, silver and gold are derived lazily from the raw
tables (see ``Inputs``), so each report is a single Spark plan from the raw
scans; pass ``warehouse`` to read stored silver and gold instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.dates import utc_now
from gridlake.plans.audits import greenest_readings
from gridlake.plans import analytics as A
from gridlake.plans import reports as R
from gridlake.plans.warehouse import Inputs, Warehouse
from gridlake.operators.joins import join_calendar
from gridlake.session import new_workspace
from gridlake.sources.storage import materialize_table

# Age at which the stale-zone report lists a zone unless told otherwise.
DEFAULT_MAX_AGE = dt.timedelta(days=2)


def _inputs(spark, data_dir, warehouse=None, calendar_end=None) -> Inputs:
    return Inputs(spark, data_dir, calendar_end=calendar_end, warehouse=warehouse)


def dashboard_last_updated(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    i = _inputs(spark, data_dir, warehouse)
    return R.dashboard_last_updated(i.silver_demand_keys, i.silver_carbon_keys)


def carbon_trend(spark: SparkSession, data_dir: str, start=None, end=None, warehouse: Warehouse | None = None) -> DataFrame:
    return R.carbon_trend(_inputs(spark, data_dir, warehouse).agg_daily_carbon, start, end)


def demand_profile(spark: SparkSession, data_dir: str, day=None, warehouse: Warehouse | None = None) -> DataFrame:
    return R.demand_profile(_inputs(spark, data_dir, warehouse).fct, day)


def demand_dates(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return R.demand_dates(_inputs(spark, data_dir, warehouse).fct_keys)


def carbon_date_bounds(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return R.carbon_date_bounds(_inputs(spark, data_dir, warehouse).carbon_day_keys)


def latest_demand_date(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return R.latest_demand_date(_inputs(spark, data_dir, warehouse).fct_keys)


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.period_labels(_inputs(spark, data_dir).table("demand_records"))


def demand_for_day(spark: SparkSession, data_dir: str, day=None, warehouse: Warehouse | None = None) -> DataFrame:
    """National demand per half-hour of ``day``, by default yesterday (UTC)."""
    return R.demand_for_day(_inputs(spark, data_dir, warehouse).fct, day or utc_now().date() - dt.timedelta(days=1))


def freshness_by_zone(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    i = _inputs(spark, data_dir, warehouse)
    return R.freshness_by_zone(i.silver_demand_keys, i.silver_carbon_keys)


def stale_zones(
    spark: SparkSession, data_dir: str, as_of=None, max_age: dt.timedelta = DEFAULT_MAX_AGE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    i = _inputs(spark, data_dir, warehouse)
    return R.stale_zones(i.table("grid_zones"), R.freshness_by_zone(i.silver_demand_keys, i.silver_carbon_keys), as_of or utc_now(), max_age)


def zone_coverage_summary(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    i = _inputs(spark, data_dir, warehouse)
    return R.zone_coverage_summary(i.table("grid_zones"), i.fct_keys, i.carbon_day_keys)


# ---------------------------------------------------------------- analytics


def daily_demand_rollup(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return A.daily_demand_rollup(_inputs(spark, data_dir, warehouse).fct)


def monthly_carbon_rollup(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    i = _inputs(spark, data_dir, warehouse)
    in_calendar = join_calendar(i.silver_carbon, i.calendar.df, F.to_date("from_ts"))
    return A.monthly_carbon_rollup(in_calendar)


def financial_year_demand_summary(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return A.financial_year_demand_summary(_inputs(spark, data_dir, warehouse).fct_with_calendar)


def top_peak_days(spark: SparkSession, data_dir: str, k: int = 5, warehouse: Warehouse | None = None) -> DataFrame:
    return A.top_peak_days(_inputs(spark, data_dir, warehouse).fct, k)


def weekday_weekend_profile(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return A.weekday_weekend_profile(_inputs(spark, data_dir, warehouse).fct_with_calendar)


def carbon_forecast_error(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return A.carbon_forecast_error(_inputs(spark, data_dir, warehouse).silver_carbon)


def greenest_periods_per_day(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return A.greenest_periods(greenest_readings(_inputs(spark, data_dir).bronze_carbon), k)


def carbon_band_hours(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return A.carbon_band_hours(_inputs(spark, data_dir, warehouse).silver_carbon)


def rolling_7day_carbon(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return A.rolling_7day_carbon(_inputs(spark, data_dir, warehouse).agg_daily_carbon)


def demand_ramp_rates(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return A.demand_ramp_rates(_inputs(spark, data_dir, warehouse).fct)


def interconnector_net_flow(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return A.interconnector_net_flow(_inputs(spark, data_dir, warehouse).fct)


def renewable_share_daily(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return A.renewable_share_daily(_inputs(spark, data_dir, warehouse).fct)


def emissions_halfhourly(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    i = _inputs(spark, data_dir, warehouse)
    return A.emissions_halfhourly(i.fct, i.silver_carbon)


def daily_emissions(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    i = _inputs(spark, data_dir, warehouse)
    return A.daily_emissions(A.emissions_halfhourly(i.fct, i.silver_carbon))


def monthly_emissions_account(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Each zone's monthly CO2, measured and estimated."""
    i = _inputs(spark, data_dir, warehouse)
    return A.monthly_emissions_account(A.gap_fill_interpolation(i.fct), i.silver_carbon, greenest_readings(i.bronze_carbon))


def regional_daily_demand(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    i = _inputs(spark, data_dir, warehouse)
    return A.regional_daily_demand(A.daily_demand_rollup(i.fct), i.table("grid_zones"))


def gap_fill_interpolation(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return A.gap_fill_interpolation(_inputs(spark, data_dir, warehouse).fct)


def carbon_forecast_calibration(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return A.carbon_forecast_calibration(_inputs(spark, data_dir, warehouse).silver_carbon)


def iterative_outlier_trim(spark: SparkSession, data_dir: str, k: float = 4.0, warehouse: Warehouse | None = None) -> DataFrame:
    """Per zone, robust mean and spread of demand after repeatedly trimming values beyond k deviations."""
    fct = _inputs(spark, data_dir, warehouse).fct
    return A.iterative_outlier_trim(spark, fct.where(F.col("nd").isNotNull()).select("zone_id", "nd"), k)


def approx_nd_quantiles(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return A.approx_nd_quantiles(_inputs(spark, data_dir, warehouse).fct)


def approx_daily_carbon_percentiles(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return A.approx_daily_carbon_percentiles(_inputs(spark, data_dir, warehouse).silver_carbon)


def approx_distinct_landed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_landed_keys(_inputs(spark, data_dir).table("demand_records"))


def kmeans_daily_profiles(spark: SparkSession, data_dir: str, k: int = 4, warehouse: Warehouse | None = None) -> DataFrame:
    """Cluster complete zone-days (after gap filling) by their normalised 48-period demand shape."""
    from gridlake.plans import modelling

    return modelling.cluster_daily_profiles(A.gap_fill_interpolation(_inputs(spark, data_dir, warehouse).fct), k)


def next_day_demand_forecast(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Forecast every zone's half-hourly demand for the day after its latest settlement date."""
    from gridlake.plans import modelling

    i = _inputs(spark, data_dir, warehouse)
    history = i.fct.select("zone_id", "settlement_date", "settlement_period", "nd")
    history = materialize_table(spark, history, new_workspace(spark, "forecast_history"))
    return modelling.next_day_forecast(history, i.table("grid_zones"))
