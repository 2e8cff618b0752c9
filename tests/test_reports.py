"""Row order, date ranges and short histories of the reports, and whole warehouse runs."""

import datetime as dt

import pytest

from gridlake.jobs import build
from gridlake.plans import gold, modelling, silver
from gridlake.schemas import CARBON_RAW, GRID_ZONES
from rows import STAMP, demand_frame, demand_row

END = dt.date(2024, 12, 31)


@pytest.fixture(scope="module")
def fact(spark):
    rows = [demand_row(zone=z, date=f"2024-01-0{d}", period=str(p), nd=str(100 * z + 10 * d + p)) for z in (2, 1) for d in (3, 1, 2) for p in (12, 2, 1)]
    return gold.fct_demand_halfhourly(silver.silver_demand(demand_frame(spark, rows).repartition(7)), gold.dim_date(spark, end=END))


@pytest.fixture(scope="module")
def daily(spark):
    rows = [(dt.date(2024, 1, 9), z, f"2024-01-0{d}T00:00Z", f"2024-01-0{d}T00:30Z", (d, 10 * d, "low"), STAMP) for z in (2, 1) for d in (4, 1, 3, 2)]
    readings = silver.silver_carbon(spark.createDataFrame(rows, CARBON_RAW).repartition(7))
    return gold.agg_daily_carbon(readings, gold.dim_date(spark, end=END))


def test_bronze_views_are_read_by_name(spark, sf0001):
    rows = build.bronze_demand(spark, sf0001).count()
    assert rows and spark.table("bronze_demand").count() == rows
    build.bronze_carbon(spark, sf0001)
    assert spark.sql("SELECT count(intensity.actual) > 0 FROM bronze_carbon").first()[0]


def test_models_on_short_histories(spark):
    zones = spark.createDataFrame([(1, "a", "a", None, "gsp", 100.0, dt.date(2000, 1, 1), None)], GRID_ZONES)
    history = "zone_id long, settlement_date date, settlement_period int, nd double"
    day = [(1, dt.date(2024, 1, 1), p, 50.0 + p) for p in range(1, 49)]
    assert modelling.next_day_forecast(spark.createDataFrame([], history), zones).count() == 0
    assert modelling.cluster_daily_profiles(spark.createDataFrame([], history)).count() == 0
    assert modelling.cluster_daily_profiles(spark.createDataFrame(day, history)).count() == 1
    repeated = {r.settlement_period: (str(r.forecast_date), r.forecast_nd) for r in modelling.next_day_forecast(spark.createDataFrame(day, history), zones).collect()}
    assert repeated == {p: ("2024-01-02", pytest.approx(50 + p)) for p in range(1, 49)}
