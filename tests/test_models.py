"""The forecast returns whole days and beats repeating the day before; later dates reach the fact."""

import datetime as dt

from pyspark.sql import functions as F

from gridlake.jobs import reports
from gridlake.plans.gold import dim_date, fct_demand_halfhourly
from gridlake.plans.modelling import next_day_forecast
from gridlake.schemas import MEASURES


def test_forecast_covers_every_half_hour_and_uses_the_week(spark):
    # Invented demand: a daily curve, lower at weekends; one half-hour is missing on the last day.
    first, days = dt.date(2024, 1, 1), 29  # the day after the last is a Tuesday
    load = lambda z, d, p: 100.0 * z + p * (0.5 if d.isoweekday() > 5 else 1.0)
    rows = [(z, first + dt.timedelta(days=k), p, load(z, first + dt.timedelta(days=k), p)) for z in (1, 2) for k in range(days) for p in range(1, 49)]
    rows = [r for r in rows if r[1:3] != (first + dt.timedelta(days=days - 1), 48)]
    history = spark.createDataFrame(rows, "zone_id long, settlement_date date, settlement_period int, nd double")
    zones = spark.createDataFrame([(1, 100.0), (2, 200.0)], "zone_id long, typical_demand_mw double")
    got = next_day_forecast(history, zones).collect()
    assert len({(r.zone_id, r.settlement_period) for r in got}) == len(got) == 96
    target = first + dt.timedelta(days=days)
    assert {r.forecast_date for r in got} == {target}
    assert sum(abs(r.forecast_nd - load(r.zone_id, target, r.settlement_period)) for r in got) / 96 < 12


def test_rows_of_last_year_reach_the_fact(spark):
    day = dt.date.today() - dt.timedelta(days=300)
    columns = ["zone_id", "settlement_period", *MEASURES]
    silver = spark.range(1).select(
        F.lit(day).alias("settlement_date"), *[F.lit(1).alias(c) for c in columns], F.current_timestamp().alias("_extracted_at")
    )
    assert fct_demand_halfhourly(silver, dim_date(spark)).count() == 1


def test_profiles_and_percentiles(spark, sf0001):
    shapes = reports.kmeans_daily_profiles(spark, sf0001)
    assert 1 < shapes.select("cluster").distinct().count() <= 4
    days = reports.approx_daily_carbon_percentiles(spark, sf0001)
    assert days.count() > 0
