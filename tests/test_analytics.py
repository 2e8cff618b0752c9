"""Analytics checked against brute-force Python on small made-up rows, and sketch bounds on the tables."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from gridlake.plans import analytics as A
from gridlake.plans.warehouse import Inputs

DAY = dt.date(2024, 1, 10)


def fct(spark, rows):
    return spark.createDataFrame(rows, "zone_id bigint, settlement_date date, settlement_period int, nd double")


def test_gap_fill_matches_linear_interpolation(spark):
    known = {3: 10.0, 4: None, 7: 40.0, 10: 20.0}
    rows = [(1, DAY, p, v) for p, v in known.items()]
    out = {r.settlement_period: (r.nd, r.filled) for r in A.gap_fill_interpolation(fct(spark, rows)).collect()}
    assert len(out) == 48
    xs, ys = [3, 7, 10], [10.0, 40.0, 20.0]
    for p in range(1, 49):
        nd, filled = out[p]
        if p < 3 or p > 10:
            assert nd is None and filled is False
        elif p in xs:
            assert nd == ys[xs.index(p)] and filled is False
        else:
            assert filled is True and math.isclose(nd, float(np.interp(p, xs, ys)))


def test_ramp_rates_use_adjacent_periods_only(spark):
    rows = [(1, DAY, 1, 10.0), (1, DAY, 2, 15.0), (1, DAY, 4, 100.0), (1, DAY, 5, 90.0), (1, DAY + dt.timedelta(1), 1, 5.0)]
    out = {r.settlement_date: (r.max_rise, r.max_fall) for r in A.demand_ramp_rates(fct(spark, rows)).collect()}
    assert out == {DAY: (5.0, -10.0), DAY + dt.timedelta(1): (None, None)}


def test_top_peak_days_ties(spark):
    rows = [(1, DAY + dt.timedelta(d), p, v) for d, p, v in
            [(0, 1, 5.0), (0, 2, 5.0), (1, 1, 9.0), (2, 3, 9.0), (3, 1, None), (4, 1, 1.0), (5, 1, 2.0), (6, 1, 3.0)]]
    out = [(r.rank, r.settlement_date, r.peak_nd, r.peak_period) for r in A.top_peak_days(fct(spark, rows)).orderBy("rank").collect()]
    assert out == [
        (1, DAY + dt.timedelta(1), 9.0, 1), (2, DAY + dt.timedelta(2), 9.0, 3), (3, DAY, 5.0, 1),
        (4, DAY + dt.timedelta(6), 3.0, 1), (5, DAY + dt.timedelta(5), 2.0, 1),
    ]


def test_outlier_trim_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    data = {1: np.concatenate([rng.normal(100, 5, 400), [400.0, 380.0, -200.0]]), 2: np.array([7.0, 7.0, 7.0]), 3: rng.normal(0, 1, 50)}
    rows = [(z, float(v)) for z, vs in data.items() for v in vs]
    df = spark.createDataFrame(rows, "zone_id bigint, nd double")
    out = {r.zone_id: r for r in A.iterative_outlier_trim(spark, df).collect()}
    for z, v in data.items():
        rounds = 0
        while True:
            rounds += 1
            keep = np.abs(v - v.mean()) <= 4 * v.std()
            if keep.all():
                break
            v = v[keep]
        r = out[z]
        assert (r.n_kept, r.rounds) == (len(v), rounds)
        assert math.isclose(r.mean_nd, v.mean(), abs_tol=1e-9) and math.isclose(r.sd_nd, v.std(), abs_tol=1e-9)
    assert out[1].n_removed == 3 and out[1].rounds >= 2


def test_calibration_exact_line_and_degenerate(spark):
    rows = [(1, float(x), 2.0 * x + 3.0) for x in range(10)] + [(2, 5.0, 1.0), (2, 5.0, 2.0), (3, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "zone_id bigint, forecast_gco2_per_kwh double, actual_gco2_per_kwh double")
    out = {r.zone_id: r for r in A.carbon_forecast_calibration(df).collect()}
    assert math.isclose(out[1].slope, 2.0) and math.isclose(out[1].intercept, 3.0) and math.isclose(out[1].r2, 1.0)
    assert out[2].slope is None and out[2].r2 is None and out[3].n == 1 and out[3].slope is None


def test_quantiles_within_rank_bound(spark, sf001):
    f = Inputs(spark, sf001).fct.where(F.col("nd").isNotNull())
    out = {(r.zone_id, r.year, r.month): r for r in A.approx_nd_quantiles(f).collect()}
    exact = f.select("zone_id", F.year("settlement_date").alias("y"), F.month("settlement_date").alias("m"), "nd").toPandas()
    for (z, y, m), g in exact.groupby(["zone_id", "y", "m"]):
        v = np.sort(g.nd.to_numpy())
        n = len(v)
        r = out[(z, y, m)]
        assert r.n == n
        for q, got in ((0.5, r.p50_nd), (0.95, r.p95_nd)):
            ranks = np.nonzero(v == got)[0]
            assert ranks.size and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_distinct_keys_within_five_percent(spark, sf001):
    raw = Inputs(spark, sf001).table("demand_records")
    approx = {r.target_date: r.approx_keys for r in A.approx_distinct_landed_keys(raw).collect()}
    exact = raw.groupBy("target_date").agg(F.count_distinct(F.struct("zone_id", "SETTLEMENT_DATE", "SETTLEMENT_PERIOD")).alias("n"))
    for r in exact.collect():
        assert abs(approx[r.target_date] - r.n) <= 0.05 * r.n


def test_emissions_match_uk_clock(spark):
    clock_day = dt.date(2024, 3, 31)
    f = fct(spark, [(1, clock_day, 1, 1000.0), (1, clock_day, 3, 2000.0)])
    c = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 31, 0, 0), 200), (1, dt.datetime(2024, 3, 31, 1, 0), 100)],
        "zone_id bigint, from_ts timestamp_ntz, actual_gco2_per_kwh bigint",
    )
    out = {r.settlement_period: r.tonnes_co2 for r in A.emissions_halfhourly(f, c).collect()}
    assert out == {1: 100.0, 3: 100.0}
