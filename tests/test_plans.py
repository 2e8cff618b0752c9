"""Physical plans: broadcast calendar, no Python evaluation, pushed filters and pruned partitions."""

from pyspark.sql import functions as F

from gridlake.functions import parsing
from gridlake.jobs import reports
from gridlake.plans import modelling
from gridlake.plans.warehouse import Inputs
from rows import demand_frame, demand_row


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_broadcasts_the_calendar(spark, sf0001):
    text = plan(Inputs(spark, sf0001).fct)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_reports_stay_in_the_jvm(spark, sf0001):
    for name in ["daily_demand_rollup", "emissions_halfhourly", "gap_fill_interpolation", "carbon_trend", "demand_profile"]:
        text = plan(getattr(reports, name)(spark, sf0001))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_carbon_scan_pushes_the_actual_filter(spark, sf0001):
    text = plan(Inputs(spark, sf0001).silver_carbon)
    assert "IsNotNull(intensity.actual)" in text


def test_dedup_reduces_each_key_before_the_shuffle(spark, sf0001):
    from gridlake.plans import silver

    text = plan(silver.silver_demand(Inputs(spark, sf0001).bronze_demand))
    before_exchange = text.split("Exchange hashpartitioning")[1]
    assert "partial_max" in before_exchange


def test_hot_key_with_a_third_of_the_rows(spark):
    import datetime as dt

    from gridlake.plans import silver
    from rows import STAMP, demand_frame, demand_row

    hot = [demand_row(period="7", nd=str(i), stamp=STAMP + dt.timedelta(seconds=i % 50)) for i in range(3000)]
    rest = [demand_row(zone=z, period=str(p), nd="1") for z in range(2, 22) for p in range(1, 49)][:6000]
    out = silver.silver_demand(demand_frame(spark, hot + rest).repartition(16))
    rows = {(r.zone_id, r.settlement_period): r.nd for r in out.collect()}
    assert len(rows) == 1 + len({(z, p) for z in range(2, 22) for p in range(1, 49)} & {(r[1], int(r[3])) for r in rest})
    assert rows[(1, 7)] == max(float(i) for i in range(3000) if i % 50 == 49)


def test_instants_run_their_pattern_once(spark):
    read = spark.range(1).select(parsing.any_instant(F.col("id").cast("string")).alias("instant"))
    assert plan(read).count("regexp_replace") == 1


def test_clusters_do_not_derive_the_shapes_again(spark, sf0001):
    assert "Window" not in plan(reports.kmeans_daily_profiles(spark, sf0001))


def test_lags_of_demand_need_no_joins(spark):
    history = spark.range(9).selectExpr("id AS zone_id", "DATE'2024-01-01' AS settlement_date", "1 AS settlement_period", "1D AS nd")
    zones = spark.range(9).selectExpr("id AS zone_id", "1D AS typical_demand_mw")
    assert modelling.forecast_features(history, zones)._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
