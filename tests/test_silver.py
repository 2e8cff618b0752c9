"""Silver typing, quarantine and deduplication on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlake.plans import silver
from rows import STAMP, demand_frame, demand_row

LATER = STAMP + dt.timedelta(hours=5)


def test_winner_is_newest_then_landing_then_measures(spark):
    rows = [
        demand_row(nd="100", stamp=STAMP),
        demand_row(nd="90", stamp=LATER),  # newest stamp wins
        demand_row(period="2", nd="50", landing="2024-01-02", stamp=STAMP),
        demand_row(period="2", nd="40", landing="2024-01-05", stamp=STAMP),  # later landing wins the tie
        demand_row(period="3", nd="7", stamp=STAMP),
        demand_row(period="3", nd="8", stamp=STAMP),  # same stamp and landing: greater measure wins
        demand_row(period="4", nd=None, stamp=STAMP),
        demand_row(period="4", nd="1", stamp=STAMP),  # null is lowest
    ]
    got = {r.settlement_period: r.nd for r in silver.silver_demand(demand_frame(spark, rows)).collect()}
    assert got == {1: 90.0, 2: 40.0, 3: 8.0, 4: 1.0}


def test_result_ignores_input_order_repeats_and_partitioning(spark):
    rows = [demand_row(zone=z, period=str(p), nd=str(n), stamp=STAMP + dt.timedelta(minutes=n))
            for z in (1, 2) for p in range(1, 5) for n in range(5)]
    one = silver.silver_demand(demand_frame(spark, rows)).collect()
    shuffled = demand_frame(spark, list(reversed(rows)) + rows[:7]).repartition(5)
    two = silver.silver_demand(shuffled).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, two))
    assert len(one) == 8


def test_quarantine_reasons_in_order(spark):
    rows = [
        demand_row(date=None),
        demand_row(date="2024-13-45"),
        demand_row(period=None),
        demand_row(period="x1"),
        demand_row(period="0"),
        demand_row(period="49"),
        demand_row(nd="12a"),
        demand_row(date="2024-01-01T00:00:00", nd=None),  # valid: suffix ignored, null measure is fine
        demand_row(date="2000-01-01"),  # valid here; outside the calendar is not a quarantine reason
    ]
    df = demand_frame(spark, rows)
    reasons = [r.reason for r in silver.with_reject_reason(df).collect()]
    assert reasons == ["null_date", "bad_date", "null_period", "bad_period", "period_out_of_range",
                       "period_out_of_range", "bad_number", None, None]
    q = silver.quarantine_demand(df)
    assert q.count() == 7
    assert q.where(F.col("SETTLEMENT_PERIOD") == "x1").first().SETTLEMENT_DATE == "2024-01-01"


def test_bad_number_fails_the_build(spark):
    df = demand_frame(spark, [demand_row(nd="12a")])
    with pytest.raises(Exception, match="not a number"):
        silver.silver_demand(df).collect()


def test_carbon_parse_and_dedup(spark):
    from gridlake.schemas import CARBON_RAW

    def c(fr, actual, forecast, idx, stamp, landing="2024-01-05"):
        return (dt.date.fromisoformat(landing), 1, fr, "2024-01-05T01:00Z", (forecast, actual, idx), stamp)

    rows = [
        c("2024-01-05T00:30Z", 100, 110, "low", STAMP),
        c("2024-01-05T00:30Z", None, 120, "low", LATER),  # no actual: never replaces one with an actual
        c("2024-01-05T01:00Z", 90, None, "Moderate ", STAMP),  # null forecast kept; index text kept exactly
    ]
    out = {r.from_ts: r for r in silver.silver_carbon(spark.createDataFrame(rows, CARBON_RAW)).collect()}
    assert out[dt.datetime(2024, 1, 5, 0, 30)].actual_gco2_per_kwh == 100
    assert out[dt.datetime(2024, 1, 5, 1, 0)]["index"] == "Moderate "
    bad = spark.createDataFrame([c("2024-01-05T00:30:00Z", 1, 1, "low", STAMP)], CARBON_RAW)
    with pytest.raises(Exception, match="yyyy-MM-ddTHH:mmZ"):
        silver.silver_carbon(bad).collect()


def test_quarantine_follows_corrected_landings(spark, tmp_path):
    from gridlake.plans.warehouse import Warehouse, read_quarantine, write_quarantine

    wh = Warehouse(str(tmp_path / "wh"))
    bad, good = demand_row(period="0"), demand_row()
    other = demand_row(zone=2, period="0")
    write_quarantine(demand_frame(spark, [bad, other]), wh)
    assert read_quarantine(spark, wh).count() == 2
    write_quarantine(demand_frame(spark, [good]), wh)
    assert [r.zone_id for r in read_quarantine(spark, wh).collect()] == [2]
    for load in ("batch 0", "batch 1", "batch 1"):  # a replayed micro-batch adds its rejects once, equal rows of others stay
        write_quarantine(demand_frame(spark, [bad, bad]), wh, load)
    assert sorted(r.zone_id for r in read_quarantine(spark, wh).collect()) == [1, 1, 1, 1, 2]


def test_a_merge_tests_measure_texts_once_unless_one_is_bad(spark, tmp_path, monkeypatch):
    from gridlake.plans.warehouse import Warehouse, merge_silver_demand, read_silver_demand

    tested, all_numbers = [], silver.P.all_numbers
    monkeypatch.setattr(silver.P, "all_numbers", lambda texts: tested.append(len(texts)) or all_numbers(texts))
    wh = Warehouse(str(tmp_path / "wh"))
    merge_silver_demand(spark, wh, demand_frame(spark, [demand_row(nd="12.5"), demand_row(period="2", nd=None), demand_row(period="0")]))
    assert len(tested) == 1
    assert sorted((r.settlement_period, r.nd) for r in read_silver_demand(spark, wh).collect()) == [(1, 12.5), (2, None)]
    with pytest.raises(Exception, match="not a number"):
        merge_silver_demand(spark, wh, demand_frame(spark, [demand_row(nd="12.5x")]))
    assert len(read_silver_demand(spark, wh).collect()) == 2
