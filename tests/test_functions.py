"""Column functions on small made-up rows, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from gridlake.functions import dates as D
from gridlake.functions import parsing as P


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_name}")


def test_iso_date_accepts_time_suffix_and_rejects_junk(spark):
    df = one_column(spark, ["2024-01-05", "2024-01-05T00:00:00", "2024-02-30", "24-01-05", "2024-1-5", "junk", None])
    got = [r[0] for r in df.select(P.iso_date(F.col("x"))).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None]


def test_integer_text(spark):
    df = one_column(spark, ["7", "+7", "-3", "4.0", " 5", "99999999999", None])
    got = [r[0] for r in df.select(P.integer(F.col("x"))).collect()]
    assert got == [7, 7, -3, None, None, None, None]


def test_numbers(spark):
    df = one_column(spark, ["12", "-3", "1.5", ".5", "1.", "1e3", " 4", "NaN", "abc", None])
    rows = df.select(
        P.number_as_double(F.col("x")), P.number_as_bigint(F.col("x")), P.all_numbers([F.col("x")])
    ).collect()
    assert [r[2] for r in rows] == [True, True, True, True, True, False, False, False, False, True]
    assert [r[0] for r in rows][:5] == [12.0, -3.0, 1.5, 0.5, 1.0]
    assert [r[1] for r in rows][:5] == [12, -3, 2, 1, 1]


def test_all_numbers_over_many_fields(spark):
    df = spark.createDataFrame([("1", None, "2.5"), ("1", "x", "2"), (None, None, None)], "a string, b string, c string")
    got = [r[0] for r in df.select(P.all_numbers([F.col("a"), F.col("b"), F.col("c")])).collect()]
    assert got == [True, False, True]


def test_interval_ts_is_strict_and_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_column(spark, ["2024-01-05T00:30Z", "2024-03-31T01:00Z", "2024-01-05T00:30:00Z", "2024-13-01T00:00Z", None])
        got = [r[0] for r in df.select(P.interval_ts(F.col("x"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2024, 1, 5, 0, 30), dt.datetime(2024, 3, 31, 1, 0), None, None, None]


def test_calendar_parts(spark):
    df = one_column(spark, [dt.date(2024, 3, 31), dt.date(2024, 4, 1), dt.date(2023, 12, 31)], "date")
    d = F.col("x")
    rows = df.select(
        D.date_key(d), D.iso_day_of_week(d), D.is_weekend(d), D.month_name(d), D.day_name(d), D.financial_year(d)
    ).collect()
    assert [tuple(r) for r in rows] == [
        (20240331, 7, True, "March", "Sunday", 2023),
        (20240401, 1, False, "April", "Monday", 2024),
        (20231231, 7, True, "December", "Sunday", 2023),
    ]


def test_period_labels(spark):
    df = spark.createDataFrame([(p,) for p in (1, 2, 25, 48, 49, 50)], "x int")
    assert [r[0] for r in df.select(D.period_label(F.col("x"))).collect()] == [
        "00:00", "00:30", "12:00", "23:30", "24:00", "24:30"
    ]


def test_uk_clock_days(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = one_column(spark, [dt.date(2023, 10, 29), dt.date(2024, 3, 31), dt.date(2024, 1, 15), dt.date(2024, 7, 1)], "date")
        d = F.col("x")
        rows = df.select(D.half_hours_in_local_day(d), D.period_start_utc(d, F.lit(1)), D.period_start_utc(d, F.lit(5))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in rows] == [50, 46, 48, 48]
    assert rows[0][1] == dt.datetime(2023, 10, 28, 23, 0)
    assert rows[0][2] == dt.datetime(2023, 10, 29, 1, 0)
    assert rows[1][2] == dt.datetime(2024, 3, 31, 2, 0)
    assert rows[3][1] == dt.datetime(2024, 6, 30, 23, 0)


def test_utc_date_and_midnight(spark):
    df = spark.sql("select timestamp'2024-04-15 23:30:00+00:00' as t, date'2024-04-15' as d")
    r = df.select(D.utc_date(F.col("t")), D.utc_midnight_after(F.col("d"))).first()
    assert r[0] == dt.date(2024, 4, 15)
    assert r[1] == dt.datetime(2024, 4, 16, 0, 0)


def test_date_spine_bounds(spark):
    assert D.date_spine(spark, "2024-02-27", "2024-03-01").count() == 4
    assert D.date_spine(spark, "2024-03-02", "2024-03-01").count() == 0


def test_lone_empty_text_and_line_ends_are_no_numbers(spark):
    rows = spark.createDataFrame([("", None), (None, None), ("12\n", None), ("1.5", "-3"), ("1e3", None)], "a string, b string")
    got = [r[0] for r in rows.select(P.all_numbers([F.col("a"), F.col("b")])).collect()]
    assert got == [False, True, False, True, False]
    assert spark.sql("SELECT '12\n' AS t").select(P.integer(F.col("t"))).first()[0] is None


def test_all_numbers_takes_no_text_that_only_a_cast_would_read(spark):
    texts = ["-5", "--5", "-", "5-", "+5", "\x1f5", " 5", "5\t", "99999999999999999999", "-.5", "1,2"]
    df = spark.createDataFrame([(t, "7", None) for t in texts], "a string, b string, c string")
    got = [r[0] for r in df.select(P.all_numbers([F.col("a"), F.col("b"), F.col("c")])).collect()]
    assert got == [True, False, False, False, True, False, False, False, True, True, False]


def test_number_checks_of_many_fields_stay_out_of_fused_methods(spark):
    df = spark.createDataFrame([("1", "2")], "a string, b string").repartition(1)
    typed = df.select(P.all_numbers([F.col("a"), F.col("b")]), P.number_as_bigint(F.col("a")))
    plan = typed._jdf.queryExecution().executedPlan().toString()
    assert "forall" in plan and not any("*(" in line and "forall" in line for line in plan.splitlines())
