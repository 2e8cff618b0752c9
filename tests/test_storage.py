"""Keyed upsert on Parquet: first run, replace, insert, keep, idempotence, rejection, schema sync."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.sources import storage

SCHEMA = T.StructType([
    T.StructField("k", T.LongType()), T.StructField("day", T.DateType()), T.StructField("v", T.DoubleType()),
])


def table(path):
    return storage.KeyedTable(path, SCHEMA, ("k", "day"), storage.month_partition("day"))


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def d(s):
    import datetime as dt

    return dt.date.fromisoformat(s)


def rows_of(spark, t):
    return sorted(tuple(r) for r in storage.read_table(spark, t).collect())


@pytest.fixture
def fresh():
    return os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")


def test_first_run_creates_then_merge_replaces_inserts_keeps(spark, fresh):
    t = table(fresh)
    storage.merge_upsert(spark, t, frame(spark, [(1, d("2024-01-01"), 1.0), (2, d("2024-02-01"), 2.0)]))
    assert rows_of(spark, t) == [(1, d("2024-01-01"), 1.0), (2, d("2024-02-01"), 2.0)]
    storage.merge_upsert(spark, t, frame(spark, [(1, d("2024-01-01"), 10.0), (3, d("2024-03-01"), 3.0)]))
    want = [(1, d("2024-01-01"), 10.0), (2, d("2024-02-01"), 2.0), (3, d("2024-03-01"), 3.0)]
    assert rows_of(spark, t) == want
    storage.merge_upsert(spark, t, frame(spark, [(1, d("2024-01-01"), 10.0), (3, d("2024-03-01"), 3.0)]))
    assert rows_of(spark, t) == want


def test_rejects_repeated_or_null_keys_and_leaves_table(spark, fresh):
    t = table(fresh)
    storage.merge_upsert(spark, t, frame(spark, [(1, d("2024-01-01"), 1.0)]))
    for bad in ([(5, d("2024-01-02"), 1.0), (5, d("2024-01-02"), 2.0)], [(None, d("2024-01-02"), 1.0)]):
        with pytest.raises(storage.MergeRejected):
            storage.merge_upsert(spark, t, frame(spark, bad))
        assert rows_of(spark, t) == [(1, d("2024-01-01"), 1.0)]


def test_rejected_first_merge_creates_nothing(spark, fresh):
    t = table(fresh)
    with pytest.raises(storage.MergeRejected):
        storage.merge_upsert(spark, t, frame(spark, [(5, d("2024-01-02"), 1.0), (5, d("2024-01-02"), 2.0)]))
    assert storage.current(spark, fresh) is None


def test_rank_policy_keeps_the_greatest_row_whatever_the_order(spark, fresh):
    t = table(fresh)
    storage.merge_upsert(spark, t, frame(spark, [(1, d("2024-01-01"), 5.0)]), keep="rank", order=["v"])
    storage.merge_upsert(spark, t, frame(spark, [(1, d("2024-01-01"), 3.0), (2, d("2024-01-03"), 1.0)]), keep="rank", order=["v"])
    assert rows_of(spark, t) == [(1, d("2024-01-01"), 5.0), (2, d("2024-01-03"), 1.0)]


def test_schema_sync_rewrites_old_partitions(spark, fresh):
    t = table(fresh)
    old = spark.createDataFrame([(1, d("2023-12-01"), 7, "v1")], "k bigint, day date, v int, note string")
    old.withColumn("m", F.lit(202312)).write.partitionBy("m").parquet(fresh)
    storage.merge_upsert(spark, t, frame(spark, [(2, d("2024-01-01"), 2.5)]))
    stored = storage.read(spark, fresh)
    assert "note" not in stored.columns
    assert dict(stored.dtypes)["v"] == "double"
    assert rows_of(spark, t) == [(1, d("2023-12-01"), 7.0), (2, d("2024-01-01"), 2.5)]


def test_sync_schema_adds_casts_and_drops(spark):
    df = spark.createDataFrame([(1, 2, "x")], "k int, v int, extra string")
    out = storage.sync_schema(df, SCHEMA)
    assert out.columns == ["k", "day", "v"]
    assert [tuple(r) for r in out.collect()] == [(1, None, 2.0)]


def test_replace_groups_replaces_only_present_groups(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="groups-"), "raw")
    schema = T.StructType([T.StructField("zone_id", T.LongType()), T.StructField("target_date", T.DateType()), T.StructField("x", T.StringType())])
    first = spark.createDataFrame([(1, d("2024-01-01"), "a"), (1, d("2024-01-01"), "b"), (2, d("2024-01-01"), "c")], schema)
    storage.replace_groups(spark, path, schema, first, ["zone_id", "target_date"], F.col("target_date"))
    storage.replace_groups(spark, path, schema, spark.createDataFrame([(1, d("2024-01-01"), "z")], schema), ["zone_id", "target_date"], F.col("target_date"))
    got = sorted(tuple(r) for r in storage.read(spark, path, schema).collect())
    assert got == [(1, d("2024-01-01"), "z"), (2, d("2024-01-01"), "c")]


def test_a_mixed_old_table_is_synced_partition_by_partition(spark, fresh):
    t = table(fresh)
    spark.createDataFrame([(1, d("2023-12-01"), "7")], "k bigint, day date, v string").write.parquet(f"{fresh}/m=202312")
    spark.createDataFrame([(2, d("2024-01-01"), 2.5)], SCHEMA).write.parquet(f"{fresh}/m=202401")
    assert storage.sync_stored_schema(spark, t) and not storage.sync_stored_schema(spark, t)
    assert rows_of(spark, t) == [(1, d("2023-12-01"), 7.0), (2, d("2024-01-01"), 2.5)]


@pytest.mark.parametrize("after", [False, True])
def test_a_stop_around_publishing_loses_nothing(spark, fresh, monkeypatch, after):
    t, publish = table(fresh), storage.publish
    first = [(1, d("2024-01-01"), 1.0), (2, d("2024-01-02"), 2.0)]
    group, month = ["k", "day"], storage.month_partition("day")()
    old = spark.createDataFrame([(9, d("2024-01-05"), "9")], "k bigint, day date, v string")
    changes = [
        (lambda: storage.merge_upsert(spark, t, frame(spark, [(1, d("2024-01-01"), 5.0)])), [(1, d("2024-01-01"), 5.0), first[1]]),
        (lambda: storage.replace_groups(spark, fresh, SCHEMA, frame(spark, [(2, d("2024-01-02"), 6.0)]), group, month), [(1, d("2024-01-01"), 5.0), (2, d("2024-01-02"), 6.0)]),
        (lambda: storage.sync_stored_schema(spark, t), [(9, d("2024-01-05"), 9.0)]),
    ]

    def stop(*args):
        if after:
            publish(*args)
        raise InterruptedError

    storage.merge_upsert(spark, t, frame(spark, first))
    for k, (change, expected) in enumerate(changes):
        if k == 2:
            storage.materialize_table(spark, old, fresh, month)
        before = [(9, d("2024-01-05"), 9.0)] if k == 2 else rows_of(spark, t)
        monkeypatch.setattr(storage, "publish", stop)
        with pytest.raises(InterruptedError):
            change()
        monkeypatch.setattr(storage, "publish", publish)
        if k < 2:
            assert rows_of(spark, t) == (expected if after else before)
        change()
        assert rows_of(spark, t) == expected


def test_few_files_per_partition_however_many_tasks(spark, fresh):
    rows = spark.range(4000).selectExpr("id AS k", "date_add(DATE'2024-01-01', int(id % 90)) AS day", "double(id) AS v").repartition(40)
    storage.merge_upsert(spark, table(fresh), rows)
    for folder in storage.current(spark, fresh).partitions.values():
        assert len([f for f in os.listdir(f"{fresh}/{folder}") if f.endswith(".parquet")]) <= 2


def test_a_group_without_rows_is_emptied(spark, fresh):
    month = storage.month_partition("day")()
    storage.replace_groups(spark, fresh, SCHEMA, frame(spark, [(1, d("2024-01-01"), 1.0), (2, d("2024-01-01"), 2.0)]), ["k"], month)
    storage.replace_groups(spark, fresh, SCHEMA, frame(spark, []), ["k", "day"], month, frame(spark, [(1, d("2024-01-01"), None)]))
    assert rows_of(spark, table(fresh)) == [(2, d("2024-01-01"), 2.0)]
