"""Stored tables on plain Parquet: keyed merge (upsert), schema sync, group replacement and overwrites.

A stored table is a folder of immutable data folders and small numbered version
files::

    <table>/data/<id>/<partition>/part-*.parquet
    <table>/versions/00000012.json      schema, and the data folder of each partition

Every change first writes the partitions it touches into new data folders and
then publishes them with one rename of a version file. Readers follow the last
version file, so they never see a change half done, and a job that stops at any
point leaves the table as it was; doing it again gives the same table. Replaced
data folders stay for readers that still use them, until the folder's owner
expires them. A table assumes a single writer at a time.

A folder that holds plain partition folders and no version file yet is read as a
table of an unknown older schema.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.operators.dedup import latest_by_key

PARTITION = "_partition"


class MergeRejected(ValueError):
    """A merge source has null or repeated keys; the stored table was left unchanged."""


@dataclass(frozen=True)
class KeyedTable:
    """Location and layout of a stored keyed table."""

    path: str
    schema: T.StructType
    key: tuple[str, ...]
    partition_value: Callable[[], Column]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


@dataclass(frozen=True)
class Version:
    """One published state of a table: its schema and each partition's data folder, relative to the table.

    ``made_from`` names, for a table derived from another, what each partition was made from.
    """

    number: int
    schema: T.StructType | None
    partitions: dict[str, str]
    made_from: dict[str, str] = field(default_factory=dict)


def month_partition(column: str) -> Callable[[], Column]:
    """Partition value yyyymm of a date or timestamp column."""
    return lambda: (F.year(column) * 100 + F.month(column)).cast("int")


# ---------------------------------------------------------------- folders and versions


def _path(spark: SparkSession, path: str):
    """(file system, path) in Hadoop's terms."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made in this run."""
    fs, p = _path(spark, path)
    fs.delete(p, True)


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def _partition_folders(spark: SparkSession, path: str) -> dict[str, str]:
    return {n.split("=", 1)[1]: n for n in _names(spark, path) if "=" in n}


def current(spark: SparkSession, path: str) -> Version | None:
    """The last published version of the table at ``path``, or None when nothing is stored there."""
    numbers = [n for n in _names(spark, f"{path}/versions") if n.endswith(".json") and not n.startswith((".", "_"))]
    if numbers:
        text = spark.read.text(f"{path}/versions/{numbers[-1]}", wholetext=True).first()[0]
        content = json.loads(text)
        return Version(int(numbers[-1][:-5]), T.StructType.fromJson(content["schema"]), content["partitions"], content.get("made_from", {}))
    plain = _partition_folders(spark, path)
    return Version(0, None, plain) if plain else None


def publish(
    spark: SparkSession, path: str, schema: T.StructType, partitions: dict[str, str], made_from: dict[str, str] | None = None
) -> None:
    """Make these data folders the table's content, at once, by renaming a version file into place."""
    before = current(spark, path)
    name = f"{(before.number if before else 0) + 1:08d}.json"
    content = json.dumps({"schema": json.loads(schema.json()), "partitions": partitions, "made_from": made_from or {}})
    fs, draft = _path(spark, f"{path}/versions/_{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(content.encode()))
    out.close()
    if not fs.rename(draft, _path(spark, f"{path}/versions/{name}")[1]):
        raise OSError(f"could not publish {name} of {path}")


def write_partitions(df: DataFrame, path: str, value: Column | None = None) -> dict[str, str]:
    """Write ``df`` into a new data folder of the table, unpublished; returns each partition's folder.

    Rows are gathered by partition first, so a partition gets few files however
    many tasks made its rows; large partitions are still split.
    """
    folder = f"data/{uuid.uuid4().hex}"
    if value is None:
        df.write.parquet(f"{path}/{folder}")
        return {"all": folder}
    df.withColumn(PARTITION, value).hint("rebalance", PARTITION).write.partitionBy(PARTITION).parquet(f"{path}/{folder}")
    return {k: f"{folder}/{n}" for k, n in _partition_folders(df.sparkSession, f"{path}/{folder}").items()}


def read(spark: SparkSession, path: str, schema: T.StructType | None = None, partitions: Sequence[str] | None = None) -> DataFrame:
    """Rows of the table's current version, all or those of some partitions, under ``schema`` (default: as stored)."""
    version = current(spark, path)
    if version is None and schema is None:
        raise FileNotFoundError(f"no table at {path}")
    held = version.partitions if version else {}
    folders = [f"{path}/{f}" for k, f in held.items() if partitions is None or k in partitions]
    schema = schema or version.schema
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders).select(*_quoted([f.name for f in schema.fields]))


def _quoted(names: Sequence[str]) -> list[str]:
    return [f"`{n}`" for n in names]


def read_table(spark: SparkSession, table: KeyedTable, partitions: Sequence[str] | None = None) -> DataFrame:
    """The stored rows under the table's current schema, columns in order."""
    return read(spark, table.path, table.schema, partitions)


# ---------------------------------------------------------------- schema sync


def sync_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of ``df`` under ``schema``: columns cast, missing ones null, extra ones dropped."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def sync_stored_schema(spark: SparkSession, table: KeyedTable) -> bool:
    """Rewrite every stored partition under the current schema if the published one differs.

    New columns are null in old rows, removed ones are dropped and kept ones are
    cast. Without a published schema each partition is read by its own files'.
    Returns True when a rewrite happened.
    """
    version = current(spark, table.path)
    if version is None:
        return False
    same = lambda s: [(f.name, f.dataType) for f in s.fields]
    if version.schema is not None and same(version.schema) == same(table.schema):
        return False
    folders = [f"{table.path}/{f}" for f in version.partitions.values()]
    if version.schema is not None:
        old = sync_schema(spark.read.schema(version.schema).parquet(*folders), table.schema)
    else:
        old = reduce(DataFrame.unionByName, [sync_schema(spark.read.parquet(f), table.schema) for f in folders])
    publish(spark, table.path, table.schema, write_partitions(old, table.path, table.partition_value()))
    return True


# ---------------------------------------------------------------- changes


def check_keys(df: DataFrame, key: Sequence[str]) -> int:
    """Number of key values that are null in any part or occur more than once."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    bad = (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | any_null)
    )
    return bad.count()


def _staged(spark: SparkSession, table: KeyedTable, folders: Sequence[str]) -> DataFrame:
    return spark.read.schema(table.schema).parquet(*[f"{table.path}/{f}" for f in folders])


def _stage(spark: SparkSession, table: KeyedTable, source: DataFrame) -> dict[str, str]:
    """Write a merge source as unpublished partitions, check its keys and sync the stored schema."""
    new = write_partitions(source.select(*_quoted(table.columns)), table.path, table.partition_value())
    if new:
        if check_keys(_staged(spark, table, list(new.values())), table.key):
            raise MergeRejected(f"merge source for {table.path} has null or repeated keys")
        sync_stored_schema(spark, table)
    return new


def merge_upsert(
    spark: SparkSession,
    table: KeyedTable,
    source: DataFrame,
    keep: str = "source",
    order: Sequence[str] | None = None,
) -> None:
    """Merge ``source`` into the stored table by key.

    ``keep="source"``: a key in the source takes the source row, new keys are
    inserted, keys only in the table stay. ``keep="rank"``: a key keeps
    whichever row, stored or new, ranks first by ``order`` (columns compared
    descending, null lowest, as in ``latest_by_key``).

    The first merge creates the table. A source with null or repeated keys is
    rejected with ``MergeRejected`` before anything is published. A stored schema
    that differs from the current one is synced first. The source is written
    once; partitions that the table doesn't have yet take those files as they are.
    """
    if keep not in ("source", "rank") or (keep == "rank" and not order):
        raise ValueError("keep is 'source', or 'rank' with an order")
    new = _stage(spark, table, source)
    if not new:
        return
    version = current(spark, table.path)
    held = version.partitions if version else {}
    if shared := [k for k in new if k in held]:
        target, fresh = read_table(spark, table, shared), _staged(spark, table, [new[k] for k in shared])
        if keep == "source":
            merged = target.join(fresh.select(*table.key), list(table.key), "left_anti").unionByName(fresh)
        else:
            merged = latest_by_key(target.unionByName(fresh), table.key, order, table.columns)
        new |= write_partitions(merged.select(*_quoted(table.columns)), table.path, table.partition_value())
    publish(spark, table.path, table.schema, held | new)


def merge_changes(
    spark: SparkSession, table: KeyedTable, source: DataFrame, order: Sequence[str], compared: Sequence[str]
) -> dict[str, int]:
    """Merge ``source`` like ``merge_upsert`` by rank, leaving partitions alone in which no row changes.

    Returns, for each rewritten partition, the number of keys that were inserted or whose row now
    differs in one of the ``compared`` columns. Merging the same source again rewrites nothing.
    """
    new = _stage(spark, table, source)
    if not new:
        return {}
    version = current(spark, table.path)
    held = version.partitions if version else {}
    fresh = _staged(spark, table, list(new.values())).alias("n")
    stored = read_table(spark, table, [k for k in new if k in held]).alias("o")
    rank = lambda side: F.struct(*[F.col(f"{side}.`{c}`") for c in [*order, *[c for c in table.columns if c not in (*table.key, *order)]]])
    same_key = reduce(lambda a, b: a & b, [F.col(f"n.`{k}`") == F.col(f"o.`{k}`") for k in table.key])
    missing = F.col(f"o.`{table.key[0]}`").isNull()
    equal = reduce(lambda a, b: a & b, [F.col(f"n.`{c}`").eqNullSafe(F.col(f"o.`{c}`")) for c in compared])
    winners = fresh.join(stored, same_key, "left").where(missing | (rank("n") > rank("o"))).select("n.*", (missing | ~equal).alias("_differs"))
    won = write_partitions(winners, table.path, table.partition_value())
    if not won:
        return {}
    rows = spark.read.schema(winners.schema).parquet(*[f"{table.path}/{f}" for f in won.values()])
    counts = rows.groupBy(table.partition_value().cast("string").alias("p")).agg(F.count_if("_differs").alias("n")).collect()
    if shared := [k for k in won if k in held]:
        changed = _staged(spark, table, [won[k] for k in shared])
        kept = read_table(spark, table, shared).join(changed.select(*table.key), list(table.key), "left_anti")
        merged = kept.unionByName(changed).select(*_quoted(table.columns))
        held = held | write_partitions(merged, table.path, table.partition_value())
    publish(spark, table.path, table.schema, held | {k: new[k] for k in won if k not in held})
    return {r["p"]: r["n"] for r in counts}


def drop_partitions(spark: SparkSession, path: str, names: Sequence[str]) -> None:
    """Take whole partitions out of the table; those it doesn't have are ignored."""
    version = current(spark, path)
    if version and set(names) & version.partitions.keys():
        kept = {k: f for k, f in version.partitions.items() if k not in names}
        publish(spark, path, version.schema, kept, version.made_from)


def replace_groups(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    rows: DataFrame,
    group: Sequence[str],
    partition_value: Column,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Replace all stored rows of each group in ``groups`` by those in ``rows``; other groups stay.

    ``groups`` has the ``group`` columns and defaults to those of ``rows``; a
    group without rows is emptied. ``partition_value`` is computed from the group
    columns, so a group lies in one partition, and only partitions that hold a
    replaced group are rewritten. Returns ``rows`` as they were written.
    """
    cols = [f.name for f in schema.fields]
    new = write_partitions(rows.select(*_quoted(cols)), path, partition_value)
    staged = lambda folders: spark.read.schema(schema).parquet(*[f"{path}/{f}" for f in folders])
    written = staged(new.values()) if new else spark.createDataFrame([], schema)
    version = current(spark, path)
    held = version.partitions if version else {}
    if groups is None:
        groups = written.select(*group) if new else None
    if held and groups is not None:
        groups = groups.select(*group).distinct()
        value = groups.select(partition_value.cast("string").alias("p")).distinct()
        touched = [r["p"] for r in value.collect() if r["p"] in held]
        if touched:
            same = reduce(lambda a, b: a & b, [F.col(f"s.{c}").eqNullSafe(F.col(f"g.{c}")) for c in group])
            kept = read(spark, path, schema, touched).alias("s").join(groups.alias("g"), same, "left_anti")
            shared = [new[k] for k in touched if k in new]
            merged = kept.unionByName(staged(shared)) if shared else kept
            held = {k: f for k, f in held.items() if k not in touched}
            new = {k: f for k, f in new.items() if k not in touched} | write_partitions(merged, path, partition_value)
    publish(spark, path, schema, held | new)
    return written


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def materialize_table(spark: SparkSession, df: DataFrame, path: str, partition_value: Column | None = None) -> DataFrame:
    """Replace the table stored at ``path`` with ``df`` and return the stored rows."""
    publish(spark, path, df.schema, write_partitions(df, path, partition_value))
    return read(spark, path)
