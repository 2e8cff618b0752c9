"""Declarative data-quality rules and their evaluation.

A rule names a table (``model``), a check and its column(s). Each check has a
violations form (rows or values that break it) and a count form used by the
report. The report evaluates all rules of a table in as few passes as it can:
every not-null rule of a table is one column of a single aggregate, and every
accepted-values rule of a table shares one pass over the offending values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class Rule:
    model: str
    check: str  # not_null, unique, accepted_values, unique_combination, relationships
    columns: tuple[str, ...]
    values: tuple = ()
    parent: tuple[str, str] | None = None  # (model, column) for relationships
    blocks: tuple[str, ...] = field(default=(), compare=False)

    @property
    def column(self) -> str:
        return ",".join(self.columns)


# ---------------------------------------------------------------- violations


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-null value occurring more than once, with its count."""
    return (
        df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    keys = parent.select(F.col(field_name).alias(column)).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repeated combinations with their count ``n``; null values form their own groups."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


# ---------------------------------------------------------------- report


def _row(rule: Rule, failures) -> DataFrame:
    return failures.select(
        F.lit(rule.model).alias("model"), F.lit(rule.check).alias("check"),
        F.lit(rule.column).alias("column"), F.col("failures").cast("long").alias("failures"),
    )


def _not_null_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    wide = df.agg(*[F.count_if(F.col(r.columns[0]).isNull()).alias(f"_r{i}") for i, r in enumerate(rules)])
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(r.model).alias("model"), F.lit(r.check).alias("check"),
                 F.lit(r.column).alias("column"), F.col(f"_r{i}").cast("long").alias("failures"))
        for i, r in enumerate(rules)
    ])).alias("r"))
    return stacked.select("r.*")


def _accepted_counts(spark: SparkSession, df: DataFrame, rules: list[Rule]) -> DataFrame:
    offending = df.select(F.explode(F.array(*[
        F.when(
            F.col(r.columns[0]).isNotNull() & ~F.col(r.columns[0]).isin(*r.values),
            F.struct(F.lit(i).alias("rule"), F.col(r.columns[0]).cast("string").alias("value")),
        )
        for i, r in enumerate(rules)
    ])).alias("o")).where(F.col("o").isNotNull()).select("o.*").distinct()
    counts = offending.groupBy("rule").agg(F.count(F.lit(1)).alias("failures"))
    ids = spark.createDataFrame(
        [(i, r.model, r.check, r.column) for i, r in enumerate(rules)],
        "rule int, model string, check string, column string",
    )
    return ids.join(counts, "rule", "left").select(
        "model", "check", "column", F.coalesce("failures", F.lit(0)).cast("long").alias("failures")
    )


def quality_report(spark: SparkSession, tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Evaluate ``rules`` over ``tables`` into (model, check, column, failures, passed)."""
    parts: list[DataFrame] = []
    for model, df in tables.items():
        mine = [r for r in rules if r.model == model]
        not_null = [r for r in mine if r.check == "not_null"]
        if not_null:
            parts.append(_not_null_counts(df, not_null))
        accepted = [r for r in mine if r.check == "accepted_values"]
        if accepted:
            parts.append(_accepted_counts(spark, df, accepted))
        for r in mine:
            if r.check == "unique":
                v = check_unique(df, r.columns[0])
                parts.append(_row(r, v.agg(F.count(F.lit(1)).alias("failures"))))
            elif r.check == "unique_combination":
                v = check_unique_combination(df, r.columns)
                parts.append(_row(r, v.agg(F.count(F.lit(1)).alias("failures"))))
            elif r.check == "relationships":
                parent_model, parent_col = r.parent
                v = check_relationship(df, r.columns[0], tables[parent_model], parent_col)
                parts.append(_row(r, v.agg(F.count(F.lit(1)).alias("failures"))))
            elif r.check not in ("not_null", "accepted_values"):
                raise ValueError(f"unknown check {r.check!r}")
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)


def blocked_models(report: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Tables built from a model with a failed rule: (model, blocked_by)."""
    failed = report.where(~F.col("passed")).select("model").distinct()
    edges = {(r.model, b) for r in rules for b in r.blocks}
    spark = report.sparkSession
    downstream = spark.createDataFrame(sorted(edges) or [("", "")], "model string, blocks string")
    return failed.join(downstream, "model").select(F.col("blocks").alias("model"), F.col("model").alias("blocked_by")).distinct()
