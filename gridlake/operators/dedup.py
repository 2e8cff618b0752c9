"""Latest-row deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return f"`{name}`"


def latest_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the greatest by ``order`` (all descending, null lowest).

    Remaining columns break any tie that is left, so the winner never depends on
    input order or partitioning, and exact repeats count once. The winner is
    found with ``max`` over a struct, which Spark aggregates partially before
    the shuffle: a key holding a large share of all rows is reduced on the map
    side rather than gathered into one task.
    """
    key = list(key)
    columns = [c for c in (columns or df.columns) if c not in key]
    payload = list(order) + [c for c in columns if c not in order]
    best = df.groupBy(*[_q(k) for k in key]).agg(
        F.max(F.struct(*[F.col(_q(c)) for c in payload])).alias("_best")
    )
    return best.select(*[_q(k) for k in key], *[F.col("_best")[c].alias(c) for c in columns])

