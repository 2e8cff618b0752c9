"""Connected components of a link table, by rounds of star contraction on Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import stored


def spanning_links(left: np.ndarray, right: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At most n - 1 links with the same components as the given links between rows 0 to n - 1."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[left], label[right])
        now = label.copy()
        np.minimum.at(now, label[left], least)
        np.minimum.at(now, label[right], least)
        now = now[now]
        while not np.array_equal(now, now[now]):
            now = now[now]
        if np.array_equal(now, label):
            break
        label = now[label]
    rows = np.flatnonzero(label != np.arange(n))
    return rows, label[rows]


def _nearest_below(links: DataFrame) -> DataFrame:
    """(u, v) links with the least node among u and its v, as ``least``; both sides grow with the links, so neither is broadcast."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
    return links.join(least.hint("merge"), "u")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long): the smallest node reachable.

    Links with a null end and links of a node with itself are ignored. Each round hangs a
    node's larger neighbours, then its smaller ones, on the smallest neighbour, until every
    component is a star. No round gathers a node's neighbours: only their minimum is taken.
    """
    links = links.filter("a <> b").selectExpr("greatest(a, b) AS u", "least(a, b) AS v").distinct()
    links, seen = stored(links, "links"), None
    while True:
        both = links.union(links.selectExpr("v", "u"))
        large = _nearest_below(both).filter("v > u").selectExpr("v AS u", "least AS v").distinct()
        small = _nearest_below(large).select(
            F.explode(F.expr("array(struct(u, least AS v), struct(v AS u, least AS v))")).alias("link")
        )
        links = stored(small.select("link.*").filter("u <> v").distinct(), "links")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("sum(u % 1000003)")).first()
        if now == seen:
            break
        seen = now
    return links.selectExpr("u AS node", "v AS component").union(
        links.selectExpr("v AS node", "v AS component").distinct()
    )
