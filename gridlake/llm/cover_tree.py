"""Near-duplicate vectors: all pairs of one label above a cosine, by traversing two cover trees together.

A cover tree's levels are nested sets of centres with halving radii: every vector lies within
a level's radius of one of its centres. Two subtrees are set aside as soon as their centres lie
further apart than both subtrees reach and the link distance together. Nothing else is, so the
links are exact.

A label too large for one tree is split by centres that all tasks share. Every vector belongs to its
nearest centre, and is also taken to those whose vectors it could link with. So trees of far
centres never meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.components import components, spanning_links
from gridlake.llm.storage import stored
from gridlake.llm.vectors import matrix, usable

#: Vectors of one tree; a label with more is dealt to several.
BLOCK = 4096
#: Most shared centres, and vectors that they are chosen from. A centre with more than BLOCK vectors gets several trees.
MOST_CENTRES, SAMPLE = 4096, 16_384
MOST_PARTS = 1 << 32
RADII = (1.0, 0.5, 0.25, 0.125)
PAIRS = 200_000
SLACK = 1e-9


@dataclass
class Level:
    """Nodes of one level: their vectors, how far each subtree reaches, and where its children lie below."""

    centre: np.ndarray
    reach: np.ndarray
    first_child: np.ndarray
    children: np.ndarray


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all unit vectors of ``a`` and all of ``b``."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def _cover(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the number, in order of choice, of a centre within the radius. Centres are points."""
    owner, centres = np.full(len(points), -1), 0
    while len(free := np.flatnonzero(owner < 0)):
        some = free[:256]
        near = distances(points[some], points[some]) <= radius
        chosen: list[int] = []
        for k in range(len(some)):
            if not near[k, chosen].any():
                chosen.append(k)
        close = distances(points[free], points[some[chosen]])
        nearest = close.argmin(axis=1)
        held = close[np.arange(len(free)), nearest] <= radius
        held[chosen] = True  # of a centre rounding could say otherwise
        nearest[chosen] = np.arange(len(chosen))
        owner[free[held]] = centres + nearest[held]
        centres += len(chosen)
    return owner


def build(points: np.ndarray) -> tuple[list[Level], np.ndarray]:
    """The levels of a tree over unit vectors from the root down, and the points in leaf order."""
    paths = [np.zeros(len(points), dtype=np.int64)]
    for radius in RADII:  # each level splits the nodes above it
        own = np.empty(len(points), dtype=np.int64)
        above, made = paths[-1], 0
        order = np.argsort(above, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(above[order])) + 1):
            owner = _cover(points[members], radius) if len(members) > 1 else np.zeros(1, dtype=np.int64)
            own[members] = owner + made
            made += owner.max() + 1
        paths.append(own)
    order = np.argsort(paths[-1], kind="stable")
    points, paths = points[order], [p[order] for p in paths] + [np.arange(len(points))]
    levels = []
    for own, below in zip(paths, [*paths[1:], paths[-1]]):
        starts = np.flatnonzero(np.append(True, np.diff(own) > 0))
        node = np.cumsum(np.append(True, np.diff(own) > 0)) - 1
        off = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", points, points[starts][node]), 0))
        first = below[starts]
        levels.append(Level(points[starts], np.maximum.reduceat(off, starts), first, np.diff(np.append(first, below[-1] + 1))))
    return levels, order


def _children(a: Level, b: Level, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a child of i with a child of j, for each pair (i, j)."""
    times = a.children[i] * b.children[j]
    pair = np.repeat(np.arange(len(i)), times)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(times) - times, times)
    across = b.children[j][pair]
    return a.first_child[i][pair] + k // across, b.first_child[j][pair] + k % across


def near_pairs(a: list[Level], b: list[Level], within: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Leaf pairs that may lie within the distance, in portions."""
    waiting = [(0, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))]
    while waiting:
        level, i, j = waiting.pop()
        if level == len(a) - 1:
            yield i, j
            continue
        upper_a, upper_b, lower_a, lower_b = a[level], b[level], a[level + 1], b[level + 1]
        times = upper_a.children[i] * upper_b.children[j]
        for k in np.flatnonzero(times > 4096):  # large enough for a matrix product
            x, y = upper_a.first_child[i[k]], upper_b.first_child[j[k]]
            xs, ys = slice(x, x + upper_a.children[i[k]]), slice(y, y + upper_b.children[j[k]])
            for start in range(xs.start, xs.stop, 1024):
                rows = slice(start, min(start + 1024, xs.stop))
                apart = distances(lower_a.centre[rows], lower_b.centre[ys])
                p, q = np.nonzero(apart <= within + lower_a.reach[rows, None] + lower_b.reach[None, ys] + SLACK)
                waiting += [(level + 1, p[s : s + PAIRS] + start, q[s : s + PAIRS] + y) for s in range(0, len(p), PAIRS)]
        small = np.flatnonzero(times <= 4096)
        for part in np.split(small, np.flatnonzero(np.diff(np.cumsum(times[small]) // PAIRS)) + 1) if len(small) else []:
            p, q = _children(upper_a, upper_b, i[part], j[part])
            apart = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", lower_a.centre[p], lower_b.centre[q]), 0))
            near = apart <= within + lower_a.reach[p] + lower_b.reach[q] + SLACK
            if near.any():
                waiting.append((level + 1, p[near], q[near]))


def _links(rows: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """For each vector with links in these two blocks: how many, and one vector of its component."""
    sides = [rows[rows["block"] == b].reset_index(drop=True) for b in sorted(rows["block"].unique())]
    if len(sides) == 1 and rows["first"].iat[0] != rows["second"].iat[0]:
        return pd.DataFrame({"a": [], "b": [], "links": []})
    own = len(sides) == 1
    trees = []
    for side in sides:
        vectors = matrix(side["embedding"])
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares finite
        levels, order = build(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        trees.append((levels, vectors[order], side["vec_id"].to_numpy()[order], side["copies"].to_numpy()[order]))
    (tree_a, va, ids_a, copies_a), (tree_b, vb, ids_b, copies_b) = trees[0], trees[-1]
    shift = 0 if own else len(ids_a)
    ids = ids_a if own else np.concatenate([ids_a, ids_b])
    norm_a, norm_b = np.linalg.norm(va, axis=1), np.linalg.norm(vb, axis=1)
    links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    for i, j in near_pairs(tree_a, tree_b, math.sqrt(2 - 2 * least_cosine)):
        cosine = np.einsum("ij,ij->i", va[i], vb[j]) / (norm_a[i] * norm_b[j])
        held = cosine >= least_cosine
        if own:
            held &= i != j
        i, j = i[held], j[held]
        links += np.bincount(i, copies_b[j], len(ids)).astype(np.int64)
        if not own:
            links += np.bincount(j + shift, copies_a[i], len(ids)).astype(np.int64)
        known = np.flatnonzero(root != np.arange(len(ids)))
        a, b = spanning_links(np.concatenate([i, known]), np.concatenate([j + shift, root[known]]), len(ids))
        root = np.arange(len(ids))
        root[a] = b
    linked = links > 0
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]], "links": links[linked]})


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def chosen_centres(points: np.ndarray, most: int) -> np.ndarray:
    """Up to so many of the unit vectors, each the furthest from those before it, so that any first few cover all evenly."""
    chosen, off = [0], distances(points, points[:1])[:, 0]
    while len(chosen) < most and off.max() > 1e-6:
        chosen.append(int(off.argmax()))
        off = np.minimum(off, distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def within_reach(points: np.ndarray, centres: np.ndarray, least_cosine: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each unit vector's nearest centre, and all centres whose vectors it may link with.

    Vectors nearer to centre c than to centre o lie beyond the plane between both. A vector links across
    it only if its angle to that plane is no wider than the angle of links.
    """
    own, reached = [], []
    widest = math.sqrt(1 - min(max(least_cosine, 0.0), 1.0) ** 2)
    for start in range(0, len(points), 1024):
        along = points[start : start + 1024] @ centres.T
        nearest = along.argmax(axis=1)
        off = along[np.arange(len(along)), nearest][:, None] - along
        open_to = off <= widest * distances(centres[nearest], centres) + SLACK
        own.append(nearest)
        reached += [np.flatnonzero(row) for row in open_to]
    return np.concatenate(own), reached


def _dealt(distinct: DataFrame, least_cosine: float) -> DataFrame:
    """``distinct`` with each vector's ``block`` and the blocks that may hold its links, its own included (``others``)."""
    label = ["label", "width"]
    large = distinct.groupBy(*label).agg(F.count("*").alias("size")).filter(F.col("size") > BLOCK)
    most, total = large.agg(F.max("size"), F.sum("size")).first()
    small = distinct.join(large, label, "left_anti").withColumn("block", F.lit(0).cast("long")).withColumn("others", F.array("block"))
    if most is None:
        return small
    rows = distinct.join(large.drop("size"), label)
    drawn = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) <= 1_000_000 * SAMPLE / total).select("width", "embedding")
    centres = {
        width: chosen_centres(unit(matrix(some["embedding"])), min(MOST_CENTRES, -(-most // BLOCK)))
        for width, some in drawn.limit(2 * SAMPLE).toPandas().groupby("width")
    }

    def place(embedding: pd.Series) -> pd.DataFrame:
        own, reached = np.zeros(len(embedding), dtype=int), np.full(len(embedding), None)
        reached[:] = [[0]] * len(embedding)
        widths = embedding.map(len).to_numpy()
        for width in set(widths) & set(centres):
            some = np.flatnonzero(widths == width)
            own[some], near = within_reach(unit(matrix(embedding.iloc[some])), centres[width], least_cosine)
            for k, found in zip(some, near):
                reached[k] = found
        return pd.DataFrame({"own": own, "reached": reached})

    placed = stored(rows.withColumn("at", F.pandas_udf(place, "own int, reached array<int>")("embedding")), "placed-vectors")
    parts = (
        placed.groupBy(*label, "at.own").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
        .groupBy(*label).agg(F.map_from_entries(F.collect_list(F.struct("own", "parts"))).alias("parts"))
    )
    dealt = (
        placed.join(parts, label)
        .withColumn("block", F.expr(f"at.own * {MOST_PARTS}L + pmod(xxhash64(vec_id), parts[at.own])"))
        .withColumn("others", F.expr(
            f"flatten(transform(filter(at.reached, c -> map_contains_key(parts, c)), c -> sequence(c * {MOST_PARTS}L, c * {MOST_PARTS}L + parts[c] - 1)))"
        ))
    )
    return small.unionByName(dealt.select(small.columns))


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Links and groups among vectors of equal label: vec_id, n_links, component_id, kept.

    ``vectors`` needs distinct vec_ids, embedding and label; other columns are ignored. Two
    vectors of one label and length link if their cosine is at least ``least_cosine``.
    component_id is the smallest vec_id reachable by links, and kept marks that vector. Null
    labels and vectors that are null, zero or not finite throughout link with nothing. Equal
    vectors are compared once and count each. How many blocks a vector is copied to depends on the vectors:
    few if they form groups, most if they fill many dimensions evenly.
    """
    rows = usable(vectors.select("vec_id", "embedding", "label")).filter("label IS NOT NULL")
    distinct = stored(rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    distinct = distinct.withColumn("width", F.size("embedding"))
    tiles = (
        _dealt(distinct, least_cosine)
        .withColumn("other", F.explode("others"))
        .selectExpr("label", "width", "least(block, other) AS first", "greatest(block, other) AS second", "block", "vec_id", "embedding", "copies")
    )
    found = stored(
        tiles.groupBy("label", "width", "first", "second").applyInPandas(
            lambda g: _links(g, least_cosine), "a long, b long, links long"
        ),
        "vector-links",
    )
    groups = components(found)
    counted = found.groupBy("a").agg(F.sum("links").alias("links"))
    of_distinct = (
        distinct.join(counted, distinct.vec_id == counted.a, "left")
        .join(groups, distinct.vec_id == groups.node, "left")
        .selectExpr("label", "embedding", "coalesce(links, 0) + copies - 1 AS n_links", "coalesce(component, vec_id) AS component_id")
    )
    known = rows.join(of_distinct, ["label", "embedding"]).selectExpr("vec_id AS _id", "n_links", "component_id")
    return (
        vectors.select("vec_id").join(known, F.col("vec_id") == F.col("_id"), "left")
        .selectExpr("vec_id", "coalesce(n_links, 0L) AS n_links", "coalesce(component_id, vec_id) AS component_id")
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
