"""Nearest neighbours by inner product, found in a kd-tree over few stable projections.

A Gaussian projection to m dimensions turns a distance d into d * sqrt(chi-squared with m
degrees of freedom). Neighbours are verified in order of projected distance. The search of a
query ends once a vector nearer than its k-th best would very likely have come by then.

The top of the tree is shared: it is fitted on a bounded sample and deals every vector to one
cell. A query first searches the cell nearest to it, and then only those cells that the
chi-squared test leaves open at the distance found.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.storage import stored
from gridlake.llm.vectors import matrix, usable

DIMENSIONS = 8
LEAF = 256
#: Rows that one task compares at most, roughly: queries, and vectors of a cell.
QUERY_BLOCK, DATA_BLOCK = 4096, 16_384
#: Vectors that the shared tree is fitted on, and its most cells. Cells beyond DATA_BLOCK are searched in parts.
SAMPLE, MOST_CELLS = 65_536, 4096


def chi_squared_below(x: np.ndarray, freedom: int = DIMENSIONS) -> np.ndarray:
    """P(chi-squared <= x) for an even number of degrees of freedom."""
    half = np.asarray(x) / 2
    return 1 - np.exp(-half) * sum(half**k / math.factorial(k) for k in range(freedom // 2))


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree: the widest dimension is split at its median until a leaf is small."""
    done, waiting = [], [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        wide = np.ptp(points[rows], axis=0).argmax()
        order = rows[np.argpartition(points[rows, wide], len(rows) // 2)]
        waiting += [order[: len(rows) // 2], order[len(rows) // 2 :]]
    return done


@dataclass
class Cells:
    """A kd-tree's inner nodes: rows above ``value`` go to the second child. Child -1 - c is cell c."""

    dimension: np.ndarray
    value: np.ndarray
    child: np.ndarray

    def of(self, points: np.ndarray) -> np.ndarray:
        at = np.full(len(points), 0 if len(self.value) else -1)
        while len(rows := np.flatnonzero(at >= 0)):
            node = at[rows]
            at[rows] = self.child[node, (points[rows, self.dimension[node]] > self.value[node]).astype(int)]
        return -1 - at


def fitted(points: np.ndarray, cells: int) -> Cells:
    """A tree of about so many cells that hold equal shares of the points."""
    nodes: list[tuple[int, float]] = []
    children: list[list[int]] = []
    waiting, made = [(np.arange(len(points)), cells, -1, 0)], 0
    while waiting:
        rows, share, parent, side = waiting.pop()
        wide = np.ptp(points[rows], axis=0).argmax() if len(rows) > 1 else 0
        along = points[rows, wide]
        if share <= 1 or len(rows) < 2 or along.min() == along.max():
            number, made = -1 - made, made + 1
        else:
            number, below = len(nodes), share // 2
            value = np.partition(along, len(rows) * below // share)[len(rows) * below // share]
            value = value if value < along.max() else along[along < value].max()
            nodes.append((wide, value))
            children.append([0, 0])
            waiting += [(rows[along <= value], below, number, 0), (rows[along > value], share - below, number, 1)]
        if parent >= 0:
            children[parent][side] = number
    return Cells(np.array([d for d, _ in nodes], dtype=int), np.array([v for _, v in nodes]), np.array(children, dtype=int).reshape(-1, 2))


def projected(vectors: np.ndarray, longest: float, are_queries: bool) -> np.ndarray:
    """Projections of vectors brought to the length ``longest``: queries by scaling, others by one more coordinate.

    Then the largest inner product is the least distance.
    """
    project = np.random.default_rng(7).normal(size=(vectors.shape[1] + 1, DIMENSIONS))
    if are_queries:
        return (vectors * (longest / np.linalg.norm(vectors, axis=1))[:, None]) @ project[:-1]
    rest = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    return vectors @ project[:-1] + rest[:, None] * project[-1]


def squared_off(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    return np.stack([np.square(np.maximum(np.maximum(a - points, points - b), 0)).sum(axis=1) for a, b in zip(low, high)], axis=1)


def still_open(off: np.ndarray, score: np.ndarray, lengths: np.ndarray, longest: float, sure: float) -> np.ndarray:
    """Whether a vector better than ``score`` may well lie as far off, squared and projected, as ``off``."""
    squared = np.maximum(2 * longest**2 - 2 * score * (longest / lengths), 1e-300)
    squared = np.where(np.isfinite(squared), squared, np.inf)
    return chi_squared_below(np.minimum(off / squared, 1e3)) < sure


def search(
    queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int, longest: float, sure: float
) -> pd.DataFrame:
    """Each query's k best rows of ``data`` by inner product, apart from its own id.

    ``longest`` is the greatest length of any vector, and ``least`` a score that each query's
    k-th best reaches already; worse rows may be left out.
    """
    lengths = np.linalg.norm(queries, axis=1)
    at_query, at_data = projected(queries, longest, True), projected(data, longest, False)
    tree = leaves(at_data)
    off = squared_off(at_query, *(np.array([f(at_data[rows], axis=0) for rows in tree]) for f in (np.min, np.max)))
    order = np.argsort(off, axis=1)

    best_score = np.full((len(queries), k), -np.inf)
    best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(tree)):
        reached = np.maximum(best_score[active, -1], least[active])
        active = active[still_open(off[active, order[active, step]], reached, lengths[active], longest, sure)]
        if not len(active):
            break
        leaf = order[active, step]
        for number in np.unique(leaf):
            asking, rows = active[leaf == number], tree[number]
            rough = queries[asking] @ data[rows].T
            bar = np.maximum(best_score[asking, -1], least[asking]) - 1e-9 * lengths[asking] * longest
            q, x = np.nonzero((rough >= bar[:, None]) & (query_ids[asking, None] != ids[None, rows]))
            # Summed alike for every pair, so equal vectors tie exactly.
            score = (queries[asking[q]] * data[rows[x]]).sum(axis=1)
            n = len(asking)
            who = np.concatenate([np.repeat(np.arange(n), k), q])
            score = np.concatenate([best_score[asking].ravel(), score])
            which = np.concatenate([best_id[asking].ravel(), ids[rows[x]]])
            ranked = np.lexsort((which, -score, who))
            place = np.arange(len(ranked)) - np.searchsorted(who[ranked], np.arange(n))[who[ranked]]
            top = ranked[place < k]
            best_score[asking], best_id[asking] = score[top].reshape(n, k), which[top].reshape(n, k)
    found = np.isfinite(best_score)
    return pd.DataFrame({"query_id": np.repeat(query_ids, found.sum(axis=1)), "vec_id": best_id[found], "score": best_score[found]})


PLACED = "width int, vec_id long, embedding array<double>, at array<double>, cell int"


def _placing(longest: float, cells: Cells | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds each vector's projection and, given the tree, its cell."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby("width"):
                at = projected(matrix(rows["embedding"]), longest, False)
                yield rows[["width", "vec_id", "embedding"]].assign(at=list(at), cell=cells.of(at) if cells else 0)

    return run


def _shared_tree(vectors: DataFrame, rows: int, longest: float) -> Cells:
    cells = min(MOST_CELLS, math.ceil(rows / DATA_BLOCK))
    if cells <= 1:
        return fitted(np.zeros((0, DIMENSIONS)), 1)
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * SAMPLE / rows
    some = vectors.filter(drawn).limit(2 * SAMPLE).mapInPandas(_placing(longest, None), PLACED)
    return fitted(np.array([r["at"] for r in some.select("at").collect()]).reshape(-1, DIMENSIONS), cells)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, sure: float = 0.95) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest vectors found, by inner product.

    Both tables need distinct vec_ids and embedding; other columns are ignored. A query's own id is
    no candidate. Ties go to the smaller vec_id. ``sure`` is the confidence at which a search ends,
    and close to the share of true neighbours found or below it. Vectors that are null, zero or not
    finite throughout take no part, nor do pairs of different length.

    Each vector lies in one cell of the shared tree. Of equal vectors only the k + 1 smallest ids can
    be among a query's nearest, so a cell stays small however many copies there are. Queries go to the
    cells open to them, in blocks; a cell is copied once for each block of its queries. How many cells stay
    open depends on the vectors: few if they form groups, most if they fill many dimensions evenly.
    """
    queries, vectors = (usable(df.select("vec_id", "embedding")).withColumn("width", F.size("embedding")) for df in (queries, vectors))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    rows, longest = vectors.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    candidates = vectors.withColumn("copy", copy).filter(F.col("copy") <= k + 1).drop("copy")
    placed = stored(candidates.mapInPandas(_placing(longest, _shared_tree(vectors, rows, longest)), PLACED), "placed-vectors")

    sides = [f(F.col("at")[i]) for f in (F.min, F.max) for i in range(DIMENSIONS)]
    boxes: dict[int, tuple[list, list]] = {}
    for r in placed.groupBy("width", "cell").agg(F.array(*sides).alias("box")).collect():  # MOST_CELLS for each width at most
        numbers, box = boxes.setdefault(r["width"], ([], []))
        numbers.append(r["cell"])
        box.append(r["box"])

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The nearest cell of queries without a score yet, and all others that are open to the rest."""
        for batch in batches:
            for width, asked in batch.groupby("width"):
                if width not in boxes:
                    continue
                numbers, box = np.array(boxes[width][0]), np.array(boxes[width][1])
                asked, own = asked.reset_index(drop=True), matrix(asked["embedding"])
                off = squared_off(projected(own, longest, True), box[:, :DIMENSIONS], box[:, DIMENSIONS:])
                nearest_cell = np.arange(len(numbers)) == off.argmin(axis=1)[:, None]
                score = asked["least"].to_numpy(dtype=float, na_value=np.nan)
                first, score = np.isnan(score), np.nan_to_num(score, nan=-np.inf, neginf=-np.inf)
                others = still_open(off, score[:, None], np.linalg.norm(own, axis=1)[:, None], longest, sure) & ~nearest_cell
                chosen = np.where(first[:, None], nearest_cell, others)
                yield asked.assign(least=score, cells=[numbers[c] for c in chosen])

    def run(block: pd.DataFrame) -> pd.DataFrame:
        asking, data = block[block["is_query"]], block[~block["is_query"]]
        if asking.empty or data.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(
            matrix(asking["embedding"]), asking["vec_id"].to_numpy(), asking["least"].to_numpy(),
            matrix(data["embedding"]), data["vec_id"].to_numpy(), k, longest, sure,
        )

    place = ["width", "cell"]
    parts = placed.groupBy(*place).agg(F.ceil(F.count("*") / (2 * DATA_BLOCK)).alias("parts"))

    def compared(asked: DataFrame, name: str) -> DataFrame:
        """The k best of each query in the cells it is routed to, per cell or part of one."""
        routed = stored(asked.mapInPandas(route, "width int, vec_id long, embedding array<double>, least double, cells array<int>"), f"{name}-queries")
        sent = routed.withColumn("cell", F.explode("cells"))
        blocks = sent.groupBy(*place).agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks")).join(parts, place)

        def dealt(df: DataFrame, own: str, count: str, other: str, others: str, is_query: bool) -> DataFrame:
            return df.join(blocks, place).select(
                *place, F.pmod(F.xxhash64("vec_id"), F.col(count)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1)).alias(other),
                "vec_id", "embedding", "least", F.lit(is_query).alias("is_query"),
            )

        pairs = dealt(sent, "block", "blocks", "part", "parts", True).unionByName(
            dealt(placed.withColumn("least", F.lit(0.0)), "part", "parts", "block", "blocks", False)
        )
        return stored(pairs.groupBy(*place, "block", "part").applyInPandas(run, "query_id long, vec_id long, score double"), f"{name}-neighbours")

    def ranked(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)

    asked = queries.select("width", "vec_id", "embedding")
    near = compared(asked.withColumn("least", F.lit(None).cast("double")), "first")
    if all(len(numbers) == 1 for numbers, _ in boxes.values()):
        return ranked(near).select("query_id", "rank", "vec_id", "score")
    reached = ranked(near).filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    again = asked.join(reached, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    found = near.union(compared(again.select("width", "vec_id", "embedding", "least"), "second"))
    return ranked(found).select("query_id", "rank", "vec_id", "score")
