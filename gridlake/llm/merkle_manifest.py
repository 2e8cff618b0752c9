"""A Merkle tree over a dataset, which shows for each document whether it is still the one recorded.

Documents are the leaves of one tree for each source, and the sources' roots are the leaves of a
tree above. A node has 16 children. Of a tree's levels only every second one is stored. Proofs
regenerate the level between for one aligned subtree of 256 nodes at a time, from the nodes stored
below it, take each node's siblings from it and let it go.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 16
SUBTREE = RUN * RUN
NO_PATH = "array<struct<before: string, after: string>>"


@dataclass
class Manifest:
    """Stored levels of the documents' trees, from the leaves up, and of the tree of their roots.

    Each has tree, position, digest and size, the number of nodes of that tree at that level.
    """

    leaves: DataFrame
    levels: list[DataFrame]
    root_levels: list[DataFrame]


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """Digest of a document's fields, each as its length in bytes and its text, or ``-`` for null."""
    texts = [F.col(f).cast("string") for f in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with their position from 0 and the size of their group, in this order within each group.

    Rows are dealt by ranges of group and order, so that a large group lies in many tasks. Only the
    count of each group in each range is needed to number them all.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = stored(ranged.withColumn("place", F.monotonically_increasing_id()), name).withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy(F.col(group).alias("_group"), F.col("part").alias("_part")).agg(F.min("place").alias("_first"), F.count("*").alias("_n"))
    sums = parts.selectExpr(
        "*", "sum(_n) OVER (PARTITION BY _group ORDER BY _part) - _n - _first AS _shift", "sum(_n) OVER (PARTITION BY _group) AS size"
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("part") == F.col("_part"))
    return placed.join(sums, same).select(*rows.columns, (F.col("place") + F.col("_shift")).alias("position"), "size")


def joined(digests: Column, first: Column | int, count: Column | int) -> Column:
    """Some of the digests as one text; positions count from 0."""
    return F.array_join(F.slice(digests, F.lit(0) + first + 1, F.lit(0) + count), "")


def subtrees(nodes: DataFrame, *more: str) -> DataFrame:
    """One row for each aligned subtree: its nodes in order, their digests, and those of the level above."""
    rows = nodes.groupBy("tree", F.expr(f"position div {SUBTREE}").alias("above"), "size").agg(
        F.array_sort(F.collect_list(F.struct("position", "digest", *more))).alias("nodes")
    ).withColumn("digests", F.col("nodes.digest"))
    runs = F.sequence(F.lit(0), F.expr(f"(size(digests) - 1) div {RUN}"))
    return rows.withColumn("parents", F.transform(runs, lambda k: digest(joined(F.col("digests"), k * RUN, RUN))))


def raised(nodes: DataFrame) -> DataFrame:
    """The nodes two levels up, or the root of a tree that ends before."""
    top = F.when(F.col("size") == 1, F.col("digests")[0]).when(F.col("size") <= RUN, F.col("parents")[0])
    return subtrees(nodes).select(
        "tree", F.col("above").alias("position"), top.otherwise(digest(F.array_join("parents", ""))).alias("digest"),
        F.ceil(F.col("size") / SUBTREE).alias("size"),
    )


def grown(leaves: DataFrame, name: str) -> list[DataFrame]:
    """Every second level of the trees, from the leaves to the roots."""
    levels, size = [leaves], leaves.agg(F.max("size")).first()[0] or 1
    while size > 1:
        levels.append(stored(raised(levels[-1]), f"{name}-{2 * len(levels)}"))
        size = -(-size // SUBTREE)
    return levels


def build(docs: DataFrame) -> Manifest:
    """The manifest of a dataset with doc_id, source, lang, n_chars and text.

    A source's leaves go by doc_id, null first, and those of one doc_id by their digests. Sources go
    by their bytes, null first. Other columns don't count.
    """
    tree = F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("tree")
    leaves = stored(docs.select("doc_id", tree, leaf_digest().alias("digest")), "leaves")
    leaves = stored(numbered(leaves, "tree", ["doc_id", "digest"], "ordered-leaves"), "numbered-leaves")
    levels = grown(leaves, "level")
    roots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    roots = stored(numbered(roots, "tree", ["source_tree"], "ordered-roots"), "numbered-roots")
    return Manifest(leaves, levels, grown(roots, "root-level"))


def proved(nodes: DataFrame, above: DataFrame, *more: str) -> DataFrame:
    """Every node with its path: the siblings before and after it at each level up to the root.

    ``above`` has tree, position, path and any columns to pass down for the nodes two levels up.
    """
    passed = [c for c in above.columns if c not in ("tree", "position", "path")]
    held = subtrees(nodes, *more).join(above.withColumnRenamed("position", "above"), ["tree", "above"])
    each = held.select("tree", "size", "digests", "parents", "path", *passed, F.posexplode("nodes").alias("at", "node"))
    at, run = F.col("at"), F.expr(f"at div {RUN}")
    siblings = lambda digests, first, place, end: F.struct(
        joined(digests, first, place - first).alias("before"), joined(digests, place + 1, end - place - 1).alias("after")
    )
    own = siblings(F.col("digests"), run * RUN, at, (run + 1) * RUN)
    next_up = siblings(F.col("parents"), F.lit(0), run, F.lit(RUN))
    levels = F.when(F.col("size") == 1, F.array().cast(NO_PATH)).when(F.col("size") <= RUN, F.array(own)).otherwise(F.array(own, next_up))
    return each.select("tree", "node.*", F.concat(levels, "path").alias("path"), *passed)


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Every recorded document with its proof, checked against the documents as they are now.

    folded_root is the root that follows from the present document and the recorded siblings, and
    verified tells whether it is the recorded one. A document that is gone has no folded_root and
    isn't verified; one that was never recorded has no row. Documents that share a doc_id, also a
    null one, are compared in the order of their digests.
    """
    now = stored(docs.select("doc_id", leaf_digest().alias("now")), "present-leaves")
    now = numbered(now, "doc_id", ["now"], "ordered-present").select("doc_id", F.col("position").alias("copy"), "now").alias("n")
    recorded = manifest.leaves.select("tree", F.col("position").alias("at"), F.col("size").alias("held"), "doc_id", "digest")
    recorded = numbered(recorded, "doc_id", ["digest"], "ordered-recorded").withColumnRenamed("position", "copy").alias("r")
    same = F.col("r.doc_id").eqNullSafe(F.col("n.doc_id")) & (F.col("r.copy") == F.col("n.copy"))
    leaves = recorded.join(now, same, "left").select(
        "tree", F.col("at").alias("position"), F.col("held").alias("size"), "digest", "r.doc_id", "now"
    )

    root = manifest.root_levels[-1].select("tree", "position", F.array().cast(NO_PATH).alias("path"), F.col("digest").alias("root"))
    for level in manifest.root_levels[-2:0:-1]:
        root = proved(level, root).drop("digest")
    sources = proved(manifest.root_levels[0], root, "source_tree")
    paths = sources.select(
        F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("position"), "path", F.col("digest").alias("subroot"), "root"
    )
    for level in manifest.levels[-2:0:-1]:
        paths = proved(level, paths).drop("digest")
    siblings = F.array_join(F.transform("path", lambda run: F.concat(run["before"], run["after"])), "")
    folded = F.aggregate("path", F.col("now"), lambda node, run: digest(F.concat(run["before"], node, run["after"])))
    return proved(leaves, paths, "doc_id", "now").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", digest(siblings).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
