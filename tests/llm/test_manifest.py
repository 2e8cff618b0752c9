"""The Merkle manifest against a plain tree. All documents are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from gridlake.llm.merkle_manifest import build, verify

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra int"


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars, _ = row
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def runs(nodes):
    return [nodes[k : k + 16] for k in range(0, len(nodes), 16)]


def tree(nodes):
    """The root, and for each leaf its siblings before and after at every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = runs(nodes)[place // 16]
            paths[k].append(("".join(run[: place % 16]), "".join(run[place % 16 + 1 :])))
        nodes, at = [h("".join(run)) for run in runs(nodes)], [place // 16 for place in at]
    return nodes[0], paths


def fold(node, path):
    for before, after in path:
        node = h(before + node + after)
    return node


def expected(rows, now):
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        by_source.setdefault(row[3], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in by_source[s]]) for s in order}
    root, tops = tree([trees[s][0] for s in order])
    out = []
    for s, top in zip(order, tops):
        for row, path in zip(by_source[s], trees[s][1]):
            whole = path + top
            folded = fold(now(row), whole) if now(row) else None
            out.append((row[0], leaf(row), trees[s][0], root, h("".join(a + b for a, b in whole)), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [[1], [1, 1, 16], [17, 256, 2], [4500, 257, *[1] * 20]])
def test_equals_a_plain_tree(spark, sizes):
    draw, rows = random.Random(3), []
    for k, size in enumerate(sizes):
        for _ in range(size):
            text = draw.choice([None, "", "Some Text é", "lower case", "Z" * 50])
            rows.append((len(rows), text, draw.choice([None, "de"]), None if k == 1 else f"s{k}é", draw.choice([None, 7]), 1))
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))).filter("doc_id <> 3")

    def now(row):
        if row[0] == 3:
            return None
        text = row[1].lower() if row[1] and row[0] % 5 == 0 else row[1]
        return leaf((row[0], text, *row[2:]))

    assert sorted(map(tuple, verify(build(docs), changed).collect()), key=str) == expected(rows, now)


def test_repeated_and_null_ids_and_an_empty_table(spark):
    rows = [(None, "a", None, "s", 1, 0)] * 3 + [(None, "b", None, "s", 1, 0), (5, "c", None, None, 1, 0), (5, "d", None, "s", 1, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = verify(build(docs), docs).collect()
    assert len(got) == 6 and all(r.verified for r in got)
    empty = docs.limit(0)
    assert verify(build(empty), empty).count() == 0
