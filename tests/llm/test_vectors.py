"""Embedding operators against brute force."""

import numpy as np
import pytest

from gridlake.llm import cover_tree, projection_search

SCHEMA = "vec_id long, embedding array<float>, label int, block int"


def vectors(spark, n=700, width=24):
    """Clusters of near copies, exact copies, and unusable vectors."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, width))
    rows = centres[rng.integers(0, 60, n)] + rng.normal(size=(n, width)) * rng.choice([0, 0.05, 0.2, 1], n)[:, None]
    rows = [(k * 2, v.astype(np.float32).tolist(), int(k % 3) if k % 50 else None, 0) for k, v in enumerate(rows)]
    rows += [(9000, None, 1, 0), (9001, [0.0] * width, 1, 0), (9002, [float("nan")] * width, 1, 0), (9003, [1.0, None], 1, 0), (9004, [1.0], 1, 0)]
    return rows, spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("block", [4096, 50])
def test_all_pairs_above_the_cosine_link(spark, monkeypatch, block):
    monkeypatch.setattr(cover_tree, "BLOCK", block)
    rows, table = vectors(spark)
    good = rows[:-5]
    x = np.array([r[1] for r in good], dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([-k - 1 if r[2] is None else r[2] for k, r in enumerate(good)])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = np.arange(len(good))
    while True:
        now = np.minimum(group, np.where(linked, group, len(good)).min(axis=1))
        if (now == group).all():
            break
        group = now
    found = {r.vec_id: r for r in cover_tree.near_duplicate_vectors(table).collect()}
    assert [found[2 * k].n_links for k in range(len(good))] == linked.sum(axis=1).tolist()
    assert [found[2 * k].component_id for k in range(len(good))] == (2 * group).tolist()
    assert all(found[k].kept and found[k].n_links == 0 for k in range(9000, 9005))
    assert cover_tree.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_go_only_to_centres_they_could_link_with(spark, monkeypatch):
    """In separate groups of vectors the copies of each do not grow with the number of groups."""
    monkeypatch.setattr(cover_tree, "BLOCK", 100)
    rng, copies = np.random.default_rng(3), []
    for groups in (8, 32):
        rows = np.repeat(rng.normal(size=(groups, 24)), 90, axis=0) + rng.normal(size=(groups * 90, 24)) * 0.01
        table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
        found = cover_tree.near_duplicate_vectors(table).toPandas()
        assert (found["component_id"] == found["vec_id"] // 90 * 90).all() and (found["n_links"] == 89).all()
        dealt = cover_tree._dealt(table.selectExpr("*", "1L AS copies", "size(embedding) AS width"), 0.93)
        copies.append(dealt.selectExpr("avg(size(others))").first()[0])
    assert max(copies) < 3


@pytest.mark.parametrize("blocks", [(4096, 16_384), (10, 300)])
def test_recall_and_ties(spark, monkeypatch, blocks):
    monkeypatch.setattr(projection_search, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(projection_search, "DATA_BLOCK", blocks[1])
    rows, table = vectors(spark)
    x = np.array([r[1] for r in rows[:-5]], dtype=np.float32).astype(float)
    found = projection_search.nearest(table.filter("vec_id % 20 = 0"), table, k=20).toPandas()
    shares = []
    for k in range(0, len(x), 10):
        scores = (x * x[k]).sum(axis=1)
        scores[k] = -np.inf
        best = np.lexsort((np.arange(len(x)), -scores))[:20]
        mine = found[found["query_id"] == 2 * k].sort_values("rank")
        assert len(mine) == 20 and np.allclose(mine["score"], scores[mine["vec_id"] // 2], rtol=1e-14)
        order = mine[["score", "vec_id"]].to_numpy()
        assert (np.lexsort((order[:, 1], -order[:, 0])) == np.arange(20)).all()
        shares.append(len(set(mine["vec_id"] // 2) & set(best)) / 20)
    assert np.mean(shares) >= 0.9
    none = spark.createDataFrame([], SCHEMA)
    assert projection_search.nearest(none, none).count() == 0
    few = table.filter("vec_id < 8")
    assert projection_search.nearest(few.filter("vec_id = 0"), few).count() == 3


def test_queries_go_to_cells_within_reach_only(spark, monkeypatch):
    """In separate groups of vectors no query leaves its own group's cells, however many groups there are."""
    routed, stored = [], projection_search.stored
    monkeypatch.setattr(projection_search, "DATA_BLOCK", 100)
    monkeypatch.setattr(projection_search, "stored", lambda df, name: routed.append((name, stored(df, name))) or routed[-1][1])
    rng, opened = np.random.default_rng(3), []
    for groups in (8, 32):
        rows = np.repeat(rng.normal(size=(groups, 24)), 100, axis=0) + rng.normal(size=(groups * 100, 24)) * 0.002
        rows *= 3 / np.linalg.norm(rows, axis=1, keepdims=True)
        table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)], "vec_id long, embedding array<double>")
        found = projection_search.nearest(table.filter("vec_id % 20 = 0"), table).toPandas()
        assert len(found) == groups * 100 and (found["query_id"] // 100 == found["vec_id"] // 100).all()
        cells = dict(routed)["second-queries"].selectExpr("avg(size(cells))").first()[0]
        opened.append(cells)
    assert max(opened) < 3


def test_copies_of_one_vector_tie_by_id(spark):
    table = spark.range(3000).selectExpr("id AS vec_id", "array(1D, IF(id % 3 = 0, 2D, 0D)) AS embedding")
    found = projection_search.nearest(table.filter("vec_id % 20 = 0"), table, k=5).toPandas()
    best = {q: sorted(g.sort_values("rank")["vec_id"]) for q, g in found[found["query_id"] % 3 == 0].groupby("query_id")}
    assert best == {q: [k for k in range(0, 30, 3) if k != q][:5] for q in range(0, 3000, 60)}
