"""Vector search against brute force, with repeated, missing and broken vectors."""

from __future__ import annotations

import numpy as np

from starloom.llm import vector_search
from starloom.llm.vector_search import nearest


def test_recall_and_ties(spark):
    rng = np.random.default_rng(1)
    drawn = rng.normal(size=(3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(drawn / np.linalg.norm(drawn, axis=1, keepdims=True))]
    rows += [(3000 + i, rows[0][1]) for i in range(40)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, []), (5020, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id % 20 = 0"), 20).collect()
    held = np.array([v for _, v in rows])
    hits = 0
    for query in range(0, len(rows), 20):
        scores = held @ held[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores, kind="stable")[:20]) & {r.vec_id for r in found if r.query_id == query})
    assert hits / len(found) >= 0.9 and {r.query_id for r in found} == set(range(0, len(rows), 20))
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0] == list(range(3000, 3020))
    assert nearest(table.where("false"), table).count() == 0


def test_many_queries_are_ranked_exactly(spark, monkeypatch):
    """A table of one leaf is searched whole, so every rank and score is that of brute force, however queries are grouped."""
    monkeypatch.setattr(vector_search, "PRODUCT_QUERIES", 7)
    drawn = np.random.default_rng(2).normal(size=(300, 8))
    # Equal vectors, and an id that comes twice.
    drawn[100:140] = drawn[0]
    ids = [*range(299), 5]
    rows = list(zip(ids, drawn.tolist(), strict=True))
    table = spark.createDataFrame([*rows, (None, rows[0][1]), (400, None)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score)
             for r in nearest(table, table.where("vec_id between 10 and 60"), 20).collect()}
    expected = {}
    for query in range(10, 61):
        scores = (drawn * drawn[query]).sum(axis=1)
        best = sorted((-s, i) for i, s in zip(ids, scores.tolist(), strict=True) if i != query)[:20]
        expected |= {(query, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert found == expected
