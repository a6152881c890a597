"""Nearest vectors equal brute force, with ties, repeated vectors and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import neighbours


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    position = neighbours.hilbert_positions(cells, 3)
    assert sorted(position) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(position)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "WINDOW_ROWS", 100)
    random = np.random.default_rng(3)
    vectors = random.normal(size=(600, 12)).astype(np.float32).tolist()
    vectors[100:300] = [vectors[0]] * 200  # a vector that a third of the rows share
    odd = [(1000, None), (1010, [0.0] * 12), (1020, [float("nan")] * 12), (1030, [None] * 12), (1040, [float("inf")] * 12), (1050, [1.0])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    found = neighbours.nearest(table, F.col("vec_id") % 10 == 0, k=5).collect()
    exact = np.array(vectors, dtype=np.float32).astype(np.float64)
    norms = np.linalg.norm(exact, axis=1)
    by_query = {}
    for row in found:
        by_query.setdefault(row.query_id, []).append(row)
    assert sorted(by_query) == list(range(0, 600, 10))
    for query, rows in by_query.items():
        scores = (exact * exact[query]).sum(axis=1) / (norms * norms[query])
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:5]
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
        assert [r.vec_id for r in rows] == best.tolist()
        assert np.allclose([r.score for r in rows], scores[best], atol=1e-14)


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest(table, F.lit(True)).orderBy("query_id").collect()] == [(0, 1), (1, 0)]
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(table.limit(1), F.lit(True)).count() == 0
