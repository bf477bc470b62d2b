"""Recall and scores against brute force, with repeated and unusable vectors."""

from __future__ import annotations

import numpy as np

from quantlake.llm import neighbours


def test_recall_scores_and_ties(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 24)).astype(np.float32)
    x[100:160] = x[100]  # sixty copies of one vector
    x[200] = 0
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    rows += [(2000, None, 1), (2050, [1.0, None] * 12, 1), (2100, [float("nan")] * 24, 1), (2150, [1.0], 1),
             (None, x[3].tolist(), 1), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0"), k=5).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    queries = [i for i in range(0, 1500, 50) if i != 200]
    assert sorted(got) == queries
    y = x.astype(float)
    y[200] = 1e-9
    unit = y / np.linalg.norm(y, axis=1, keepdims=True)
    hit = 0
    for q in queries:
        scores = unit @ unit[q]
        scores[[q, 200]] = -9
        best = np.lexsort((np.arange(len(x)), -scores.round(12)))[:5]
        hit += len({v for v, _ in got[q]} & set(best.tolist()))
        assert len(got[q]) == 5 and all(abs(scores[v] - s) < 1e-12 for v, s in got[q])
        assert got[q] == sorted(got[q], key=lambda n: (-n[1], n[0]))
    assert hit >= 0.9 * 5 * len(queries)
    assert [v for v, _ in got[100]] == [101, 102, 103, 104, 105]
    assert [v for v, _ in got[150]] == [100, 101, 102, 103, 104]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.rank, r.vec_id) for r in neighbours.nearest(table, table).orderBy("query_id").collect()] \
        == [(0, 1, 1), (1, 1, 0)]
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0
