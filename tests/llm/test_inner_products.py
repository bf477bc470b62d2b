"""Largest inner products against brute force, with ties, copies and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest

from quantlake.llm import inner_products

SCHEMA = "vec_id long, embedding array<float>, rank int"


def brute_force(x: np.ndarray, ids: list[int], queries: list[int], k: int) -> list[tuple]:
    whole = np.floor(256 * x.astype(float)).astype(np.int64)
    rows = []
    for q in queries:
        scores = whole @ whole[ids.index(q)]
        best = sorted((-int(s), i) for i, s in zip(ids, scores, strict=True) if i != q)[:k]
        rows += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return rows


@pytest.mark.parametrize("size", [2, 7, 64])
def test_equals_brute_force(spark, size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(9, size))
    x = (centres[rng.integers(0, 9, 1200)] + rng.normal(size=(1200, size)) / 3).astype(np.float32) / 4
    x[100:500] = x[100]  # a third of the rows are one vector
    x[600] = 0
    ids = (2**60 + 3 * np.arange(1200)).tolist()
    rows = [(i, v.tolist(), 1) for i, v in zip(ids, x, strict=True)]
    odd = [(5, None, 1), (10, [1.0, None] * size, 1), (15, [float("nan")] * size, 1), (20, [float("inf")] * size, 1),
           (25, [1.0], 1), (30, [], 1), (None, x[3].tolist(), 1), rows[0], rows[0]]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    queries = [i for i in ids if i % 50 == 0]
    found = inner_products.largest_products(table, table.where("vec_id % 50 = 0"), k=5, block=10)
    assert sorted(map(tuple, found.collect())) == brute_force(x, ids, queries, 5)


def test_few_huge_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.5], 1), (1, [-1.0, 0.25], 1), (2, [3e38, 3e38], 1)], SCHEMA)
    found = inner_products.largest_products(table, table, k=5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 2), (0, 2, 1), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1)]
    assert found[1].score == -256 * 256 + 128 * 64
    assert inner_products.largest_products(table.limit(0), table.limit(0)).count() == 0
    assert inner_products.largest_products(table, table.limit(0)).count() == 0


def test_bounds_never_fall_below_the_product_and_tighten():
    rng = np.random.default_rng(1)
    x = rng.integers(-300, 300, (200, 50))
    exact, last = x @ x.T, np.inf
    for level in inner_products.summaries(x):
        bound = level @ level.T
        assert (bound >= exact - 1e-6).all()
        assert bound.mean() < last
        last = bound.mean()
