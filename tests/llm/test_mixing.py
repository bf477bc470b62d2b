"""Apportionment, targets and the words drawn."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from quantlake.llm import mixing
from quantlake.llm.corpus import words_of
from tests.llm.rows import SCHEMA, documents


def by_highest_quotient(weights, seats, most):
    given = [0] * len(weights)
    for _ in range(seats):
        open_ = [i for i, w in enumerate(weights) if w and given[i] < most[i]]
        if not open_:
            break
        given[max(open_, key=lambda i: (weights[i] / (2 * given[i] + 1), -i))] += 1
    return given


def test_apportionment_gives_seats_by_highest_quotient():
    rng = np.random.default_rng(5)
    for _ in range(200):
        weights = rng.integers(0, 1000, rng.integers(1, 12)).astype(float) + rng.random()
        seats, most = int(rng.integers(0, 60)), rng.integers(0, 20, len(weights))
        free = np.full(len(weights), 10**6)
        assert mixing.apportion(weights, seats).tolist() == by_highest_quotient(weights, seats, free)
        assert mixing.apportion(weights, seats, most).sum() == min(seats, most.sum())
    assert mixing.apportion(np.zeros(3), 5).tolist() == [0, 0, 0]


def test_targets_share_all_words_below_the_ceiling():
    sizes, weights = np.array([10, 1000, 500, 0]), np.array([5.0, 2, 1, 5])
    target = mixing.target_words(sizes, weights, 3)
    assert target.sum() == pytest.approx(1510) and (target <= 3 * sizes).all()
    assert target[0] == 30 and target[1] / target[2] == pytest.approx(2) and target[3] == 0


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = documents(400)
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n_chars", "target")
    found = mixing.draw_mix(docs).collect()
    again = mixing.draw_mix(docs.repartition(7)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert sorted((r.doc_id, r.size) for r in found) == sorted((r[0], len(words_of(r[1]))) for r in rows)
    sources = defaultdict(lambda: [0, 0, 0, 0])
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        s = sources[r.source]
        s[:] = s[0] + r.size, r.source_size, r.target, s[3] + r.taken
    for size, source_size, target, taken in sources.values():
        assert size == source_size and abs(taken - target) < 0.03 * target + 2 * mixing.BLOCK
    assert sum(s[2] for s in sources.values()) == pytest.approx(sum(s[0] for s in sources.values()))


def test_cut_texts_hold_the_words_drawn(spark):
    rows = documents(200)[:-1]
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = {r.doc_id: r.taken for r in mixing.draw_mix(docs).collect()}
    text = {r[0]: r[1] for r in rows}
    words = defaultdict(int)
    mixed = mixing.draw_mix(docs, cut_text=True)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        words[r.doc_id] += len(words_of(r.text))
        assert set(words_of(r.text)) <= set(words_of(text[r.doc_id]))
    assert all(abs(words[d] - n) <= 1 for d, n in taken.items())
    assert mixing.draw_mix(docs.limit(0)).count() == 0
