"""Fingerprints and groups against plain loops over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from quantlake.llm import simhash
from quantlake.llm.components import components
from tests.llm.rows import SCHEMA, documents


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(prints, limit):
    """Smallest key of each connected group."""
    name = {k: k for k in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and (prints[a] ^ prints[b]).bit_count() <= limit and name[a] != name[b]:
                low, high = sorted((name[a], name[b]))
                name = {k: low if v == high else v for k, v in name.items()}
    return name


def test_groups_match_all_pairs(spark):
    rows = documents()
    rows += [(200 + i, rows[4][1] + " more" * i, "en", "s", 0) for i in range(4)] + [(300, "KA lo MI", "en", "s", 0),
                                                                                     (301, "ka LO mi", "en", "s", 0)]
    want = {r[0]: plain_fingerprint(r[1]) for r in rows}
    for limit in (0, 2, 9):
        found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), max_bits=limit).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: r.fingerprint % 2**64 for r in found} == want
        assert {r.doc_id: r.component_id for r in found} == groups(want, limit)


@pytest.mark.parametrize("count", [1, 7, 9, 700])
def test_index_finds_all_near_pairs(count):
    rng = np.random.default_rng(count)
    base = rng.integers(0, 2**64, count, np.uint64)
    flipped = base ^ np.uint64(1) << rng.integers(0, 64, count).astype(np.uint64)
    prints = np.unique(np.concatenate([base, flipped, flipped ^ np.uint64(5)]))
    index = simhash.GrayIndex(prints)
    for limit in (0, 2, 3):
        a, b = index.near(index.prints, limit)
        want = np.bitwise_count(index.prints[:, None] ^ index.prints) <= limit
        got = np.zeros_like(want)
        got[a, b] = True
        assert (got == want).all() and len(a) == want.sum()


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    kept = simhash.keep_one_of_each(docs).collect()
    groups_ = simhash.near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted({r.component_id for r in groups_})
    nameless = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c"), (5, "a b c")], "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in simhash.keep_one_of_each(nameless).collect()) == [0, 0, 4]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40, 75)] + [(500, i) for i in range(100, 180)] + [(3, 3), (9, 8), (8, 9)]
    found = dict(tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect())
    want = {i: 40 for i in range(41, 76)} | {i: 100 for i in [*range(101, 180), 500]} | {9: 8}
    assert {k: v for k, v in found.items() if k != v} == want
