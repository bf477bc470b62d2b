"""Held-out accuracy of the selection, and its exact size."""

from __future__ import annotations

import random

from quantlake.llm import quality
from tests.llm.rows import SCHEMA, sentence


def labelled(count):
    """Made-up texts: a third carry one of three words or a sign that good texts avoid."""
    rng = random.Random(11)
    rows, bad = [], set()
    for i in range(count):
        words = sentence(rng, rng.randint(20, 120)).split()
        if i % 3 == 0:
            bad.add(i)
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(["blarg", "snerk", "gronk", "***"]))
        rows.append((i, " ".join(words), None, "s", 0))
    return rows, bad


def test_documents_unlike_the_target_are_left_out(spark):
    rows, bad = labelled(1500)
    docs = spark.createDataFrame([*rows, (None, None, None, None, None), (9000, "", None, None, 0)], SCHEMA)
    target = spark.createDataFrame([(i,) for i in range(0, 1500, 2) if i not in bad] + [(None,)], "doc_id long")
    chosen, _, _ = quality.resample(docs, target)
    kept = {r.doc_id for r in chosen.collect()}
    held_out = set(range(1, 1500, 2))
    assert len(kept & bad & held_out) < 0.05 * len(bad & held_out)
    assert len(kept & (held_out - bad)) > 0.95 * len(held_out - bad)
    assert {None, 9000} <= kept
    same = quality.select_documents(docs.repartition(5), target)
    assert same.columns == docs.columns and {r.doc_id for r in same.collect()} == kept


def test_a_rare_bad_word_stands_out_among_many_other_rare_words(spark):
    """Made-up texts of 1,500 words each that no other text has; every fortieth also has a bad one."""
    docs = spark.range(2000, numPartitions=4).selectExpr("id as doc_id", """concat_ws(' ', if(id % 40 = 0, 'gronk', 'fine'),
        transform(sequence(1, 1500), j -> hex(xxhash64(id, j)))) as text""")
    target = spark.range(2000).where("id % 2 = 1 or id % 8 = 2").selectExpr("id as doc_id")
    kept = {r.doc_id for r in quality.resample(docs, target)[0].collect()}
    assert sum(i % 40 == 0 for i in kept) < 5 and len(kept) > 1900


def test_a_model_in_several_parts_weighs_the_same(spark, monkeypatch):
    rows, bad = labelled(900)
    docs = spark.createDataFrame(rows, SCHEMA)
    target = spark.createDataFrame([(i,) for i in range(0, 900, 2) if i not in bad], "doc_id long")
    whole = quality.resample(docs, target)
    monkeypatch.setattr(quality, "PART_GRAMS", 2)
    parted = quality.resample(docs, target)
    assert len(whole[1]) == 1 < len(parted[1])
    weights = [{r.doc_id: round(r.log_weight, 9) for r in run[0].collect()} for run in (whole, parted)]
    assert weights[0] == weights[1]


def test_draw_size_and_missing_labels(spark):
    rows, _ = labelled(300)
    docs = spark.createDataFrame(rows, SCHEMA)
    none = spark.createDataFrame([], "doc_id long")
    assert quality.resample(docs, none, k=120)[0].count() == 120
    assert quality.resample(docs, none)[0].count() == 300
    assert quality.select_documents(docs.limit(0), none).count() == 0


def test_kth_largest_of_many_and_of_ties(spark):
    keys = spark.range(50_000).selectExpr("cast(id as double) as key")
    for k in (1, 2, 777, 25_000, 49_999, 50_000):
        assert quality._kth_largest(keys, k, few=100) == 50_000 - k
    assert quality._kth_largest(keys.selectExpr("floor(key / 20000) * 1.0D as key"), 15_000, few=100) == 1
