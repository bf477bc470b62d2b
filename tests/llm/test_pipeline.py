"""The whole pipeline on made-up documents, and each job on the dirty tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from quantlake.llm import jobs
from quantlake.llm.corpus import words_of
from tests.llm.rows import SCHEMA, sentence

ITEM = "Which of the seven rivers of the northern plain runs dry first in a summer without any rain at all?"


def test_stages_decide_as_promised(spark, scratch):
    rng = random.Random(8)
    docs, bad, copies, leaked = [], set(), {}, set()
    for i in range(700):
        text = sentence(rng, rng.randint(60, 200))
        if i % 7 == 0:
            bad.add(i)
            text = text.replace(" ", " blarg*** ", 3)
        elif i % 7 == 1 and i > 7:
            text, copies[i] = docs[i - 7 if i - 7 in copies else i - 5][1], i
        elif i % 35 == 2:
            leaked.add(i)
            text = f"{text} {ITEM} {text[:50]}"
        docs.append((i, text, "en", "hot" if i % 3 else f"s{i % 5}", len(text)))
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i not in bad), 0) for i in range(0, 700, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, seen = kept.columns, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept, scratch).write.parquet(f"{scratch}/out/{number}")
        kept = spark.read.parquet(f"{scratch}/out/{number}")
        seen.append({r.doc_id for r in kept.select("doc_id").collect()})
        assert kept.columns[:len(columns)] == columns
    text = {d[0]: d[1] for d in docs}
    assert len(seen[0] & bad) <= 0.05 * len(bad) and len(seen[0]) > 0.95 * (700 - len(bad))
    groups = {}
    for i in seen[0]:
        groups.setdefault(text[i], []).append(i)
    assert seen[1] == {min(g) for g in groups.values()}
    assert seen[2] == seen[1] - leaked
    assert seen[3] <= seen[2] and seen[4] == seen[3]
    words = sum(len(words_of(text[i])) for i in seen[2])
    mixed = sum(len(words_of(r.text)) for r in kept.collect())
    assert abs(mixed - words) < 0.03 * words
    assert corpus_pipeline.run(spark, scratch).count() == kept.count()


@pytest.mark.parametrize("job", ["secret_findings", "nearest_embeddings", "documents_without_repeats", "source_mix",
                                 "quality_selection", "benchmark_leaks", "token_counts", "simhash_groups",
                                 "document_shards", "page_texts"])
def test_jobs_run_on_dirty_tables(spark, tables_odd, job):
    assert getattr(jobs, job)(spark, tables_odd).count() > 0
