"""Shards against the rule: a prefix splits exactly if its documents exceed the limit."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quantlake.llm import sharding
from tests.llm.rows import SCHEMA, documents


@pytest.mark.parametrize("limit", [3_000, 20_000, 10**9])
def test_only_oversized_buckets_split(spark, limit):
    docs = spark.createDataFrame(documents(300), SCHEMA).withColumnRenamed("lang", "shard")
    rows = sharding.assign_shards(docs, limit).withColumn("bits", F.lpad(F.conv(F.hex(F.xxhash64("doc_id", "text")), 16, 2), 64, "0")).collect()
    assert len(rows) == docs.count()
    size = [len((r.text or "").encode()) for r in rows]
    below = defaultdict(int)
    for r, n in zip(rows, size, strict=True):
        for depth in range(65):
            below[r.bits[:depth]] += n
    alone = defaultdict(set)
    for r in rows:
        alone[r.shard].add(r.bits)
    for r in rows:
        assert r.bits.startswith(r.shard) and r.shard_bytes == below[r.shard]
        assert r.shard_bytes <= limit or len(alone[r.shard]) == 1
        assert not r.shard or below[r.shard[:-1]] > limit
    assert limit < 10**9 or {r.shard for r in rows} == {""}


def test_copies_of_a_row_are_parted_if_they_exceed_the_limit_together(spark):
    rows = [*documents(50), *[(900, "many copies " * 50, "en", "s", 600)] * 40, *[(901, "x" * 9_000, "en", "s", 9_000)] * 3]
    found = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA).repartition(3), 5_000).collect()
    assert sorted(str(r[:5]) for r in found) == sorted(map(str, rows))
    size, count = defaultdict(int), defaultdict(int)
    for r in found:
        size[r.shard] += len((r.text or "").encode())
        count[r.shard] += bool(r.text)
    assert all(r.shard_bytes == size[r.shard] for r in found)
    assert all(size[s] <= 5_000 or count[s] == 1 for s in size)


def test_empty_table(spark):
    assert sharding.assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0
