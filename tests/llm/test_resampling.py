"""Weights and draws against a plain computation over whole texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd

from quantlake.llm import resampling
from tests.llm.rows import SCHEMA, documents

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    return len(words), [zlib.crc32(g.encode()) % 10_000 for g in grams]


def brute_force(rows: list[tuple], target: list[str | None]) -> list[tuple]:
    found = [(r[0], *features(r[1])) for r in rows]
    s, t = Counter(b for f in found for b in f[2]), Counter(b for x in target for b in features(x)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
            for b in range(10_000)]
    scored = []
    for doc_id, words, buckets in found:
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words])
    fit = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = {id(r): rank for rank, r in enumerate(fit[:25 * len(fit) // 100], 1)}
    return [(*r[:4], drawn.get(id(r))) for r in scored]


def test_equals_plain_computation(spark):
    rows = documents()
    rows += [(2**60 + 1, "Ünï CODE 12 x-y_z " * 30, None, None, 0), (None, rows[9][1], "en", "s", 1),
             (2**60 + 3, "a," * 900_000 + "b", None, None, 0), (2**60 + 5, "q" * 1_500_000, None, None, 0)]
    target = [rows[3][1], "Code Ünï x", None, "", rows[20][1]]
    table = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "weight").repartition(3)
    wanted = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")

    def in_order(found):
        return sorted(found, key=str)

    expected = in_order(brute_force(rows, target))
    assert in_order(map(tuple, resampling.draw_like(table, wanted).collect())) == expected
    assert in_order(map(tuple, resampling.draw_like(table.repartition(7), wanted).collect())) == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame(documents(10), SCHEMA)
    assert resampling.draw_like(none, some).count() == 0
    assert resampling.draw_like(some, none).count() == some.count()


def test_table_tells_equal_keys_apart(monkeypatch):
    monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", lambda gram: len(gram))
    grams = [b"aa", b"bb", b"aa", b"c", b"", b"bb", b"aa"]
    table = resampling.GramTable(grams, 10_000)
    assert table.bucket[table.slots].tolist() == [zlib.crc32(g) % 10_000 for g in grams]
    assert table.count[table.slots].tolist() == [3, 2, 3, 1, 1, 2, 3]


def test_batches_do_not_depend_on_their_size(monkeypatch):
    texts = pd.Series(["one two three four five six", None, "", "seven", "a b c"])

    def all_grams():
        return Counter((int(o), g) for grams, owner, _ in resampling._batches(texts, 3) for o, g in zip(owner, grams, strict=True))

    whole = all_grams()
    monkeypatch.setattr(resampling, "TEXT_BYTES", 3)
    monkeypatch.setattr(resampling, "BATCH_GRAMS", 2)
    assert all_grams() == whole
    assert sum(whole.values()) == 6 + 5 + 4 + 1 + 3 + 2 + 1
    assert np.array_equal(sum(w for _, _, w in resampling._batches(texts, 3)), [6, 0, 0, 1, 3])
