"""Draws documents like a target text, weighing all runs of one or two words.

Every run of words falls into one of ``buckets`` classes by its CRC-32. A class gains
by how much more frequent it is in the target texts than in the corpus, and the weight
of a document is the mean gain of its runs. Gumbel noise on top makes the highest
scores a random draw by weight, without replacement.

A text repeats most of its runs, so each batch interns them first: an open-addressed
table of NumPy arrays keeps one slot per distinct run, and the slot numbers of all
occurrences then fetch the gains.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlake.llm.corpus import keep

#: Letters and digits of words after lower-casing A-Z, as UTF-8 bytes; all others part words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Bytes of text split into words, and runs of words interned, at a time.
TEXT_BYTES, BATCH_GRAMS = 1 << 20, 1 << 19


class GramTable:
    """Distinct n-grams of a batch in an open-addressed table with linear probing.

    ``slots`` has the slot of each given n-gram; ``bucket`` and ``count`` hold what
    belongs to a slot, and are 0 where it is free.
    """

    def __init__(self, grams: list[bytes], buckets: int) -> None:
        keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
        content = np.empty(len(grams), object)
        content[:] = grams
        size = 1 << (2 * len(grams)).bit_length()
        holder = np.full(size, -1)  # the n-gram that a slot was made for
        self.slots = np.empty(len(grams), np.int64)
        left, at = np.arange(len(grams)), (keys & np.uint64(size - 1)).astype(np.int64)
        while len(left):
            free = holder[at] < 0
            holder[at[free]] = left[free]  # where several want one slot, the last of them gets it
            there = holder[at]
            same = keys[there] == keys[left]
            same[same] = content[there[same]] == content[left[same]]  # equal keys may still be different n-grams
            self.slots[left[same]] = at[same]
            left, at = left[~same], (at[~same] + 1) % size
        used = np.flatnonzero(holder >= 0)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[used] = np.fromiter(map(zlib.crc32, content[holder[used]]), np.int64, len(used)) % buckets
        self.count = np.bincount(self.slots, minlength=size)


def _word_runs(text: str | None, overlap: int) -> Iterator[tuple[list[bytes], int]]:
    """Words of a text in lists of bounded size, each with how many words it repeats from the list before."""
    data = (text or "").encode().translate(WORD_BYTES)
    at, last = 0, []
    while at < len(data):
        end = data.find(b" ", at + TEXT_BYTES)
        end = len(data) if end < 0 else end
        words = last + data[at:end].split()
        yield words, len(last)
        at, last = end, words[len(words) - overlap:] if len(words) > overlap else words


def _batches(texts: pd.Series, longest: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """N-grams of up to ``longest`` words in batches, the text that each belongs to, and new words per text."""
    grams: list[bytes] = []
    parts: list[tuple[int, int, int]] = []

    def batch() -> tuple[list[bytes], np.ndarray, np.ndarray]:
        rows, sizes, words = np.array(parts or [(0, 0, 0)]).T
        return grams, np.repeat(rows, sizes), np.bincount(rows, words, len(texts)).astype(np.int64)

    for row, text in enumerate(texts):
        for words, repeated in _word_runs(text, longest - 1):
            before = len(grams)
            for n in range(1, longest + 1):
                new = words[max(0, repeated - n + 1):]
                grams.extend(map(b" ".join, zip(*(new[i:] for i in range(n)), strict=False)))
            parts.append((row, len(grams) - before, len(words) - repeated))
            if len(grams) >= BATCH_GRAMS:
                yield batch()
                grams, parts = [], []
    yield batch()


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many n-grams of all rows of ``text`` fall into each bucket.

    A task sends one number per bucket, however many texts it reads.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for grams, _, _ in _batches(batch["text"], longest):
                table = GramTable(grams, buckets)
                total += np.bincount(table.bucket, table.count, buckets).astype(np.int64)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    found = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():
        counts[bucket] = n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of smoothed frequencies in the target and the corpus, rounded down."""
    size = len(raw)
    up, down = float(raw.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * up / ((s + 1.0) * down)))
                     for s, t in zip(raw.tolist(), target.tolist(), strict=True)], np.int64)


def _weigh(text: Column, gains: np.ndarray, longest: int) -> Column:
    """Words, n-grams and weight of a text. Only texts go through Python, so ids stay as they are."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            n_words, n_grams, total = np.zeros((3, len(texts)), np.int64)
            for grams, owner, words in _batches(texts, longest):
                table = GramTable(grams, len(gains))
                n_words += words
                n_grams += np.bincount(owner, minlength=len(texts))
                total += np.bincount(owner, gains[table.bucket][table.slots], len(texts)).astype(np.int64)
            yield pd.DataFrame({"n_words": n_words, "n_features": n_grams, "weight": total // np.maximum(1, n_grams)})

    return weigh(text)


def _noise(seed: int) -> Column:
    """A thousand times Gumbel noise that depends on ``doc_id`` and the seed alone, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def number_rows(table: DataFrame, *order: Column) -> DataFrame:
    """``table`` with ``place``, from 1, in the given order, without bringing all rows into one task.

    The rows are sorted by ranges; a row's place is the size of all ranges before its
    own plus its place within. Rows that are equal in ``order`` may be parted.
    """
    placed = keep(table.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order, "_tie")
                  .withColumn("_at", F.monotonically_increasing_id()).drop("_tie"))
    part = F.shiftright("_at", 33)  # the id holds the number of the range above 33 bits for the row
    before, offsets = 0, []
    for number, n in sorted(tuple(r) for r in placed.groupBy(part.alias("part")).count().collect()):
        offsets.append((number, before))
        before += n
    offsets = table.sparkSession.createDataFrame(offsets, "_part long, _before long")
    return placed.withColumn("_part", part).join(F.broadcast(offsets), "_part") \
        .withColumn("place", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).drop("_part", "_before", "_at")


def draw_like(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
              buckets: int = 10_000, longest: int = 2, seed: int = 7) -> DataFrame:
    """Every document with its weight and its place in a draw of ``percent`` of them.

    Both tables need ``text``, ``documents`` also ``doc_id``; other columns are
    ignored. Returns ``doc_id``, ``n_features`` (its n-grams, repeats counted),
    ``weight``, ``score`` and ``rank``, which is NULL for documents not drawn. Only
    documents of at least ``least_words`` words can be drawn; ties go to the smaller
    ``doc_id``. NULL, empty and wordless texts have weight 0. Repeated rows are
    documents of their own and score the same. Rows without ``doc_id`` share one noise
    value and come last among equals. Reruns agree.
    """
    raw, wanted = (bucket_counts(t, buckets, longest) for t in (documents, target))
    scored = keep(documents.select("doc_id", _weigh(F.col("text"), bucket_gains(raw, wanted), longest).alias("of"))
                  .select("doc_id", "of.*").withColumn("score", F.col("weight") + _noise(seed)))
    fit = F.col("n_words") >= least_words
    drawn = scored.where(fit).count() * percent // 100
    return number_rows(scored, fit.desc(), F.desc("score"), F.asc_nulls_last("doc_id")).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
