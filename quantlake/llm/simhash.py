"""Near-duplicate documents by SimHash, searched with a Gray-order index.

Fingerprints within ``max_bits`` of each other agree on at least one of
``max_bits + 1`` bands of bits, so bringing the fingerprints of a band value
together misses no pair. For each band value the distinct fingerprints are sorted by
Gray rank, which puts similar ones side by side, and the bits that neighbours share
are factored into upper nodes. A search adds up differences on the way down and
leaves a whole group as soon as they exceed the limit. Band values with a handful of
fingerprints need no such tree and are compared directly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlake.llm.components import components
from quantlake.llm.corpus import hide_own_names, keep, show_own_names, words_of

SEED = 42
FANOUT = 8
#: Band values searched by one task, where there are more tasks than cores.
TASK_PRINTS = 1 << 20


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingles' hashes.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle; one
    without words has fingerprint 0.
    """
    words = b" ".join(words_of(text)).lower().split()
    if not words:
        return 0
    starts = (words[i:] for i in range(min(shingle, len(words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(gram), SEED) for gram in zip(*starts, strict=False)),
                         np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprint(text: Column, shingle: int) -> Column:
    """The 64 bits as a signed long. Only texts go through Python, so ids stay as they are."""
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return run(text)


class GrayIndex:
    """A search tree over fingerprints; ``prints`` holds them in Gray order."""

    def __init__(self, prints: np.ndarray) -> None:
        rank = prints.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> np.uint64(shift)
        self.prints = prints[np.argsort(rank)]
        #: From leaves to root: bits that all fingerprints below a node share, and their values.
        self.levels = [(np.full(len(prints), ~np.uint64(0)), self.prints)]
        while len(self.levels[-1][0]) > FANOUT:
            mask, value = self.levels[-1]
            starts = np.arange(0, len(mask), FANOUT)
            first = np.repeat(value[starts], np.diff(np.append(starts, len(mask))))
            shared = np.bitwise_and.reduceat(mask & ~(value ^ first), starts)
            self.levels.append((shared, value[starts] & shared))

    def near(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``queries`` and in ``prints`` of all pairs within ``max_bits``."""
        top = len(self.levels[-1][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        so_far, above = np.zeros(len(query), np.uint8), np.zeros(len(query), np.uint64)
        for depth in range(len(self.levels) - 1, -1, -1):
            mask, value = self.levels[depth]
            own = mask[node]
            so_far = so_far + np.bitwise_count((queries[query] ^ value[node]) & own & ~above)
            near = so_far <= max_bits
            query, node, so_far, above = query[near], node[near], so_far[near], own[near]
            if depth:
                below = len(self.levels[depth - 1][0])
                child = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                query, so_far, above = (np.repeat(x, FANOUT) for x in (query, so_far, above))
                real = child < below
                query, node, so_far, above = query[real], child[real], so_far[real], above[real]
        return query, node


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked entries the smallest label among them, in place."""
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            return
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != (up := label[label])).any():
            label[:] = up


def linked_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits``, directly or by steps.

    A task returns one link per fingerprint at most, so dense groups stay small.
    """
    edges = np.linspace(0, 64, max_bits + 2).astype(int)
    bands = F.array(*(F.struct(F.lit(i).alias("band"), F.shiftrightunsigned(
        F.shiftleft("fingerprint", int(64 - high)), int(64 - high + low)).alias("bits"))
        for i, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True))))

    tasks = max(prints.sparkSession.sparkContext.defaultParallelism, math.ceil((max_bits + 1) * prints.count() / TASK_PRINTS))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [np.stack([b["band"], b["bits"], b["fingerprint"]]).astype(np.int64) for b in batches if len(b)]
        if parts:
            yield from _links_by_band(*np.concatenate(parts, axis=1), max_bits)

    return (prints.select("fingerprint", F.inline(bands)).repartition(tasks, "band", "bits")
            .mapInPandas(run, "a long, b long"))


def _links_by_band(band: np.ndarray, bits: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[pd.DataFrame]:
    """Links among the fingerprints of each band value."""
    order = np.lexsort((bits, band))
    band, bits, prints = band[order], bits[order], prints[order]
    starts = np.flatnonzero(np.append(True, (band[1:] != band[:-1]) | (bits[1:] != bits[:-1])))
    sizes = np.diff(np.append(starts, len(prints)))
    left = np.repeat(sizes - 1, sizes) - (np.arange(len(prints)) - np.repeat(starts, sizes))  # others after each one
    left[np.repeat(sizes, sizes) > FANOUT] = 0
    for ahead in range(1, FANOUT):
        a = np.flatnonzero(left >= ahead)
        a = a[np.bitwise_count((prints[a] ^ prints[a + ahead]).view(np.uint64)) <= max_bits]
        yield pd.DataFrame({"a": prints[a], "b": prints[a + ahead]})
    for start, size in zip(starts[sizes > FANOUT], sizes[sizes > FANOUT], strict=True):
        index = GrayIndex(np.unique(prints[start:start + size]).view(np.uint64))
        label = np.arange(len(index.prints))
        for at in range(0, len(label), 1024):
            a, b = index.near(index.prints[at:at + 1024], max_bits)
            _join_labels(label, a + at, b)
        moved, found = np.flatnonzero(label != np.arange(len(label))), index.prints.view(np.int64)
        yield pd.DataFrame({"a": found[moved], "b": found[label[moved]]})


def _groups(every: DataFrame, max_bits: int) -> DataFrame:
    """Each distinct ``fingerprint`` of ``every`` with the ``root`` of its group."""
    distinct = keep(every.select("fingerprint").distinct())
    roots = components(linked_prints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Every document with its fingerprint and the smallest ``doc_id`` of its group.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Documents
    whose fingerprints differ in at most ``max_bits`` bits belong together, and so do
    documents connected through others. NULL and empty texts have fingerprint 0 and
    are linked like any other. Repeated rows stay. A document without ``doc_id``
    joins its group but never names it; a group of only such documents has NULL.
    """
    every = keep(documents.select("doc_id", _fingerprint(F.col("text"), shingle).alias("fingerprint")))
    rooted = keep(_groups(every, max_bits))
    first = every.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    names = rooted.join(first, "fingerprint").groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = keep(rooted.join(names, "root").select("fingerprint", "component_id"))
    return every.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` are judged by their own texts, and of equal ones one
    stays. Documents without ``doc_id`` all stay, as no decision can name them.
    """
    named, content = documents.where("doc_id is not null"), F.xxhash64("text")
    every = keep(named.select("doc_id", content.alias("content"), _fingerprint(F.col("text"), shingle).alias("fingerprint")))
    least = every.groupBy("fingerprint").agg(F.min(F.struct("doc_id", "content")).alias("first"))
    first = _groups(every, max_bits).join(least, "fingerprint").groupBy("root").agg(F.min("first").alias("first")) \
        .select(F.col("first.doc_id").alias("_id"), F.col("first.content").alias("_content"))
    hidden = hide_own_names(named)
    kept = hidden.join(first, (F.col("doc_id") == F.col("_id")) & (content == F.col("_content"))) \
        .dropDuplicates(["_id", "_content"]).select(*hidden.columns)
    return show_own_names(kept).unionByName(documents.where("doc_id is null"))
