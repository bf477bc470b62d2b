"""Passages that repeat across documents, found by hashing every window of words.

A Rabin-Karp hash stands for each window of ``width`` consecutive words. The
documents are cut into groups by ranges of ``doc_id``, so "an earlier document has
this window" means that an earlier group has it, or an earlier document of the same
group. A group sends each distinct hash once, sorted and packed, to the task that
counts that range of hashes, and gets one bit per hash back. A passage that every
document holds therefore costs one hash per group, not one per document.

With many groups the hashes are merged in levels: neighbouring groups first, over wide
ranges of hashes, then what is left of those, over narrower ranges. A group so sends a
bounded number of pieces at each level, and their number grows with the corpus instead of
its square.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from quantlake.llm.corpus import keep, words_of

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Documents are weighed by their text in units of this many bytes when ranges are cut.
UNIT = 8192
PIECE, ANSWER = "bucket long, size int, hashes binary, part long", "part long, bucket long, n int, earlier binary"


def window_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``width`` words, modulo 2**64.

    Hashes of windows are put together from those of halves, as in fast powering.
    """
    if len(words) < width:
        return np.empty(0, np.uint64)
    part = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    power, size, whole, done = BASE, 1, None, 0
    left = width
    while left:
        if left & 1:  # append the part that starts where the whole ends
            if whole is None:
                whole = part
            else:
                n = len(words) - done - size + 1
                whole = whole[:n] * power + part[done:done + n]
            done += size
        left >>= 1
        if left:
            part = part[:len(part) - size] * power + part[size:]
            power, size = np.uint64(int(power) ** 2 % 2**64), size * 2
    return whole


def _group_hashes(texts: pd.Series, width: int) -> tuple[list[list[bytes]], list[np.ndarray], np.ndarray]:
    words = [words_of(t) for t in texts]
    hashes = [window_hashes(w, width) for w in words]
    return words, hashes, np.concatenate([np.empty(0, np.uint64), *hashes])


def _pack(hashes: np.ndarray) -> tuple[int, bytes]:
    """Sorted hashes as differences of as few bytes as the largest one needs."""
    steps = np.diff(hashes, prepend=np.uint64(0))
    size = max(1, (int(steps.max()).bit_length() + 7) // 8)
    return size, steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _unpack(size: int, packed: bytes) -> np.ndarray:
    steps = np.zeros((len(packed) // size, 8), np.uint8)
    steps[:, :size] = np.frombuffer(packed, np.uint8).reshape(-1, size)
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def _pieces(hashes: np.ndarray, part: int, bucket: int, fan: int, buckets: int) -> pd.DataFrame:
    """Sorted distinct hashes of one of the ``buckets`` ranges, packed for each of the ``fan`` ranges within it."""
    edges = np.array([(bucket * fan + i << 64) // (buckets * fan) for i in range(1, fan)], np.uint64)
    found = [(bucket * fan + i, *_pack(h)) for i, h in enumerate(np.split(hashes, np.searchsorted(hashes, edges))) if len(h)]
    return pd.DataFrame(found, columns=["bucket", "size", "hashes"]).assign(part=part)


def _merge(pieces: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """The pieces by part with their number of hashes ``n``, all their hashes, and the order that sorts those."""
    pieces = pieces.sort_values("part")
    hashes = [_unpack(s, h) for s, h in zip(pieces["size"], pieces["hashes"], strict=True)]
    every = np.concatenate([np.empty(0, np.uint64), *hashes])
    return pieces.assign(n=[len(h) for h in hashes]), every, np.argsort(every, kind="stable")


def _answers(answers: pd.DataFrame) -> np.ndarray:
    """Whether an earlier part has each of the hashes that were sent, in ascending order of the hashes."""
    answers = answers.sort_values("bucket")
    return np.concatenate([np.empty(0, bool), *(
        np.unpackbits(np.frombuffer(e, np.uint8), count=n).astype(bool)
        for n, e in zip(answers["n"], answers["earlier"], strict=True))])


def _compare(pieces: pd.DataFrame, above: pd.DataFrame | None = None) -> pd.DataFrame:
    """For each piece, one bit per hash: whether a piece of an earlier part has it, or ``above`` says so."""
    pieces, every, order = _merge(pieces)
    ordered = every[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]
    earlier = np.empty(len(every), bool)
    earlier[order] = ~new if above is None else ~new | _answers(above)[np.cumsum(new) - 1]
    bits = [np.packbits(e).tobytes() for e in np.split(earlier, np.cumsum(pieces["n"])[:-1])]
    return pieces[["part", "bucket", "n"]].assign(earlier=bits)


def _forward(fan: int, buckets: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """What neighbouring parts hold in one of the ``buckets`` ranges, each hash once, for the next level."""
    return lambda key, pieces: _pieces(np.unique(_merge(pieces)[1]), key[0], int(key[1]), fan, buckets)


def _held_earlier(sent: DataFrame, levels: int, merged: int, fan: int) -> DataFrame:
    """Answers to the pieces that the groups sent, by merging ``merged`` neighbours at each level."""
    pieces = [sent]
    for level in range(1, levels):
        pieces[-1] = keep(pieces[-1])  # read on the way up and on the way down
        pieces.append(_together(pieces[-1], merged).applyInPandas(_forward(fan, fan**level), PIECE))
    answers = _together(pieces.pop(), merged).applyInPandas(lambda of: _compare(of), ANSWER)
    while pieces:
        above = answers.groupBy(F.col("part").alias("block"), F.expr(f"bucket div {fan}").alias("range"))
        answers = _together(pieces.pop(), merged).cogroup(above).applyInPandas(_compare, ANSWER)
    return answers


def _together(pieces: DataFrame, merged: int) -> GroupedData:
    """Pieces of ``merged`` neighbouring parts that have the same range of hashes."""
    return pieces.groupBy(F.expr(f"part div {merged}").alias("block"), F.col("bucket").alias("range"))


def _range_group(documents: DataFrame, group_bytes: int) -> tuple[Column, int, int]:
    """An expression that numbers ranges of ``doc_id`` of about ``group_bytes`` of text, their number and the total size."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    total = documents.agg(F.sum(size)).first()[0] or 1
    count = math.ceil(total / group_bytes)
    if count == 1:
        return F.lit(0), 1, total
    # What is left of a whole unit counts as one in as many documents as its share, so short texts weigh what they hold.
    share = F.pmod(F.xxhash64("doc_id"), F.lit(UNIT))
    weighed = documents.select("doc_id", F.explode(F.array_repeat(F.lit(0), F.floor((size + share) / UNIT).cast("int"))))
    cuts = np.array(weighed.agg(F.percentile_approx("doc_id", [i / count for i in range(1, count)],
                                                    max(10_000, 20 * count))).first()[0] or [])

    @F.pandas_udf("int")
    def part(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids))

    return part(F.coalesce("doc_id", F.lit(-1 << 63))), count, total


def repeated_passages(documents: DataFrame, width: int = 50, group_bytes: int = 8 << 20,
                      bucket_bytes: int = 24 << 20, most_merged: int = 256) -> DataFrame:
    """Each document without the passages that a document with a smaller ``doc_id`` holds.

    Returns ``doc_id``, ``n_words``, ``removed`` (maximal intervals of word positions,
    end exclusive) and ``kept`` (the other words joined by one space). A word is
    removed if any window of ``width`` words that covers it also starts in an earlier
    document; windows are judged on the input. NULL and empty texts have no words.
    Rows that repeat a ``doc_id`` are not earlier than each other. Rows without
    ``doc_id`` come before all others. Other columns are ignored.

    ``group_bytes`` of text are held by a task at a time, and ``bucket_bytes`` of
    text have their window hashes compared by one. A document longer than that is a
    group of its own. At most ``most_merged`` groups are compared at once; more groups
    take further levels.
    """
    group, groups, total = _range_group(documents, group_bytes)
    levels = 1
    while most_merged**levels < groups:
        levels += 1
    merged, fan = (math.ceil(n ** (1 / levels)) for n in (groups, total / bucket_bytes))
    # An id stays a whole number only in a column without NULL. ``part`` is long as in the answers, or the two would not meet.
    grouped = documents.select(F.coalesce("doc_id", F.lit(-1 << 63)).alias("doc_id"), F.col("doc_id").isNotNull().alias("named"),
                               "text", group.cast("long").alias("part")).groupBy("part")

    def send(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        return _pieces(np.unique(_group_hashes(docs["text"], width)[2]), key[0], 0, fan, 1)

    def cut(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values("doc_id")
        words, hashes, every = _group_hashes(docs["text"], width)
        _, first, which = np.unique(every, return_index=True, return_inverse=True)
        turn = np.unique(docs["doc_id"], return_inverse=True)[1]
        owner = np.repeat(turn, [len(h) for h in hashes])
        repeated = np.split(_answers(answers)[which] | (owner[first][which] < owner),
                            np.cumsum([len(h) for h in hashes])[:-1])
        rows = [_without(w, r, width) for w, r in zip(words, repeated, strict=True)]
        return pd.DataFrame(rows, columns=["n_words", "removed", "kept"]).assign(
            doc_id=docs["doc_id"].array, named=docs["named"].array)

    answers = _held_earlier(grouped.applyInPandas(send, PIECE), levels, merged, fan).groupBy("part")
    return grouped.cogroup(answers).applyInPandas(
        cut, "n_words long, removed array<struct<start:int,end:int>>, kept string, doc_id long, named boolean") \
        .select("n_words", "removed", "kept", F.when(F.col("named"), F.col("doc_id")).alias("doc_id"))


def _without(words: list[bytes], repeated: np.ndarray, width: int) -> tuple[int, list[dict], str]:
    """Merge repeated windows into maximal intervals and cut those from the words."""
    starts = np.flatnonzero(repeated)
    removed, at, kept = [], 0, []
    if len(starts):
        breaks = np.flatnonzero(np.diff(starts) > width) + 1
        for run in np.split(starts, breaks):
            start, end = int(run[0]), int(run[-1]) + width
            kept += words[at:start]
            removed.append({"start": start, "end": end})
            at = end
    return len(words), removed, b" ".join(kept + words[at:]).decode()
