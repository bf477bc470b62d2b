"""Benchmark passages inside documents, also with small edits.

By the q-gram lemma a text region within k edits of an item of m characters shares at
least m + 1 - q - k q character q-grams with it, and these lie on diagonals at most k
apart. Shared q-grams are therefore counted in overlapping bands of diagonals; bands
that reach the bound are verified by alignment inside the band.

Items of fewer than 2 ``Q`` characters have no edit budget. They are looked up as they
are wherever words begin and end, so that a short item is not found inside a longer word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

Q = 10
EDITS = 0.05
BASE = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22
#: Characters searched, and shared q-grams held, at a time.
CHUNK = 1 << 18
HITS = 1 << 20
#: A q-gram with more places than this in the benchmark is left out where an item can do without it.
COMMON = 64
HIT = "item_id long, start long, end long, edits int"
#: Scripts that put no spaces between words: there any character may begin or end an item.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


def _code_points(text: str) -> np.ndarray:
    """Code points with A-Z as a-z."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return points + np.uint32(32) * ((points >= 65) & (points <= 90))


def _qgrams(points: np.ndarray) -> np.ndarray:
    """Hash of the ``Q`` characters from each position on."""
    n = max(0, len(points) - Q + 1)
    grams = np.zeros(n, np.uint64)
    for i in range(Q):
        grams = grams * BASE + points[i:i + n]
    return grams * BASE


def _hash_at(points: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` characters from each start on."""
    found = np.zeros(len(starts), np.uint64)
    for i in range(size):
        found = found * BASE + points[starts + i]
    return found


def _word_edges(points: np.ndarray) -> np.ndarray:
    """For each position, and the end, whether it is not inside a word."""
    word = np.char.isalnum(points.astype(np.uint32).view("U1")) | (points == ord("_"))
    for first, last in UNSPACED:
        word &= (points < first) | (points > last)
    return np.concatenate([[True], ~(word[1:] & word[:-1]), [True]])


def _needed(places: np.ndarray, spare: int) -> np.ndarray:
    """Positions of an item's q-grams without up to ``spare`` of the most common ones."""
    most = np.argsort(-places, kind="stable")[:spare]
    return np.delete(np.arange(len(places)), most[places[most] > COMMON])


class Benchmark:
    """Finds the given items in texts; blank ones are in none."""

    def __init__(self, items: list[tuple]) -> None:
        self.items = [(i, _code_points(t)) for i, t in items if t and len(t) >= 2 * Q]
        self.short: dict[int, dict[bytes, list]] = {}
        for i, t in items:
            if t and len(t) < 2 * Q and (points := _code_points(t.strip())).size:
                self.short.setdefault(len(points), {}).setdefault(points.tobytes(), []).append(i)
        self.short_hashes = {size: np.concatenate([_hash_at(np.frombuffer(p, np.uint32), np.array([0]), size) for p in same])
                             for size, same in self.short.items()}
        self.edits = np.array([int(EDITS * len(p)) for _, p in self.items], np.int64)
        sizes = np.array([len(p) for _, p in self.items], np.int64)
        self.bound = np.maximum(1, sizes + 1 - Q - self.edits * Q)
        self.width = 2 * int(self.edits.max(initial=0)) + 2
        self.longest = int(sizes.max(initial=0)) + 2 * self.width
        self.own = [_qgrams(p) for _, p in self.items]
        every = np.concatenate([np.empty(0, np.uint64), *self.own])
        _, which, places = np.unique(every, return_inverse=True, return_counts=True)
        places = np.split(places[which], np.cumsum([len(g) for g in self.own])[:-1]) if self.own else []
        kept = [_needed(p, 3 * bound // 4) for p, bound in zip(places, self.bound.tolist(), strict=True)]
        self.need = self.bound - [len(g) - len(k) for g, k in zip(self.own, kept, strict=True)]
        every = np.concatenate([np.empty(0, np.uint64), *(g[k] for g, k in zip(self.own, kept, strict=True))])
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.item = np.repeat(np.arange(len(kept)), [len(k) for k in kept])[order]
        self.at = np.concatenate([np.empty(0, np.int64), *kept])[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.grams >> np.uint64(64 - FILTER_BITS)] = True

    def _bands(self, points: np.ndarray) -> list[tuple[int, int]]:
        """Items and first diagonals of bands that share enough q-grams."""
        grams = _qgrams(points)
        spots = np.flatnonzero(self.filter[grams >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.grams, grams[spots], side) for side in ("left", "right"))
        times, step = high - low, self.width // 2  # bands overlap by half, so any k + 1 diagonals lie in one
        most = self.longest  # no diagonal is below minus this
        wide = (len(points) + most) // step + 3
        found, shared = np.empty(0, np.int64), np.empty(0, np.int64)
        for some in np.split(np.arange(len(spots)), np.flatnonzero(np.diff(np.cumsum(times) // HITS)) + 1):
            n = times[some]
            entry = np.repeat(low[some], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            band = (np.repeat(spots[some], n) - self.at[entry] + most) // step + 1
            key = (self.item[entry] * wide + band) * most + self.at[entry]
            # A q-gram of the item counts once, also where the text repeats it.
            keys, counts = np.unique(np.unique(np.concatenate([key, key - most])) // most, return_counts=True)
            found, which = np.unique(np.concatenate([found, keys]), return_inverse=True)
            shared = np.bincount(which, np.concatenate([shared, counts]), len(found)).astype(np.int64)
        item, band = np.divmod(found, wide)
        enough = shared >= self.need[item]
        bands = zip(item[enough].tolist(), ((band[enough] - 1) * step - most).tolist(), strict=True)
        return [(i, d) for i, d in bands if self.need[i] == self.bound[i] or self._reaches_bound(i, grams, d)]

    def _reaches_bound(self, item: int, grams: np.ndarray, diagonal: int) -> bool:
        """Whether the band holds enough of all q-grams of the item."""
        own = self.own[item]
        if np.isin(own, grams[max(0, diagonal):diagonal + len(own) + self.width]).sum() < self.bound[item]:
            return False  # not even on any diagonals
        shared = np.zeros(len(own), bool)
        for shift in range(diagonal, diagonal + self.width):
            first, last = max(0, -shift), min(len(own), len(grams) - shift)
            if first < last:
                shared[first:last] |= own[first:last] == grams[first + shift:last + shift]
        return int(shared.sum()) >= self.bound[item]

    def _find_short(self, text: str) -> Iterator[tuple]:
        """Short items, from one word edge to another."""
        for offset in range(0, len(text) if self.short else 0, CHUNK):
            before = min(offset, 1)  # tells whether the first position is inside a word
            points = _code_points(text[offset - before:offset + CHUNK + 2 * Q])
            edge = _word_edges(points)
            starts = np.flatnonzero(edge[:before + CHUNK])
            starts = starts[starts >= before]
            for size, same in self.short.items():
                fit = starts[starts + size <= len(points)]
                fit = fit[edge[fit + size]]
                for start in fit[np.isin(_hash_at(points, fit, size), self.short_hashes[size])].tolist():
                    for name in same.get(points[start:start + size].tobytes(), []):
                        yield name, start + offset - before, start + offset - before + size, 0

    def find(self, text: str | None) -> list[tuple]:
        """(item id, start, end, edits) of every region within the edit budget, in text order."""
        if not text:
            return []
        return sorted([*self._find_short(text), *self._find_long(text)], key=lambda h: (h[1], h[2]))

    def _find_long(self, text: str) -> list[tuple]:
        if not self.items or len(text) < Q:
            return []
        found: dict[tuple[int, int], tuple] = {}
        for offset in range(0, len(text), CHUNK):
            points = _code_points(text[offset:offset + CHUNK + self.longest])
            for item, diagonal in self._bands(points):
                name, wanted = self.items[item]
                hit = align(wanted, points, diagonal, self.width, int(self.edits[item]))
                if hit:
                    start, end, edits = hit[0] + offset, hit[1] + offset, hit[2]
                    old = found.get((item, end))
                    if old is None or edits < old[3]:
                        found[item, end] = (name, start, end, edits)
        best: list[tuple] = []
        for (_, _), hit in sorted(found.items()):  # one region may end at several neighbouring positions
            if best and best[-1][0] == hit[0] and hit[1] < best[-1][2]:
                best[-1] = min(best[-1], hit, key=lambda h: h[3])
            else:
                best.append(hit)
        return best


def align(item: np.ndarray, points: np.ndarray, diagonal: int, width: int, budget: int) -> tuple | None:
    """Start, end and edits of the best match of ``item`` that starts on diagonals ``diagonal`` to ``diagonal + width``.

    Rows are item positions, columns are diagonals; the match may start at any
    position of the band and end wherever it costs least.
    """
    pad = np.full(width + 1, 0xFFFFFFFF, np.uint32)  # no character
    before = max(0, -diagonal)
    text = np.concatenate([pad[:before], points[max(0, diagonal):diagonal + len(item) + width], pad, pad])
    steps = np.arange(width + 1)
    big = len(item) + width
    cost, start = np.zeros(width + 1, np.int64), steps.copy()
    for i, c in enumerate(item):
        change = cost + (text[i:i + width + 1] != c)
        drop = np.append(cost[1:] + 1, big)
        down = drop < change
        best, origin = np.where(down, drop, change), np.where(down, np.append(start[1:], 0), start)
        # Characters that only the text has: carry the cheapest entry to the right.
        keyed = (best - steps) * (width + 2) + steps
        source = np.minimum.accumulate(keyed) % (width + 2)
        cost, start = best[source] + steps - source, origin[source]
        if cost.min() > budget:
            return None
    end = int(cost.argmin())
    return max(0, diagonal + int(start[end])), min(len(points), diagonal + len(item) + end), int(cost[end])


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[Benchmark]:
    """The benchmark in parts of about ``block_chars``, each small enough for every task."""
    items = benchmark.select("item_id", "text").dropna(subset=["text"]).dropDuplicates(["item_id", "text"])
    count = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars)
    for i in range(count):
        yield Benchmark([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i)
                        .orderBy("item_id", "text").collect()])


def find_leaks(documents: DataFrame, benchmark: DataFrame, block_chars: int = 4 << 20) -> DataFrame:
    """Regions of documents that match a benchmark item: ``doc_id``, ``item_id``, ``start``, ``end``, ``edits``.

    Positions are code points of the whole text, end exclusive. Up to ``EDITS`` of an
    item's characters may differ, and A-Z match a-z. Items too short for an edit are
    found as whole words. Each document row is searched
    for itself, so repeated rows give repeated results; NULL and empty texts give none.
    A larger benchmark is searched in several parts of ``block_chars``, one pass each.
    """
    found = documents.sparkSession.createDataFrame([], f"doc_id long, {HIT}")
    for part in _blocks(benchmark, block_chars):
        found = found.unionByName(documents.select("doc_id", F.inline(_hits(F.col("text"), part))))
    return found


def _hits(text: Column, part: Benchmark) -> Column:
    """What ``part`` finds in a text. Only texts go through Python, so ids stay as they are."""
    @F.pandas_udf(ArrayType(StructType.fromDDL(HIT)))
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("item_id", "start", "end", "edits"), hit, strict=True)) for hit in part.find(t)]
                          for t in texts], dtype=object)

    return search(text)


def _is_clean(text: Column, part: Benchmark) -> Column:
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not part.find(t) for t in texts], dtype=bool)

    return clean(text)


def drop_leaks(documents: DataFrame, benchmark: DataFrame, block_chars: int = 4 << 20) -> DataFrame:
    """The documents in which ``find_leaks`` finds nothing, with all their columns."""
    for part in _blocks(benchmark, block_chars):
        documents = documents.where(_is_clean(F.col("text"), part))
    return documents
