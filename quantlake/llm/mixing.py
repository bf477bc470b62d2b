"""A training mix that draws from each source by weight.

Every source has a target number of words. Sainte-Laguë apportionment, which gives
the next seat to the highest quotient target / (2 seats + 1), turns the targets into
whole numbers of equal blocks per source, and those into quotas per shard of the
source. A seeded choice then picks the blocks of each shard, as one run of neighbours,
so that most documents are taken whole.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quantlake.llm.corpus import WORD, hide_own_names, keep, show_own_names

#: Blocks have at most so many words, and few enough for the smallest target to take this many of them.
BLOCK, LEAST_BLOCKS = 64, 50
#: Words of a shard; a document counts as some even if it has none.
SHARD_WORDS, DOCUMENT_WORDS = 1 << 20, 32


def apportion(weights: np.ndarray, seats: int, most: np.ndarray | None = None) -> np.ndarray:
    """Whole seats by highest quotients, ``most`` seats each if given.

    Starts from the rounded shares, which are at most half a seat each away from the
    result, and settles the rest one quotient at a time.
    """
    most = np.full(len(weights), np.inf) if most is None else most
    if not weights.sum():
        return np.zeros(len(weights), np.int64)
    given = np.minimum(np.floor(weights / weights.sum() * seats + 0.5), most).astype(np.int64)
    short = seats - int(given.sum())
    step = 1 if short > 0 else -1

    def entry(i: int) -> tuple[float, int]:
        return -step * weights[i] / (2 * given[i] + step), step * i  # ties go to the first

    def open_(i: int) -> bool:
        return weights[i] > 0 and (given[i] < most[i] if step > 0 else given[i] > 0)

    queue = [entry(i) for i in range(len(weights)) if open_(i)]
    heapq.heapify(queue)
    for _ in range(abs(short)):
        if not queue:
            break
        i = step * heapq.heappop(queue)[1]
        given[i] += step
        if open_(i):
            heapq.heappush(queue, entry(i))
    return given


def target_words(sizes: np.ndarray, weights: np.ndarray, ceiling: float) -> np.ndarray:
    """Share all words by weight; what exceeds ``ceiling`` times a source is shared again."""
    sizes, targets = sizes.astype(float), np.zeros(len(sizes))
    left, open_ = sizes.sum(), sizes > 0
    while open_.any():
        share = np.where(open_, left * weights / weights[open_].sum(), 0)
        over = open_ & (share > ceiling * sizes)
        if not over.any():
            return np.where(open_, share, targets)
        targets[over] = ceiling * sizes[over]
        left, open_ = sizes.sum() - targets.sum(), open_ & ~over
    return targets


def draw_mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), ceiling: int = 3, seed: int = 17,
             cut_text: bool = False) -> DataFrame:
    """What the mix takes of each document: all columns, then ``size``, ``source_size``, ``target`` and ``taken``.

    Sources in code point order, NULL last, take ``weights`` in turn, repeating, and
    share as many words as the corpus has. A target stops at ``ceiling`` times its
    source, and the excess goes to the others by weight. ``taken`` counts words with
    repeats. Sizes count words; a NULL text has none. The result depends on ``seed``
    but not on the order or partitioning of the rows. Input columns of the four new
    names are replaced. Equal documents are drawn in any order among themselves.

    With ``cut_text`` the result is the mix itself, in the columns of ``documents``: a
    document is repeated for every whole time it is taken, and once more with the
    blocks that are taken again.
    """
    new = ["size", "source_size", "target", "taken"]
    documents = hide_own_names(documents)
    kept = [c for c in documents.columns if c not in new]
    sized = documents.select(*kept, F.regexp_count("text", F.lit(WORD)).alias("_size")).fillna(0, ["_size"])
    if not cut_text:
        kept.remove("text")
        sized = keep(sized.drop("text"))
    total = sized.agg(F.sum(F.greatest("_size", F.lit(DOCUMENT_WORDS)))).first()[0] or 0
    shards = max(1, math.ceil(total / SHARD_WORDS))
    sized = sized.withColumns({"_order": F.xxhash64(F.lit(seed), "doc_id", "_size"),
                               "_source": F.coalesce(F.concat(F.lit("="), "source"), F.lit("~"))}) \
        .withColumn("_shard", F.pmod("_order", F.lit(shards)))
    cells = keep(sized.groupBy("_source", "_shard").agg(F.sum("_size").alias("words")))

    def by_source(sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("_source").reset_index(drop=True)
        words = sources["source_size"].to_numpy()
        target = target_words(words, np.resize(np.array(weights, float), len(words)), ceiling)
        block = max(1, min(BLOCK, int(target[target > 0].min(initial=np.inf) // LEAST_BLOCKS))) if target.any() else BLOCK
        return sources.assign(target=target, block=block, seats=apportion(target, round(words.sum() / block)))

    def by_shard(own: pd.DataFrame, source: pd.DataFrame) -> pd.DataFrame:
        words, source = own["words"].to_numpy(), source.iloc[0]
        blocks = np.maximum(1, np.round(words / source["block"])).astype(np.int64)
        seats = round(source["seats"] * source["block"] * blocks.sum() / max(1, words.sum()))
        return own.assign(blocks=blocks, quota=apportion(words.astype(float), seats, ceiling * blocks),
                          source_size=source["source_size"], target=source["target"])

    sources = cells.groupBy("_source").agg(F.sum("words").alias("source_size")).groupBy().applyInPandas(
        by_source, "_source string, source_size long, target double, block long, seats long")
    quotas = cells.groupBy("_source").cogroup(sources.groupBy("_source")).applyInPandas(
        by_shard, "_source string, _shard long, words long, blocks long, quota long, source_size long, target double")

    def take(docs: pa.Table, quota: pa.Table) -> pa.Table:
        """Documents stay Arrow rows, so that all their columns come back as they were."""
        docs, cell = docs.sort_by([("_order", "ascending"), ("doc_id", "ascending")]), quota.to_pylist()[0]
        size, docs = docs["_size"].to_numpy(), docs.select([*kept, "_order"])
        edges = np.arange(cell["blocks"] + 1) * cell["words"] // cell["blocks"]
        whole, more = divmod(cell["quota"], cell["blocks"])
        first = np.random.default_rng([seed, docs["_order"][0].as_py() % 2**63]).integers(cell["blocks"])
        picked = (np.arange(cell["blocks"]) - first) % cell["blocks"] < more
        ends, docs = size.cumsum(), docs.select(kept)
        if cut_text:
            return _cut(docs, ends, edges, whole, picked)
        before = np.append(0, np.cumsum(np.diff(edges) * picked))  # picked words up to each edge
        upto = np.interp(np.append(0, ends), edges, before)
        taken = whole * size + np.diff(np.round(upto)).astype(np.int64)
        for name, values in (("size", size), ("source_size", np.full(len(size), cell["source_size"])),
                             ("target", np.full(len(size), cell["target"])), ("taken", taken)):
            docs = docs.append_column(name, pa.array(values))
        return docs

    types = StructType([documents.schema[c] for c in kept])
    if not cut_text:
        types = types.add("size", "long").add("source_size", "long").add("target", "double").add("taken", "long")
    drawn = sized.withColumn("_size", F.col("_size").cast("long")).groupBy("_source", "_shard").cogroup(
        quotas.groupBy("_source", "_shard")).applyInArrow(take, types)
    return show_own_names(drawn)


def _cut(docs: pa.Table, ends: np.ndarray, edges: np.ndarray, whole: int, picked: np.ndarray) -> pa.Table:
    """Whole copies of the documents, and the parts of each that lie in picked blocks."""
    texts = []
    runs = np.flatnonzero(np.diff(np.concatenate([[0], picked, [0]])))
    starts, stops = edges[runs[::2]], edges[runs[1::2]]
    for text, end, start in zip(docs["text"].to_pylist(), ends, np.append(0, ends), strict=False):
        near = slice(np.searchsorted(stops, start, "right"), np.searchsorted(starts, end))
        parts = [(max(a, start) - start, min(b, end) - start)
                 for a, b in zip(starts[near], stops[near], strict=True)]
        if not text or not parts or parts == [(0, end - start)]:
            texts.append(text if parts else None)
            continue
        words = [m.span() for m in re.finditer(WORD, text)]
        texts.append("\n".join(text[words[a][0]:words[b - 1][1]] for a, b in parts))
    again = docs.set_column(docs.schema.get_field_index("text"), docs.schema.field("text"), pa.array(texts, docs.schema.field("text").type))
    return pa.concat_tables([docs] * whole + [again.filter(pa.array([t is not None for t in texts], pa.bool_()))])
