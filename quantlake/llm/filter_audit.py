"""What each text filter removes, depending on which filters ran before it.

For every filter and part of the corpus there is a sorted list of the documents that
fail it. What a filter removes after some others is its list without the union of
theirs. Lists are cut into ranges of documents; unions and differences are merged
range by range, galloping over stretches that only one list has, and their sizes are
summed. No task holds the list of a whole corpus.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heapreplace
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlake.llm.corpus import keep, words_of

CAPITALS = bytes(range(65, 91))
SIGNS = re.compile(r"[#$%&*|]")
#: A: few words. B: repetitive words. C: many capitals. D: signs of markup or code. E: copy of an earlier document.
FILTERS = "ABCDE"


def gallop(ids: list[int], value: int, low: int) -> int:
    """The first position from ``low`` on that holds at least ``value``: doubling steps, then bisection."""
    step = 1
    while low + step < len(ids) and ids[low + step] < value:
        low += step
        step *= 2
    return bisect_left(ids, value, low, min(len(ids), low + step + 1))


def union(lists: list[list[int]]) -> list[int]:
    """All ids of some sorted lists, once each and in order."""
    heads = [(ids[0], n, 0) for n, ids in enumerate(lists) if ids]
    heapify(heads)
    merged: list[int] = []
    while len(heads) > 1:
        _, n, at = heads[0]
        following = min(heads[1:3])[0]  # the second smallest head is next to the top of the heap
        ids, stop = lists[n], gallop(lists[n], following, at)
        merged += ids[at:stop]
        if stop < len(ids) and ids[stop] == following:
            stop += 1  # the other list gives this one
        if stop < len(ids):
            heapreplace(heads, (ids[stop], n, stop))
        else:
            heappop(heads)
    for _, n, at in heads:
        merged += lists[n][at:]
    return merged


def difference(ids: list[int], without: list[int]) -> list[int]:
    """The ids of a sorted list that another one lacks."""
    left: list[int] = []
    at = other = 0
    while at < len(ids):
        other = gallop(without, ids[at], other)
        if other == len(without):
            return left + ids[at:]
        stop = gallop(ids, without[other], at)
        left += ids[at:stop]
        at = stop + (stop < len(ids) and ids[stop] == without[other])
    return left


def _removals(fails: np.ndarray, marks: np.ndarray, filters: int) -> Iterator[tuple]:
    """What each filter removes after each set of others (as bits): documents, then those with each mark.

    ``fails`` has the failed filters of a range of documents as bits.
    """
    lists = [np.flatnonzero(fails >> f & 1).tolist() for f in range(filters)]
    for before in range(1 << filters):
        gone = union([ids for f, ids in enumerate(lists) if before >> f & 1])
        for f in range(filters):
            if not before >> f & 1:
                removed = difference(lists[f], gone)
                yield before, f, len(fails), len(removed), *marks[:, removed].sum(axis=1).tolist()


def audit_orders(rows: DataFrame, filters: str, marks: list[str]) -> DataFrame:
    """One row per part, order of all filters and step, with what happens to documents there.

    ``rows`` has a document per row: ``part``, ``fails`` (bit i is set if it fails
    ``filters[i]``) and a boolean column per mark. Counts are ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter, but already gone),
    ``unique_fails`` (failing no other), ``<mark>_lost`` for removed documents with a
    mark, and ``shapley``, what its filter removes summed over all orders.
    """
    lost = [f"{m}_lost" for m in marks]
    sizes = ["n_docs", "removed", *lost]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, docs in batch.groupby("part"):
                found = _removals(docs["fails"].to_numpy(), docs[marks].to_numpy(bool).T, len(filters))
                yield pd.DataFrame(found, columns=["before", "filter", *sizes]).assign(part=part)

    def list_orders(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        """``found`` has one row for each filter and set of filters before it."""
        at = {(r["before"], r["filter"]): r for r in found.to_dict("records")}
        every = (1 << len(filters)) - 1
        steps = []
        for order in permutations(range(len(filters))):
            before, kept = 0, int(found["n_docs"].iloc[0])
            for step, f in enumerate(order, 1):
                here = at[before, f]
                kept -= here["removed"]
                steps.append((key[0], "".join(filters[i] for i in order), step, kept, here["removed"],
                              at[0, f]["removed"] - here["removed"], at[every ^ 1 << f, f]["removed"],
                              *(here[c] for c in lost), f))
                before |= 1 << f
        table = pd.DataFrame(steps, columns=["part", "filter_order", "step", "kept", "removed", "redundant",
                                             "unique_fails", *lost, "filter"])
        return table.assign(shapley=table.groupby("filter")["removed"].transform("sum")).drop(columns="filter")

    schema = "".join(f", {c} long" for c in sizes)
    summed = rows.select("part", "fails", *marks).mapInPandas(merge, f"part string, before int, filter int{schema}") \
        .groupBy("part", "before", "filter").agg(*(F.sum(c).alias(c) for c in sizes))
    return summed.groupBy("part").applyInPandas(
        list_orders, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                     f"unique_fails long, {''.join(f'{c} long, ' for c in lost)}shapley long")


def failed_by_text(text: str | None) -> int:
    """Filters A to D that a text fails, as bits."""
    text = text or ""
    words, data = words_of(text), text.encode()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 3 * len(text)) << 2 | (SIGNS.search(text) is not None) << 3)


def _failed_by_text(text: Column) -> Column:
    @F.pandas_udf("int")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([failed_by_text(t) for t in texts], dtype="int32")

    return run(text)


def audit_text_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_orders`` for five common text filters, per language.

    ``documents`` has ``doc_id``, ``text`` and ``lang``, ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; other columns are ignored. A NULL text counts as empty
    and a NULL language as "". Repeated rows are documents of their own, but not
    copies of each other, as no ``doc_id`` is smaller; nor are rows without
    ``doc_id`` copies of any. A document has a mark if any of its label rows has it.
    An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = keep(documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), _failed_by_text(text).alias("fails"),
                                 F.unhex(F.sha2(text, 256)).alias("content")))
    # Both small tables are stored, so that Spark can split a content or id that very many rows share.
    first = keep(rows.groupBy("content").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                 .where("last_id > first_id").select("content", "first_id"))
    marks = keep(labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    copy = F.when(F.col("doc_id") > F.col("first_id"), 1 << FILTERS.index("E")).otherwise(0)
    failed = rows.join(first, "content", "left").select("doc_id", "part", F.col("fails").bitwiseOR(copy).alias("fails")) \
        .join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    return audit_orders(failed, FILTERS, ["good", "toxic"])
