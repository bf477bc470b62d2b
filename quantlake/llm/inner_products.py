"""Exact search for the largest inner products, with bounds from segment statistics.

Cut two vectors into segments. Their distance is at least the distance between the
segments' means and deviations, weighed by segment length. These summaries have the
same lengths as the vectors themselves, so by q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2 the
inner product of two summaries is never below that of the vectors. A search compares
summaries of few long segments first, then of more and shorter ones, and computes the
inner product itself only where the bound stays above the k-th best one found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.llm.corpus import keep

#: From one resolution to the next, segments are cut into so many; the last ones have at least that length.
FINER = 4
#: Vectors compared by one task at least, where there are more tasks than cores.
TASK_ROWS = 1 << 16
#: One row in so many is searched first, to know how good a result must be.
FIRST_LOOK = 16
#: Below any score: nothing is known of the k-th best.
UNKNOWN = np.iinfo(np.int64).min


def to_integers(vectors: pd.Series, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down. They are held to what an inner product in 64 bits can take."""
    x = np.floor(scale * np.stack(vectors).astype(float))
    most = math.isqrt(2**62 // x.shape[1])
    return np.clip(x, -most, most).astype(np.int64)


def summaries(x: np.ndarray) -> list[np.ndarray]:
    """Per resolution, coarse to fine, the mean and deviation of each segment times the root of its length."""
    size, found, count = x.shape[1], [], 1
    x = x.astype(float)
    while count * FINER <= size or not found:
        starts = np.arange(count) * size // count
        lengths = np.diff(np.append(starts, size))
        means = np.add.reduceat(x, starts, axis=1) / lengths
        spread = np.add.reduceat((x - np.repeat(means, lengths, axis=1))**2, starts, axis=1)
        found.append(np.hstack([means * np.sqrt(lengths), np.sqrt(spread)]))
        count *= FINER
    return found


class Search:
    """The ``k`` best rows for each query among all that were added, in order of ids."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> None:
        """``least`` is a score that the k-th best of a query is known to reach."""
        self.ids, self.queries, self.k = ids, queries, k
        self.levels = summaries(queries)
        self.lengths = np.sqrt((queries.astype(float)**2).sum(axis=1))
        self.least = least
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids)  # ids and scores, best first

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """``ids`` must ascend and be above all earlier ones."""
        levels = summaries(rows)
        longest = math.sqrt((rows.astype(float)**2).sum(axis=1).max(initial=0))
        for q in range(len(self.ids)):
            best_ids, best = self.found[q]
            # Scores are whole, so half a unit covers rounding. Later ids lose ties against a full list.
            slack = 0.5 + 1e-12 * self.lengths[q] * longest
            known = max(self.least[q], best[-1] + 1 if len(best) == self.k else UNKNOWN)
            need = known - slack if known > UNKNOWN else -math.inf
            near = np.flatnonzero(levels[0] @ self.levels[0][q] >= need)
            for own, wanted in zip(levels[1:], self.levels[1:], strict=True):
                bound = own[near] @ wanted[q]
                if need == -math.inf and len(near) > self.k:  # nothing found yet: the most promising rows set the mark
                    some = near[np.argpartition(-bound, self.k)[:self.k + 1]]
                    some = some[ids[some] != self.ids[q]]
                    need = np.sort(rows[some] @ self.queries[q])[-self.k] - slack
                near = near[bound >= need]
            near = near[ids[near] != self.ids[q]]
            if len(near):
                best_ids, best = np.append(best_ids, ids[near]), np.append(best, rows[near] @ self.queries[q])
                order = np.lexsort((best_ids, -best))[:self.k]
                self.found[q] = best_ids[order], best[order]

    def results(self) -> pd.DataFrame:
        query = np.repeat(self.ids, [len(i) for i, _ in self.found])
        ids, scores = (np.concatenate([np.empty(0, np.int64), *of]) for of in zip(*self.found, strict=True))
        good = scores >= np.repeat(self.least, [len(i) for i, _ in self.found])
        return pd.DataFrame({"query_id": query[good], "vec_id": ids[good], "score": scores[good]})


def _search(rows: DataFrame, queries: pd.DataFrame, least: np.ndarray, k: int, scale: int) -> DataFrame:
    """The best rows of each task for each query, without those below ``least``."""
    shared = rows.sparkSession.sparkContext.broadcast(
        (queries["vec_id"].to_numpy(), to_integers(queries["vector"], scale), least))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = Search(*shared.value, k)
        for batch in batches:
            if len(batch):
                search.add(batch["vec_id"].to_numpy(), to_integers(batch["vector"], scale))
        yield search.results()

    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return rows.mapInPandas(run, "query_id long, vec_id long, score long").withColumn("rank", best).where(F.col("rank") <= k)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                     block: int = 1 << 14) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``, exactly.

    Both tables have ``vec_id`` and ``embedding``; components are multiplied by
    ``scale`` and rounded down first. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller ``vec_id``, and a query is no result of its
    own. With fewer other rows than ``k`` all are returned. Rows take no part if they lack
    ``vec_id``, if the vector is NULL or has NULL or non-finite components, or if it
    differs in length from most. Of rows that repeat a ``vec_id`` the smallest vector counts.

    Queries are sent to the tasks in blocks of about ``block``, and every block is
    compared with all rows. A first look at a sixteenth of the rows tells how good a
    result must be, so that tasks return few rows that do not last.
    """
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def clean(table: DataFrame) -> DataFrame:
        return table.where(usable).select("vec_id", F.col("embedding").alias("vector"))

    common = clean(vectors).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size, count = tuple(common) if common else (0, 0)
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(count / TASK_ROWS))
    fit = (F.size("vector") == size) & (F.size("vector") > 0)
    rows = keep(clean(vectors).where(fit).groupBy("vec_id").agg(F.min("vector").alias("vector"))
                .repartition(tasks, "vec_id").sortWithinPartitions("vec_id"))
    asked = keep(rows.join(clean(queries).select("vec_id").distinct(), "vec_id", "left_semi"))
    blocks = math.ceil(asked.count() / block)
    found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long, rank int")
    for number in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toPandas()
        if len(some):
            first = _search(rows.where(F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(FIRST_LOOK)) == 0), some,
                            np.full(len(some), UNKNOWN), k, scale)
            reached = {r["query_id"]: r["score"] for r in first.where(F.col("rank") == k).collect()}
            least = np.array([reached.get(i, UNKNOWN) for i in some["vec_id"]], np.int64)
            found = found.unionByName(_search(rows, some, least, k, scale))
    return found.select("query_id", "rank", "vec_id", "score")
