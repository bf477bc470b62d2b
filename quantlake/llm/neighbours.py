"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

A hash function projects a unit vector on a random Gaussian direction and cuts the
line in two; some functions together make a bucket of a table. A near vector often
lands in a neighbouring bucket, so each query visits the buckets of every table in
order of the estimated chance that they hold a neighbour, until these chances add up.
The candidates of all visited buckets are merged and ranked by their exact cosine.

Equal vectors are one candidate that stands for its smallest ids, so a vector that
much of the table repeats costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.llm.corpus import keep

#: Hash tables, and vectors per bucket that decide how many functions a table has.
TABLES, BUCKET_ROWS, MOST_FUNCTIONS = 4, 12, 14
#: How far a cut may lie from the middle, in standard deviations of the projected vectors.
SHIFT = 0.6
#: Vectors searched by one task, where there are more tasks than cores, and queries sent to all tasks at a time.
TASK_ROWS, BLOCK = 1 << 16, 1 << 12


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    """Within 1e-7 of the normal distribution function (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * np.abs(x))
    tail = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = tail * np.exp(-x * x / 2) / math.sqrt(2 * math.pi)
    return np.where(x > 0, 1 - tail, tail)


class Hashing:
    """One hash table: random directions, each with a cut."""

    def __init__(self, size: int, functions: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(size, functions))
        self.cuts = rng.uniform(-SHIFT, SHIFT, functions)

    def bucket(self, units: np.ndarray) -> np.ndarray:
        return (units @ self.directions >= self.cuts) @ (1 << np.arange(len(self.cuts)))

    def probes(self, units: np.ndarray, cosine: float, recall: float) -> np.ndarray:
        """For each query and bucket, whether to visit it.

        A neighbour at the given cosine projects to that share of the query's own
        projection plus Gaussian noise, which gives each side of a cut its chance.
        """
        at, chance = units @ self.directions, np.ones((len(units), 1))
        for f, cut in enumerate(self.cuts):
            below = _normal_cdf((cut - cosine * at[:, f:f + 1]) / math.sqrt(1 - cosine**2))
            chance = np.hstack([below * chance, (1 - below) * chance])
        order = np.argsort(-chance, axis=1, kind="stable")
        ranked = np.take_along_axis(chance, order, axis=1)
        visit = np.empty(chance.shape, bool)
        np.put_along_axis(visit, order, np.cumsum(ranked, axis=1) - ranked < recall, axis=1)
        return visit


def _units(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, so that equal vectors always score the same."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def _search(classes: DataFrame, queries: DataFrame, tables: list[Hashing], cosine: float, recall: float, most: int) -> DataFrame:
    """The ``most`` nearest candidates of each query: ``query_class``, ``class_id`` and ``score``.

    Queries are sent to all tasks in blocks. Without ``tables`` every row is a candidate.
    """
    found = classes.sparkSession.createDataFrame([], "query_class long, class_id long, score double")
    each = 1 - (1 - recall) ** (1 / max(1, len(tables)))  # a neighbour may be found in any table
    blocks = math.ceil(queries.count() / BLOCK)
    for number in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("class_id"), F.lit(blocks)) == number).toPandas()
        if some.empty:
            continue
        asked = np.stack(some["vector"]).astype(float)
        visits = [np.packbits(np.concatenate([t.probes(_units(asked[i:i + 256]), cosine, each) for i in range(0, len(asked), 256)]),
                              axis=1) for t in tables]
        shared = classes.sparkSession.sparkContext.broadcast((some["class_id"].to_numpy(), asked, visits))

        def run(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            names, asked, visits = shared.value
            for batch in batches:
                if batch.empty:
                    continue
                ids, x = batch["class_id"].to_numpy(), np.stack(batch["vector"]).astype(float)
                units, near = _units(x), np.arange(len(x))
                buckets = [t.bucket(units) for t in tables]
                parts = []
                for q, vector in enumerate(asked):
                    if tables:
                        near = np.flatnonzero(np.any([np.unpackbits(v[q])[b] for v, b in zip(visits, buckets, strict=True)], axis=0))
                    score = units[near] @ vector
                    if len(near) > most + 2:  # a few more, as rounding may swap the last ones
                        near = near[np.argpartition(-score, most + 1)[:most + 2]]
                    parts.append(near)
                best, sizes = np.concatenate(parts), [len(p) for p in parts]
                yield pd.DataFrame({"query_class": np.repeat(names, sizes), "class_id": ids[best],
                                    "score": _cosine(np.repeat(asked, sizes, axis=0), x[best])})

        found = found.unionByName(classes.select("class_id", "vector").mapInPandas(run, found.schema))
    best = F.row_number().over(Window.partitionBy("query_class").orderBy(F.desc("score"), "class_id"))
    return found.withColumn("place", best).where(F.col("place") <= most).drop("place")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, cosine: float = 0.42, recall: float = 0.9,
            seed: int = 17) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each query row but itself.

    Both tables have ``vec_id`` and ``embedding``, and ``queries`` holds rows of
    ``vectors``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    cosine in double precision; ties go to the smaller ``vec_id``. ``recall`` is the
    estimated chance to find a neighbour as near as ``cosine``; nearer ones are found
    more often. A query whose buckets hold fewer than ``k`` others is compared with all
    rows, so results are fewer only where the table is. Vectors that are NULL, zero or
    have NULL or non-finite components take no part, nor do rows without ``vec_id`` or, if
    lengths differ, vectors of another length than the most common one. Repeated rows
    count once.
    """
    usable = (F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    clean = vectors.where(usable).select("vec_id", F.col("embedding").cast("array<float>").alias("vector"))
    length = clean.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = length["n"] if length else 1
    clean = clean.where(F.size("vector") == size)
    # The k + 1 smallest ids of each distinct vector: more can never be among the k nearest.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    members = clean.distinct().withColumn("place", place).where(F.col("place") <= k + 1)
    classes = keep(members.groupBy("vector").agg(F.min("vec_id").alias("class_id"),
                                                 F.array_sort(F.collect_list("vec_id")).alias("ids")))
    asked = keep(queries.where(usable).select(F.col("vec_id").alias("query_id"),
                                              F.col("embedding").cast("array<float>").alias("vector"))
                 .distinct().join(classes.select("vector", "class_id"), "vector").select("query_id", "class_id"))
    count = classes.count()
    functions = min(MOST_FUNCTIONS, max(3, round(math.log2(max(1, count / BUCKET_ROWS)))))
    tables = [Hashing(size, functions, seed + t) for t in range(TABLES)]
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(count / TASK_ROWS))
    rows = keep(classes.select("class_id", "vector").repartition(tasks, "class_id"))
    wanted = keep(rows.join(asked.select("class_id").distinct(), "class_id", "left_semi"))

    ids = classes.select("class_id", "ids")
    near = keep(_search(rows, wanted, tables, cosine, recall, k + 1).join(ids, "class_id"))
    enough = near.groupBy(F.col("query_class").alias("class_id")).agg(F.sum(F.size("ids")).alias("n")).where(F.col("n") > k)
    lacking = keep(wanted.join(enough, "class_id", "left_anti"))
    near = near.join(enough.select(F.col("class_id").alias("query_class")), "query_class", "left_semi").unionByName(
        _search(rows, lacking, [], cosine, recall, k + 1).join(ids, "class_id"))
    ranked = near.select("query_class", F.explode("ids").alias("vec_id"), "score") \
        .groupBy(F.col("query_class").alias("class_id")).agg(F.array_sort(F.collect_list(
            F.struct((-F.col("score")).alias("minus"), "vec_id"))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return asked.join(ranked, "class_id").select("query_id", F.posexplode(others)).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.vec_id").alias("vec_id"),
        (-F.col("col.minus")).alias("score"))
