"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.llm.corpus import keep


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: columns ``node`` and ``root``.

    ``links`` has two comparable columns ``a`` and ``b``; order and repeats do not
    matter. Stars are merged by turns (every node links its larger neighbours to the
    smallest one, then its smaller ones), which takes few rounds even for long
    chains. A round only needs minimums per node, so a node with very many links is
    reduced before the shuffle. Nodes without links do not appear.
    """
    links = keep(_tidy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _tidy(_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")))
        small = _to_smallest(large)
        links = keep(_tidy(small.select(F.col("b").alias("a"), F.col("root").alias("b"))
                           .unionByName(small.select("a", F.col("root").alias("b")))))
        if (new := _state(links)) == state:
            break
        state = new
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links with the smallest node among ``a`` and all its neighbours ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    return links.join(least.select("a", F.least("a", "root").alias("root")), "a")


def _tidy(links: DataFrame) -> DataFrame:
    return links.where("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
