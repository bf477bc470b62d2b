"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a document's hash. It starts as one
bucket, and only buckets above the limit split on another bit, so shards differ in
depth but not by much in size. All decisions use sizes summed per hash prefix.
Everything is built-in SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlake.llm.corpus import hide_own_names, keep, show_own_names

#: Bits beyond an even split that a round looks ahead.
SPARE_BITS = 5


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("_hash", 64 - bits) if bits else F.lit(0).cast("long")


def _split(cells: DataFrame, low: int, high: int, max_bytes: int) -> DataFrame:
    """For each prefix of ``high`` bits the depth, from ``low`` on, at which its bucket fits."""
    buckets = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth")) \
        .withColumn("prefix", F.expr(f"shiftright(cell, {high} - depth)"))
    totals = buckets.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"))
    return (buckets.drop("bytes").join(totals, ["depth", "prefix"])
            .where((F.col("shard_bytes") <= max_bytes) | (F.col("depth") == high))
            .groupBy("cell").agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("shard")))


def _part_copies(rows: DataFrame, sizes: DataFrame, max_bytes: int) -> DataFrame | None:
    """The rows with a hash of its own for each copy where equal hashes exceed the limit together; None if none do."""
    heavy = keep(sizes.groupBy("_hash").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("copies"))
                 .where((F.col("bytes") > max_bytes) & (F.col("copies") > 1)).select("_hash"))
    if heavy.isEmpty():
        return None
    # Kept, as a copy's number may change when it is computed again.
    copies = keep(rows.join(heavy, "_hash", "left_semi")
                  .withColumn("_hash", F.xxhash64("_hash", F.monotonically_increasing_id())))
    return rows.join(heavy, "_hash", "left_anti").unionByName(copies)


def assign_shards(documents: DataFrame, max_bytes: int = 8 << 20) -> DataFrame:
    """The documents with ``shard``, its leading hash bits as text, and ``shard_bytes``.

    ``documents`` needs ``doc_id`` and ``text``; columns already named ``shard`` or
    ``shard_bytes`` are replaced. A size is the text's UTF-8 length, 0 for NULL. All
    rows stay. Every shard is within ``max_bytes``, except where a single document
    exceeds it, which then has a shard to itself. Rows equal in ``doc_id`` and ``text``
    share a shard unless they exceed the limit together; which of them goes where then
    depends on how the table is partitioned. A corpus that fits has one shard, the
    empty prefix.
    """
    documents = hide_own_names(documents)
    rows = documents.drop("shard", "shard_bytes").withColumn("_hash", F.xxhash64("doc_id", "text"))
    measured = ["_hash", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")]
    sizes = keep(rows.select(*measured))
    parted = _part_copies(rows, sizes, max_bytes)
    if parted is not None:
        rows, sizes = parted, keep(parted.select(*measured))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    low, high = 0, min(63, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + SPARE_BITS)
    shard = F.lit(None).cast("struct<depth:int,prefix:bigint,shard_bytes:bigint>")
    while True:
        cells = keep(sizes.groupBy(_prefix(high).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.min("_hash").alias("least"), F.max("_hash").alias("most")))
        name = f"_shard_{high}"
        found = _split(cells, low, high, max_bytes).select(F.col("cell").alias(name + "_cell"), F.col("shard").alias(name))
        rows = rows.join(found, _prefix(high) == F.col(name + "_cell"), "left").drop(name + "_cell")
        shard = F.coalesce(F.col(name), shard)
        full = cells.where((F.col("bytes") > max_bytes) & (F.col("least") < F.col("most"))).select("cell")
        if high == 63 or full.isEmpty():
            break
        sizes = keep(sizes.join(full, _prefix(high) == full["cell"], "left_semi"))
        low, high = high + 1, min(63, high + 1 + SPARE_BITS)
    bits = F.lpad(F.conv(shard["prefix"].cast("string"), 10, 2), shard["depth"], "0")
    return show_own_names(rows.select(
        *documents.drop("shard", "shard_bytes").columns, F.when(shard["depth"] == 0, "").otherwise(bits).alias("shard"),
        shard["shard_bytes"].alias("shard_bytes")))
