"""CSV files that each have a header of their own.

A folder of delivered files seldom agrees on the order of columns, and Spark's CSV
reader takes the header of one file for all. Here every file is read by its own
header. Rows also know their place in the file, which stays right when a large file
is split over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.session import checkpointed

FILE, LINE = "_file", "_line"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Non-blank lines with their file and place. Folder names such as ``symbol=X`` give further text columns."""
    folders = [c for c in spark.read.text(path).columns if c != "value"]
    schema = ", ".join(f"`{c}` string" for c in ["value", *folders])
    start = F.col("_metadata.file_block_start")
    # A part of a file is read from its start to its end by one task, which numbers its rows below 2**33.
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    place = (start.cast("decimal(20,0)") * (1 << 33) + row).cast("decimal(38,0)")
    return spark.read.schema(schema).text(path).select(
        "value", *folders, F.col("_metadata.file_path").alias(FILE), start.alias("_start"), place.alias(LINE)) \
        .where(F.trim("value") != "")


def _fields(line: Column, count: int) -> Column:
    """The fields of a CSV line as an array; missing and empty ones are NULL."""
    values = F.from_csv(line, ", ".join(f"c{i} string" for i in range(count)), {"escape": '"'})
    return F.array(*(values[f"c{i}"] for i in range(count)))


def read_csv_files(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """The columns ``names`` of all CSV files at ``path`` as text, then ``_file`` and ``_line``.

    ``_file`` is the path as Spark reports it, and ``_line`` a number that grows from
    line to line of a file. A column that a file lacks is NULL there, and one that no file has is
    left out. Names of folders (``symbol=X``) are columns too, exactly as written. The
    order of columns, further columns and repeated header lines do not matter.
    """
    lines = _lines(spark, path)
    folders = [c for c in lines.columns if c in names]
    first = lines.where(F.col("_start") == 0).groupBy(FILE).agg(F.min_by("value", LINE).alias("_header"))
    first = checkpointed(spark, first)  # one row per file; later readers need not look for headers again
    count = first.agg(F.max(F.size(F.split("_header", ",")))).first()[0]
    if count is None:
        return lines.select(*folders, FILE, LINE)
    header = F.transform(_fields(F.regexp_replace("_header", "^﻿", ""), count), lambda name: F.trim(name))
    own = [c for c in names if c not in folders]
    places = first.select(FILE, "_header", header.alias("_names")).select(
        FILE, "_header", *(F.coalesce(F.array_position("_names", c), F.lit(0)).alias(f"_at_{c}") for c in own))
    found = places.agg(*(F.max(f"_at_{c}").alias(c) for c in own)).first() if own else {}
    own = [c for c in own if found[c]]
    # One row per file goes to every task, so that the lines themselves are not moved.
    rows = lines.join(F.broadcast(places), FILE).where(F.col("value") != F.col("_header")).withColumn("_fields", _fields(F.col("value"), count))
    by_name = {c: F.when(F.col(f"_at_{c}") > 0, F.get("_fields", F.col(f"_at_{c}") - 1)).alias(c) for c in own}
    return rows.select(*(by_name.get(c, c) for c in names if c in by_name or c in folders), FILE, LINE)
