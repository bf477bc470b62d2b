"""Tick bars maintained incrementally from tick streams.

Each micro-batch is reduced to one mergeable row per key: sums, counts, extremes,
and the first and last values with their ``(time, seq)``. It is written to a folder
of the batch's own, and reading combines the rows of all batches. Rows may therefore
arrive as late as they like, in any order of sessions, without any state in memory.
A batch replayed after a failure replaces its own folder, so a restart neither loses
nor double-counts rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.operators.bars import vwap, with_bar
from quantlake.operators.liquidity import ADD_COLUMNS, quote_sides
from quantlake.operators.ticks import load_quote_ticks, load_trade_ticks
from quantlake.sources.schemas import QUOTE_TICKS, TRADE_TICKS

KEYS = ["symbol", "session_date", "bar"]
BOOK = ["bid_price", "bid_size", "ask_price", "ask_size"]


class Summary(NamedTuple):
    """A mergeable aggregate: ``parts`` maps a column to how it is combined and what it starts
    from; ``measures`` are the final columns."""

    keys: list[str]
    parts: dict[str, tuple]
    measures: list[Column]

    def reduce(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[how(start).alias(c) for c, (how, start) in self.parts.items()])

    def combine(self, parts: DataFrame) -> DataFrame:
        merged = parts.groupBy(*self.keys).agg(*[how(F.col(c)).alias(c) for c, (how, _) in self.parts.items()])
        return merged.select(*self.keys, *self.measures)


def _dated(column: str) -> Column:
    """A non-NULL value behind its place in the tape, so that minimum and maximum find first and last."""
    return F.when(F.col(column).isNotNull(), F.struct("time", "seq", F.col(column).alias("value")))


def _one_if(condition: Column) -> Column:
    return condition.cast("long")


def trade_bar_summary() -> Summary:
    product = F.col("price") * F.col("volume")
    return Summary(KEYS, {
        "first": (F.min, _dated("price")), "last": (F.max, _dated("price")),
        "high": (F.max, F.col("price")), "low": (F.min, F.col("price")),
        "volume": (F.sum, F.coalesce("volume", F.lit(0)).cast("long")), "product": (F.sum, product),
        "incomplete": (F.sum, _one_if(product.isNull())), "prices": (F.sum, F.col("price")),
        "n_trd": (F.sum, _one_if(F.col("price").isNotNull())),
    }, [F.col("first.value").alias("open"), F.col("high"), F.col("low"), F.col("last.value").alias("close"),
        F.col("volume"), vwap(F.col("product"), F.col("volume"), F.col("incomplete") == 0, F.col("low"),
                              F.col("high")).alias("vwap"),
        F.try_divide("prices", "n_trd").alias("twap"), F.col("n_trd")])


def quote_bar_summary() -> Summary:
    return Summary(KEYS, {c: (F.max, _dated(c)) for c in BOOK} | {
        "n_quo": (F.sum, _one_if(F.col("bid_price").isNotNull()))},
        [*(F.col(f"{c}.value").alias(c) for c in BOOK), F.col("n_quo")])


def liquidity_added_summary() -> Summary:
    return Summary([*KEYS, "price"], {c: (F.sum, F.coalesce(c, F.lit(0)).cast("long")) for c in ADD_COLUMNS},
                   [F.col(c) for c in ADD_COLUMNS])


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None):
    """File stream over ``source`` with a declared schema; optionally a few files per micro-batch.

    Capping files per trigger keeps each micro-batch bounded when a large backlog is waiting.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(rows: DataFrame, summary: Summary, out: str, checkpoint: str) -> DataFrame:
    """Reduce everything that has arrived, batch by batch, and return the current state."""
    def write(batch: DataFrame, batch_id: int) -> None:
        summary.reduce(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    spark = rows.sparkSession
    empty = summary.reduce(spark.createDataFrame([], rows.schema)).schema
    return summary.combine(spark.read.schema(empty).parquet(out))


def run_streaming_trade_bars(spark: SparkSession, source: str, out: str, checkpoint: str,
                             every: str | int = "5 minutes", max_files_per_trigger: int | None = None) -> DataFrame:
    """Processes every trade file available under ``source`` and returns the current non-empty bars."""
    trades = load_trade_ticks(read_stream(spark, source, TRADE_TICKS, max_files_per_trigger))
    return _run(with_bar(trades.where("time is not null"), every), trade_bar_summary(), out, checkpoint)


def run_streaming_quote_bars(spark: SparkSession, source: str, out: str, checkpoint: str,
                             every: str | int = "5 minutes", max_files_per_trigger: int | None = None) -> DataFrame:
    """Processes every quote file available under ``source`` and returns the current non-empty bars."""
    quotes = load_quote_ticks(read_stream(spark, source, QUOTE_TICKS, max_files_per_trigger))
    return _run(with_bar(quotes.where("time is not null"), every), quote_bar_summary(), out, checkpoint)


def run_streaming_liquidity_added(spark: SparkSession, source: str, out: str, checkpoint: str,
                                  every: str | int = "5 minutes",
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Processes every quote file available under ``source``; returns size per bucket and price."""
    quotes = load_quote_ticks(read_stream(spark, source, QUOTE_TICKS, max_files_per_trigger))
    return _run(quote_sides(quotes, every), liquidity_added_summary(), out, checkpoint)
