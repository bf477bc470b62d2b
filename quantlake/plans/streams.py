"""Streaming jobs over the tick and auction tables, run to completion.

Each reads its table as a file stream, processes everything available
(``availableNow``) with a checkpoint under ``spark.checkpoint.dir`` and
returns the resulting state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantlake.session import work_dir
from quantlake.streaming import bars as sbars
from quantlake.streaming.ingest import ingest_auctions as _ingest


def table_files(folder: str, name: str) -> str:
    """A file-stream path matching the table ``name`` whether it is one file or a folder."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def streaming_trade_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute trade bars maintained from the trade stream."""
    out = work_dir(spark, "streaming_trade_bars")
    return sbars.run_streaming_trade_bars(spark, table_files(folder, "tick_trades"),
                                          f"{out}/changelog", f"{out}/checkpoint")


def streaming_quote_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute quote bars maintained from the quote stream."""
    out = work_dir(spark, "streaming_quote_bars")
    return sbars.run_streaming_quote_bars(spark, table_files(folder, "tick_quotes"),
                                          f"{out}/changelog", f"{out}/checkpoint")


def streaming_liquidity_added(spark: SparkSession, folder: str) -> DataFrame:
    """Displayed size per bucket and price accumulated from the quote stream."""
    out = work_dir(spark, "streaming_liquidity_added")
    return sbars.run_streaming_liquidity_added(spark, table_files(folder, "tick_quotes"),
                                               f"{out}/changelog", f"{out}/checkpoint")


def ingest_auctions(spark: SparkSession, folder: str) -> DataFrame:
    """Ingests the landed payloads as a stream and summarises the stored tables."""
    out = work_dir(spark, "ingest_auctions")
    return _ingest(spark, table_files(folder, "auction_payloads"), f"{out}/tables",
                   f"{out}/checkpoint", all_landed=True)
