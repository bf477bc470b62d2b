"""Tick jobs over ``tick_trades`` and ``tick_quotes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.operators import backtests, bars, liquidity, microstructure, tape
from quantlake.operators.lead_lag import lead_lag
from quantlake.operators.ticks import check_ticks
from quantlake.operators.ticks import load_quote_ticks as _parse_quotes
from quantlake.operators.ticks import load_trade_ticks as _parse_trades
from quantlake.session import work_dir
from quantlake.sources.tables import read_quote_ticks, read_tick_files, read_trade_ticks, table_path


def trades(spark: SparkSession, folder: str) -> DataFrame:
    return _parse_trades(read_trade_ticks(spark, table_path(folder, "tick_trades")))


def quotes(spark: SparkSession, folder: str) -> DataFrame:
    return _parse_quotes(read_quote_ticks(spark, table_path(folder, "tick_quotes")))


def load_trade_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trade prints with full event timestamps."""
    return trades(spark, folder)


def load_quote_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw top-of-book quotes with full event timestamps."""
    return quotes(spark, folder)


def trade_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Dense five-minute trade bars per symbol and session."""
    return bars.trade_bars(trades(spark, folder))


def trade_bars_one_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Dense one-minute trade bars per symbol and session."""
    return bars.trade_bars(trades(spark, folder), every="1 minute")


def quote_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Dense five-minute quote bars per symbol and session."""
    return bars.quote_bars(quotes(spark, folder))


def tick_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Trade bars and quote bars side by side."""
    return bars.tick_bars(trades(spark, folder), quotes(spark, folder))


def session_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One daily bar per symbol and session."""
    return bars.session_bars(trades(spark, folder))


def merge_tape(spark: SparkSession, folder: str) -> DataFrame:
    """Trades and quotes as one numbered tape per symbol and session."""
    return tape.merge_tape(trades(spark, folder), quotes(spark, folder))


def classify_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades with the prevailing quote of their bucket and a direction."""
    return tape.classify_trades(trades(spark, folder), quotes(spark, folder))


def classify_trades_trade_first(spark: SparkSession, folder: str) -> DataFrame:
    """Classification where a same-time quote is not yet visible to the trade."""
    return tape.classify_trades(trades(spark, folder), quotes(spark, folder), same_time_quote=False)


def classify_trades_carry_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Classification with the prevailing quote carried across buckets."""
    return tape.classify_trades(trades(spark, folder), quotes(spark, folder), carry_quotes=True)


def trade_quote_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade with the last whole quote at or before it."""
    return tape.trade_quote_asof(trades(spark, folder), quotes(spark, folder))


def liquidity_added(spark: SparkSession, folder: str) -> DataFrame:
    """Displayed size per bucket and price level."""
    return liquidity.liquidity_added(quotes(spark, folder))


def liquidity_taken(spark: SparkSession, folder: str) -> DataFrame:
    """Buy and sell volume per bucket and price level."""
    return liquidity.liquidity_taken(classify_trades(spark, folder))


def liquidity_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Added and taken liquidity per bucket and price level."""
    return liquidity.liquidity_flow(trades(spark, folder), quotes(spark, folder))


def liquidity_flow_carry_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Liquidity flow with quotes carried across buckets for classification."""
    return liquidity.liquidity_flow(trades(spark, folder), quotes(spark, folder), carry_quotes=True)


def order_flow_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Buy, sell and unknown volume per bucket and their imbalance."""
    return microstructure.order_flow_imbalance(classify_trades(spark, folder))


def trade_direction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Trade count and volume per symbol, session and direction."""
    return microstructure.trade_direction_totals(classify_trades(spark, folder))


def effective_spread_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Mean effective spread per bucket."""
    return microstructure.effective_spread_bars(classify_trades(spark, folder))


def quoted_spread_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Quoted spread statistics per bucket."""
    return microstructure.quoted_spread_bars(quotes(spark, folder))


def session_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Volume at each price per session, split by direction."""
    return microstructure.session_volume_profile(classify_trades(spark, folder))


def top_symbols_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most traded symbols per session."""
    return microstructure.top_symbols_by_volume(trades(spark, folder))


def bar_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Close-to-close returns of consecutive priced bars."""
    return microstructure.bar_returns(bars.trade_bars(trades(spark, folder)))


def quote_imbalance_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Book size imbalance of each quote bar."""
    return microstructure.quote_imbalance_bars(bars.quote_bars(quotes(spark, folder)))


def vwap_dispersion_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-weighted price dispersion around each five-minute bar's VWAP."""
    return microstructure.vwap_dispersion_bars(trades(spark, folder))


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Realized variance and volatility per symbol and session from five-minute bars."""
    return microstructure.realized_volatility(bars.trade_bars(trades(spark, folder)))


def flow_signal_study(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a bar's order-flow imbalance predicts the next bar's return, per symbol."""
    return microstructure.flow_signal(order_flow_imbalance(spark, folder), bar_returns(spark, folder))


def execution_cost_report(spark: SparkSession, folder: str) -> DataFrame:
    """What traders paid against the mid, split into price impact and realized spread."""
    return microstructure.execution_costs(trades(spark, folder), quotes(spark, folder))


def vwap_execution_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """An order spread over the day as volume was in earlier sessions, against the market's price."""
    t = trades(spark, folder)
    return backtests.vwap_execution(t, bars.trade_bars(t))


def order_flow_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How one-sided trading is in buckets of equal volume."""
    return backtests.order_flow_toxicity(classify_trades(spark, folder))


def symbol_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Which symbols move together and which lead others, from five-minute returns of every pair."""
    return lead_lag(bar_returns(spark, folder))


def approx_trade_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate trade size percentiles per symbol."""
    return microstructure.approx_trade_size_quantiles(trades(spark, folder))


def approx_spread_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quoted spread percentiles per symbol and session."""
    return microstructure.approx_spread_quantiles(quotes(spark, folder))


def approx_distinct_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct traded prices per symbol and session."""
    return microstructure.approx_distinct_price_levels(trades(spark, folder))


def run_tick_analytics(spark: SparkSession, trades_path: str, quotes_path: str,
                       bars_out: str, flow_out: str) -> DataFrame:
    """Builds bars and liquidity flow for every symbol and session and writes both.

    Both outputs are partitioned by ``session_date`` and written with dynamic
    partition overwrite, so a rerun replaces the sessions it covers instead of
    appending to them. Returns the stored bars.
    """
    t = _parse_trades(read_trade_ticks(spark, trades_path))
    q = _parse_quotes(read_quote_ticks(spark, quotes_path))
    bar_table = bars.tick_bars(t, q)
    for frame, out in ((bar_table, bars_out), (liquidity.liquidity_flow(t, q), flow_out)):
        write_by_session(frame, out)
    return spark.read.schema(bar_table.schema).parquet(bars_out).select(*bar_table.columns)


def run_tick_files(spark: SparkSession, trades_path: str, quotes_path: str, bars_out: str, flow_out: str,
                   every: str | int = "5 minutes", files: DataFrame | None = None) -> DataFrame:
    """The same analysis over plain CSV files of one symbol and session each; returns the stored flow.

    The files need only ``time`` and their measures, in any order of columns. See
    ``read_tick_files`` for how symbol and session are told.
    """
    t = _parse_trades(read_tick_files(spark, trades_path, "trade", files))
    q = _parse_quotes(read_tick_files(spark, quotes_path, "quote", files))
    write_by_session(bars.tick_bars(t, q, every), bars_out)
    flow = liquidity.liquidity_flow(t, q, every=every)
    write_by_session(flow, flow_out)
    return spark.read.schema(flow.schema).parquet(flow_out).select(*flow.columns)


def write_by_session(frame: DataFrame, out: str) -> None:
    """Writes a table partitioned by ``session_date``, replacing only the sessions it holds.

    The (already aggregated) rows are brought together by session first, so a
    session gets few files instead of one per task; Spark splits sessions that
    would be too large for one task.
    """
    (frame.hint("rebalance", "session_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("session_date").parquet(out))


def tick_analytics_run(spark: SparkSession, folder: str) -> DataFrame:
    """Reads both tick tables, writes bars and flow, returns the stored bars."""
    out = work_dir(spark, "tick_analytics_run")
    return run_tick_analytics(spark, table_path(folder, "tick_trades"),
                              table_path(folder, "tick_quotes"), f"{out}/bars", f"{out}/flow")


def run_clean_ticks(spark: SparkSession, trades_path: str, quotes_path: str, out: str) -> DataFrame:
    """Write clean trades and quotes, and unusable rows with their reason, under ``out``.

    Each table goes to ``trades`` or ``quotes`` and ``quarantine_trades`` or
    ``quarantine_quotes``; a rerun replaces them. Returns row counts per kind, symbol
    and session.
    """
    counts = []
    for kind, raw in (("trade", read_trade_ticks(spark, trades_path)), ("quote", read_quote_ticks(spark, quotes_path))):
        path = f"{out}/checked_{kind}s"
        check_ticks(raw, kind).write.mode("overwrite").parquet(path)  # copies are found once for all readers
        checked = spark.read.parquet(path)
        checked.where("reason is null").drop("reason", "n_copies").write.mode("overwrite").parquet(f"{out}/{kind}s")
        checked.where("reason is not null").drop("n_copies").write.mode("overwrite").parquet(f"{out}/quarantine_{kind}s")
        counts.append(checked.groupBy(F.lit(kind).alias("kind"), "symbol", "session_date").agg(
            F.sum(F.col("n_copies") + 1).alias("n_rows"), F.sum("n_copies").alias("n_copies"),
            F.count("reason").alias("n_quarantined"), F.count_if(F.col("reason").isNull()).alias("n_clean")))
    return counts[0].unionByName(counts[1])


def clean_ticks_run(spark: SparkSession, folder: str) -> DataFrame:
    """Cleans both raw tick tables and returns what was kept, dropped and quarantined."""
    return run_clean_ticks(spark, table_path(folder, "tick_trades"), table_path(folder, "tick_quotes"),
                           work_dir(spark, "clean_ticks_run"))
