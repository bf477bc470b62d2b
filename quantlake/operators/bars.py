"""Time bars from trades and quotes.

A bar summarises the ticks of one ``[t, t + width)`` bucket of one symbol and
session and is labelled with the bucket's end. Bars are dense: every bucket
between a side's first and last non-empty bucket gets a row, so an empty
bucket inside the span shows zero counts and NULL prices.

Ordered measures (open, close, last quote) use the tick's ``(time, seq)`` so
results do not depend on file or partition order. The bucket aggregation is
a single hash-partitioned aggregate with map-side partial aggregation, so a
symbol holding a large share of all ticks is pre-reduced before the shuffle.
The densifying step runs on the already aggregated bars: a window per
(symbol, session) over at most one day of buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions.timeparse import bucket_end, duration_micros

KEYS = ("symbol", "session_date")

TRADE_BAR_COLUMNS = ["open", "high", "low", "close", "volume", "vwap", "twap", "n_trd"]
QUOTE_BAR_COLUMNS = ["bid_price", "bid_size", "ask_price", "ask_size", "n_quo"]


def _order_key(value: Column) -> Column:
    """Ordering key of a tick, NULL where ``value`` is NULL so that it is skipped."""
    return F.when(value.isNotNull(), F.struct(F.col("time"), F.col("seq")))


def vwap(product: Column, volume: Column, complete: Column, low: Column, high: Column) -> Column:
    """Volume-weighted mean price from sums; NULL unless every trade is ``complete`` and volume is not 0.

    Rounding may put the quotient just outside the traded prices, so it is held between them.
    """
    return F.when(complete & (volume != 0), F.greatest(low, F.least(high, F.try_divide(product, volume))))


def trade_measures(price: str = "price", volume: str = "volume") -> list[Column]:
    """Aggregate expressions of one trade bar.

    ``vwap`` is NULL when any trade of the bar lacks a price or a volume, or
    when the volume sums to 0; the other measures skip missing values.
    ``twap`` is the plain mean of the prices.
    """
    price, volume = F.col(price), F.col(volume)
    pv = price * volume
    volume_sum = F.sum(volume)
    return [
        F.min_by(price, _order_key(price)).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, _order_key(price)).alias("close"),
        F.coalesce(volume_sum, F.lit(0)).cast("long").alias("volume"),
        vwap(F.sum(pv), volume_sum, F.count(pv) == F.count(F.lit(1)), F.min(price), F.max(price)).alias("vwap"),
        F.avg(price).alias("twap"),
        F.count(price).alias("n_trd"),
    ]


def quote_measures() -> list[Column]:
    """Aggregate expressions of one quote bar: last non-NULL value of each book column."""
    return [F.max_by(F.col(c), _order_key(F.col(c))).alias(c)
            for c in ("bid_price", "bid_size", "ask_price", "ask_size")] + [
        F.count("bid_price").alias("n_quo")]


def with_bar(ticks: DataFrame, every: str | int = "5 minutes") -> DataFrame:
    """Adds ``bar``, the end of the tick's bucket."""
    width = duration_micros(every)
    return ticks.withColumn("bar", bucket_end(F.col("time"), F.col("session_date"), width))


def densify(bars: DataFrame, every: str | int, empty: dict[str, Column],
            by: Sequence[str] = KEYS) -> DataFrame:
    """Fills the buckets missing between the first and last bar of each key.

    Each bar looks at the next one of its key and emits the empty buckets in
    between, so no separate grid is built or joined. ``empty`` gives the value
    of each measure in an empty bucket; unlisted measures become NULL.
    """
    width = duration_micros(every)
    measures = [c for c in bars.columns if c not in (*by, "bar")]
    order = Window.partitionBy(*by).orderBy("bar")
    start = F.unix_micros(F.col("bar"))
    nxt = F.lead(F.unix_micros(F.col("bar"))).over(order)
    last = F.coalesce(F.col("_next_us") - F.lit(width), start)
    grid = (bars.withColumn("_next_us", nxt)
            .select(*by, "bar", *measures,
                    F.posexplode(F.sequence(start, last, F.lit(width))).alias("_k", "_bar_us")))
    out = [F.col(c) for c in by] + [F.timestamp_micros(F.col("_bar_us")).alias("bar")]
    for c in measures:
        fill = empty.get(c, F.lit(None)).cast(bars.schema[c].dataType)
        out.append(F.when(F.col("_k") == 0, F.col(c)).otherwise(fill).alias(c))
    return grid.select(*out)


def trade_bars(trades: DataFrame, every: str | int = "5 minutes",
               by: Sequence[str] = KEYS) -> DataFrame:
    """Dense trade bars per key: OHLC, volume, VWAP, mean price and trade count."""
    bars = (with_bar(trades.where(F.col("time").isNotNull()), every)
            .groupBy(*by, "bar").agg(*trade_measures()))
    return densify(bars, every, {"volume": F.lit(0), "n_trd": F.lit(0)}, by)


def quote_bars(quotes: DataFrame, every: str | int = "5 minutes",
               by: Sequence[str] = KEYS) -> DataFrame:
    """Dense quote bars per key: the last value of each book column and the quote count."""
    bars = (with_bar(quotes.where(F.col("time").isNotNull()), every)
            .groupBy(*by, "bar").agg(*quote_measures()))
    return densify(bars, every, {"n_quo": F.lit(0)}, by)


def tick_bars(trades: DataFrame, quotes: DataFrame, every: str | int = "5 minutes",
              by: Sequence[str] = KEYS) -> DataFrame:
    """Trade and quote bars side by side.

    A full outer join on the bucket: outside one side's span all of that
    side's columns are NULL, counts included, while an empty bucket inside a
    span keeps its zero counts.
    """
    joined = trade_bars(trades, every, by).join(quote_bars(quotes, every, by), [*by, "bar"], "full")
    return joined.select(*by, "bar", *TRADE_BAR_COLUMNS, *QUOTE_BAR_COLUMNS)


def session_bars(trades: DataFrame, by: Sequence[str] = KEYS) -> DataFrame:
    """One bar per key over all of its trades, extended hours included."""
    return trades.groupBy(*by).agg(*trade_measures())


def sparse_trade_bars(trades: DataFrame, every: str | int = "5 minutes",
                      by: Sequence[str] = KEYS) -> DataFrame:
    """Trade bars for non-empty buckets only."""
    return (with_bar(trades.where(F.col("time").isNotNull()), every)
            .groupBy(*by, "bar").agg(*trade_measures()))


def sparse_quote_bars(quotes: DataFrame, every: str | int = "5 minutes",
                      by: Sequence[str] = KEYS) -> DataFrame:
    """Quote bars for non-empty buckets only."""
    return (with_bar(quotes.where(F.col("time").isNotNull()), every)
            .groupBy(*by, "bar").agg(*quote_measures()))
