"""Liquidity added and taken per bucket and price level.

Added liquidity is the displayed size summed over the quotes of a bucket
that show the price on the bid or the ask (sizes as displayed, not size
changes). Taken liquidity is the traded volume of classified buy and sell
trades at the price; ``unknown`` trades count on neither side.

The flow table, the union of the two on ``(symbol, session, bar, price)``
with missing measures 0, is one conditional aggregate over the
classified tape, which holds both quotes and trades, instead of three outer joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlake.operators.bars import with_bar
from quantlake.operators.tape import DEFAULT_SLICE, classified_tape

KEYS = ("symbol", "session_date")
ADD_COLUMNS = ["add_bid_size", "add_ask_size"]
TAKE_COLUMNS = ["take_buy_size", "take_sell_size"]


def quote_sides(quotes: DataFrame, every: str | int = "5 minutes",
                by: Sequence[str] = KEYS) -> DataFrame:
    """One row per displayed side of each quote: ``price`` with the bid or ask size."""
    sides = F.array(
        F.struct(F.col("bid_price").alias("price"), F.col("bid_size").alias("add_bid_size"),
                 F.lit(None).cast("long").alias("add_ask_size")),
        F.struct(F.col("ask_price").alias("price"), F.lit(None).cast("long").alias("add_bid_size"),
                 F.col("ask_size").alias("add_ask_size")))
    return (with_bar(quotes.where(F.col("time").isNotNull()), every)
            .select(*by, "bar", F.inline(sides))
            .where(F.col("price").isNotNull()))


def taken_sides(classified: DataFrame, by: Sequence[str] = KEYS) -> DataFrame:
    """Buy and sell trades with a price, their volume on the matching side."""
    direction = F.col("direction")
    return (classified.where(direction.isin("buy", "sell") & F.col("price").isNotNull())
            .select(*by, "bar", "price",
                    F.when(direction == "buy", F.col("volume")).alias("take_buy_size"),
                    F.when(direction == "sell", F.col("volume")).alias("take_sell_size")))


def _sum_zero(columns: Sequence[str]):
    return [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in columns]


def liquidity_added(quotes: DataFrame, every: str | int = "5 minutes",
                    by: Sequence[str] = KEYS) -> DataFrame:
    """Displayed bid and ask size per bucket and price; an absent side is 0."""
    return (quote_sides(quotes, every, by)
            .groupBy(*by, "bar", "price").agg(*_sum_zero(ADD_COLUMNS)))


def liquidity_taken(classified: DataFrame, by: Sequence[str] = KEYS) -> DataFrame:
    """Buy and sell volume per bucket and price of classified trades."""
    return (taken_sides(classified, by)
            .groupBy(*by, "bar", "price").agg(*_sum_zero(TAKE_COLUMNS)))


def liquidity_flow(trades: DataFrame, quotes: DataFrame, same_time_quote: bool = True,
                   carry_quotes: bool = False, every: str | int = "5 minutes",
                   by: Sequence[str] = KEYS, slice_every: str | int = DEFAULT_SLICE,
                   collapse_copies: bool = False) -> DataFrame:
    """Added and taken liquidity per bucket and price level, zero-filled.

    A bucket with neither a quoted side nor a classified trade has no rows,
    and a price traded only by ``unknown`` trades has no row.
    ``collapse_copies`` is passed to the trade classification.
    """
    tape = classified_tape(trades, quotes, same_time_quote, carry_quotes, every, by, slice_every, collapse_copies)

    def level(price: str, **size) -> Column:
        """One price with its size in one of the four columns."""
        return F.struct(F.col(price).alias("price"), *[
            size.get(c, F.lit(None)).cast("long").alias(c) for c in ADD_COLUMNS + TAKE_COLUMNS])

    volume, direction = F.col("volume"), F.col("direction")
    shown = F.array(level("bid_price", add_bid_size=F.col("bid_size")), level("ask_price", add_ask_size=F.col("ask_size")))
    traded = F.array(level("price", take_buy_size=F.when(direction == "buy", volume),
                           take_sell_size=F.when(direction == "sell", volume)))
    levels = (F.when(F.col("type") == "quote", shown)
              .when(direction.isin("buy", "sell"), traded))
    return (tape.where(F.col("time").isNotNull()).select(*by, "bar", F.inline(levels))
            .where(F.col("price").isNotNull())
            .groupBy(*by, "bar", "price").agg(*_sum_zero(ADD_COLUMNS + TAKE_COLUMNS)))
