"""Backtests and risk: what holding, trading or quoting would have brought.

Everything works on finished daily profits, bars or classified trades, so the inputs
are small next to the raw ticks; where they are not, running sums are taken per bar
and shifted by the totals of earlier bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions.safe import ratio as safe_ratio
from quantlake.functions.timeparse import day_start_micros

SERIES = ["method", "fut_code", "series"]
BOOK = ["method", "series"]
#: Profits closer than this count as equal.
EQUAL = 1e-6


def trend_following(pnl: DataFrame, look_back: int = 20) -> DataFrame:
    """Holding the direction of the last ``look_back`` rows' profit, against always holding.

    ``pnl`` is the daily profit of rolling each continuous series. A day earns its
    profit times the signal of the day before, so no day knows its own outcome.
    """
    by_date = Window.partitionBy(*SERIES).orderBy("trade_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col("cum_pnl") - F.lag("cum_pnl", look_back).over(by_date)
    signal = F.when(F.abs(change) >= EQUAL, F.signum(change)).otherwise(0.0)
    days = pnl.withColumn("_signal", signal).withColumn("_held", F.lag("_signal", 1, 0.0).over(by_date)) \
        .withColumn("_profit", F.coalesce(F.col("_held") * F.col("pnl"), F.lit(0.0))) \
        .withColumn("_total", F.sum("_profit").over(so_far)) \
        .withColumn("_fall", F.greatest(F.lit(0.0), F.max("_total").over(so_far)) - F.col("_total"))
    return days.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if(F.col("_held") != 0).alias("n_invested"),
        F.count_if(F.col("_signal") != F.col("_held")).alias("n_changes"), F.sum("_profit").alias("profit"),
        F.coalesce(F.sum("pnl"), F.lit(0.0)).alias("hold_profit"), F.max("_fall").alias("max_drawdown"))


def _tail(daily: DataFrame, keys: list[str], share: int) -> DataFrame:
    """The worst days of each key, one in ``share`` and at least one; equal profits go by date."""
    worst = Window.partitionBy(*keys).orderBy(F.round(F.col("pnl") / EQUAL), "trade_date")
    return daily.withColumn("_place", F.row_number().over(worst)) \
        .withColumn("_days", F.count(F.lit(1)).over(Window.partitionBy(*keys))) \
        .where(F.col("_place") <= F.ceil(F.col("_days") / share)).drop("_place", "_days")


def risk_report(pnl: DataFrame, share: int = 20) -> DataFrame:
    """Value at risk and expected shortfall per product and book, and what each product adds to the book's.

    A book holds the same series of every product. Value at risk is the smallest loss
    among the worst days, shortfall their mean loss. Contributions are mean losses on the
    book's worst days and add up to its shortfall.
    """
    daily = pnl.where(F.col("pnl").isNotNull()).select(*SERIES, "trade_date", "pnl")
    risk = [(-F.max("pnl")).alias("_var"), (-F.avg("pnl")).alias("_shortfall")]
    own = _tail(daily, SERIES, share).groupBy(*SERIES).agg(*risk)
    worst = _tail(daily.groupBy(*BOOK, "trade_date").agg(F.sum("pnl").alias("pnl")), BOOK, share)
    books = worst.groupBy(*BOOK).agg(*risk, F.count(F.lit(1)).alias("_n")) \
        .withColumnsRenamed({"_var": "book_var", "_shortfall": "book_shortfall"})
    shares = daily.join(worst.select(*BOOK, "trade_date"), [*BOOK, "trade_date"], "left_semi") \
        .groupBy(*SERIES).agg((-F.sum("pnl")).alias("_lost"))
    return own.join(books, BOOK).join(shares, SERIES, "left").select(
        *SERIES, F.col("_var").alias("own_var"), F.col("_shortfall").alias("own_shortfall"), "book_var", "book_shortfall",
        (F.coalesce("_lost", F.lit(0.0)) / F.col("_n")).alias("contribution"))


def vwap_execution(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """An order spread over the day as volume was in earlier sessions, against the market's average price.

    ``bars`` are the trade bars of ``trades``. A slot is a bar's time of day. Its planned
    share is the mean of its shares of volume over the symbol's earlier sessions, and the
    order trades at the bar's mean price.
    """
    session = ["symbol", "session_date"]
    both = F.col("price").isNotNull() & F.col("volume").isNotNull()
    market = trades.groupBy(*session).agg(
        F.sum(F.when(both, F.col("price") * F.col("volume"))).alias("_paid"), F.sum(F.when(both, F.col("volume"))).alias("_volume"))
    totals = bars.groupBy(*session).agg(F.sum("volume").alias("_total"))
    earlier = Window.partitionBy("symbol").orderBy("session_date").rowsBetween(Window.unboundedPreceding, -1)
    sessions = market.join(totals, session, "left").withColumn(
        "_before", F.coalesce(F.count_if(F.col("_total") > 0).over(earlier), F.lit(0)))
    slot = (F.unix_micros("bar") - day_start_micros(F.col("session_date"))).alias("_slot")
    same_slot = Window.partitionBy("symbol", "_slot").orderBy("session_date").rowsBetween(Window.unboundedPreceding, -1)
    share = F.when(F.col("_total") > 0, F.col("volume") / F.col("_total"))
    planned = bars.select(*session, slot, "volume", "twap").join(sessions.select(*session, "_total", "_before"), session) \
        .withColumn("_plan", F.coalesce(F.sum(share).over(same_slot), F.lit(0.0)) / F.nullif("_before", F.lit(0))) \
        .where(F.col("twap").isNotNull()).groupBy(*session).agg(
            F.sum("_plan").alias("planned"), F.sum(F.col("_plan") * F.col("twap")).alias("_cost"))
    filled = safe_ratio(F.col("_cost"), F.col("planned"))
    price = safe_ratio(F.col("_paid"), F.col("_volume").cast("double"))
    return sessions.where(F.col("_before") > 0).join(planned, session, "left").fillna(0.0, ["planned"]).select(
        *session, "planned", filled.alias("fill_price"), price.alias("market_price")) \
        .withColumn("slippage", safe_ratio(F.col("fill_price"), F.col("market_price")) - 1)


def _split(start: Column, end: Column, total: Column, buckets: Column) -> Column:
    """The buckets that volume from ``start`` to ``end`` falls into, each with its part times ``buckets``.

    Edges lie at multiples of total / buckets; everything is multiplied by ``buckets`` to
    stay in whole numbers.
    """
    start, end = start * buckets, end * buckets
    numbers = F.sequence(F.floor(start / total), F.floor((end - 1) / total))
    return F.transform(numbers, lambda b: F.struct(
        b.alias("bucket"), (F.least(end, (b + 1) * total) - F.greatest(start, b * total)).alias("part"),
        (end >= (b + 1) * total).alias("full")))


def order_flow_toxicity(classified: DataFrame, per_session: int = 50, mean_of: int = 50) -> DataFrame:
    """How one-sided trading is, by a clock that ticks with volume (VPIN).

    ``classified`` has trades with their direction and bar. Each symbol's volume is cut
    into equal buckets, ``per_session`` for each session; a trade across an edge is
    split there. ``vpin`` is the mean imbalance of the last ``mean_of`` buckets.
    """
    trades = classified.where(F.col("direction").isin("buy", "sell") & (F.col("volume") > 0) & F.col("time").isNotNull())
    bar = ["symbol", "session_date", "bar"]
    sums = trades.groupBy(*bar).agg(F.sum("volume").alias("_volume"))
    before = Window.partitionBy("symbol").orderBy("session_date", "bar").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("symbol")
    bars = sums.select(*bar, F.coalesce(F.sum("_volume").over(before), F.lit(0)).alias("_before"),
                       F.sum("_volume").over(whole).alias("_total"),
                       (F.size(F.collect_set("session_date").over(whole)) * per_session).cast("long").alias("_buckets"))
    in_bar = Window.partitionBy(*bar).orderBy("time", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = trades.withColumn("_end", F.sum("volume").over(in_bar)).join(bars, bar).withColumn("_end", F.col("_end") + F.col("_before"))
    parts = placed.select("symbol", "time", "direction", "_buckets", F.inline(
        _split(F.col("_end") - F.col("volume"), F.col("_end"), F.col("_total"), F.col("_buckets"))))
    volume = F.col("part") / F.col("_buckets")
    found = parts.groupBy("symbol", (F.col("bucket") + 1).alias("bucket")).agg(
        F.max(F.when(F.col("full"), F.col("time"))).alias("end_time"),
        *(F.coalesce(F.sum(F.when(F.col("direction") == d, volume)), F.lit(0.0)).alias(f"{d}_volume") for d in ("buy", "sell")))
    buy, sell = F.col("buy_volume"), F.col("sell_volume")
    last = Window.partitionBy("symbol").orderBy("bucket").rowsBetween(1 - mean_of, Window.currentRow)
    return found.withColumn("imbalance", F.abs(buy - sell) / (buy + sell)).withColumn(
        "vpin", F.when(F.col("bucket") >= mean_of, F.avg("imbalance").over(last)))


def auction_concession(tails: DataFrame, quotes: DataFrame, hours: int = 72) -> DataFrame:
    """Mean change of when-issued yields around the close of bidding, per security type and hour.

    ``tails`` has the auctions with their ``close_time``. The yield at an instant is that
    of the last quote by then; hours without one on either side are left out.
    """
    auction, key = ["type", "cusip", "issueDate"], ["cusip", "issue_date"]
    asked = tails.where(F.col("close_time").isNotNull()).select(
        *auction, F.to_date("issueDate").alias("issue_date"), "close_time",
        F.explode(F.sequence(F.lit(-hours), F.lit(hours))).alias("offset_hours"))
    asked = asked.withColumn("_at", F.timestamp_micros(F.unix_micros("close_time") + F.col("offset_hours").cast("long") * 3_600_000_000))
    valid = quotes.where(F.col("wi_yield").isNotNull() & ~F.isnan("wi_yield")).join(asked.select(*key).distinct(), key, "left_semi")
    tape = asked.drop("close_time").unionByName(
        valid.select(*key, F.col("quote_time").alias("_at"), "quote_id", "wi_yield"), allowMissingColumns=True)
    # At one instant quotes come first, in order of arrival.
    so_far = Window.partitionBy(*key).orderBy("_at", F.col("offset_hours").isNotNull(), "quote_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    yields = tape.withColumn("_yield", F.last("wi_yield", ignorenulls=True).over(so_far)).where(F.col("offset_hours").isNotNull())
    at_close = F.max(F.when(F.col("offset_hours") == 0, F.col("_yield"))).over(Window.partitionBy(*auction))
    return yields.withColumn("_change", F.col("_yield") - at_close).where(F.col("_change").isNotNull()) \
        .groupBy("type", "offset_hours").agg(F.count("_change").alias("n_auctions"), F.avg("_change").alias("mean_change"),
                                             F.stddev_samp("_change").alias("sd_change"))
