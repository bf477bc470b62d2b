"""Market-microstructure measures built on bars and classified trades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions.safe import ratio, simple_return
from quantlake.functions.timeparse import duration_micros
from quantlake.operators.bars import vwap, with_bar
from quantlake.operators.tape import classify_trades

KEYS = ("symbol", "session_date")


def _volume_where(condition):
    return F.coalesce(F.sum(F.when(condition, F.col("volume"))), F.lit(0)).cast("long")


def order_flow_imbalance(classified: DataFrame, by: Sequence[str] = KEYS) -> DataFrame:
    """Buy, sell and unknown volume per bucket and ``(buy - sell) / (buy + sell)``."""
    d = F.col("direction")
    bars = classified.where(F.col("bar").isNotNull()).groupBy(*by, "bar").agg(
        _volume_where(d == "buy").alias("buy_volume"),
        _volume_where(d == "sell").alias("sell_volume"),
        _volume_where(d == "unknown").alias("unknown_volume"))
    imbalance = ratio((F.col("buy_volume") - F.col("sell_volume")).cast("double"),
                      (F.col("buy_volume") + F.col("sell_volume")).cast("double"))
    return bars.withColumn("imbalance", imbalance)


def trade_direction_totals(classified: DataFrame, by: Sequence[str] = KEYS) -> DataFrame:
    """Trade count and volume per key and direction label."""
    return classified.groupBy(*by, "direction").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("volume"))


def effective_spread_bars(classified: DataFrame, by: Sequence[str] = KEYS) -> DataFrame:
    """Mean and largest ``2 * |price - mid| / mid`` per bucket, unweighted."""
    spread = F.lit(2.0) * F.abs(F.col("price") - F.col("mid")) / F.col("mid")
    qualified = classified.where(F.col("price").isNotNull() & F.col("mid").isNotNull()
                                 & (F.col("mid") > 0) & F.col("bar").isNotNull())
    return qualified.withColumn("_es", spread).groupBy(*by, "bar").agg(
        F.avg("_es").alias("avg_effective_spread"),
        F.max("_es").alias("max_effective_spread"),
        F.count(F.lit(1)).alias("n_qualified"))


def quoted_spread_bars(quotes: DataFrame, every: str | int = "5 minutes",
                       by: Sequence[str] = KEYS) -> DataFrame:
    """Mean, smallest and largest ``ask - bid`` per bucket over two-sided quotes.

    Crossed quotes are kept and give negative spreads.
    """
    two_sided = quotes.where(F.col("bid_price").isNotNull() & F.col("ask_price").isNotNull()
                             & F.col("time").isNotNull())
    return (with_bar(two_sided, every)
            .withColumn("_spread", F.col("ask_price") - F.col("bid_price"))
            .groupBy(*by, "bar").agg(
                F.avg("_spread").alias("avg_spread"),
                F.min("_spread").alias("min_spread"),
                F.max("_spread").alias("max_spread"),
                F.count(F.lit(1)).alias("n_two_sided")))


def session_volume_profile(classified: DataFrame, by: Sequence[str] = KEYS) -> DataFrame:
    """Volume at each price over a session, split by direction."""
    d = F.col("direction")
    return classified.where(F.col("price").isNotNull()).groupBy(*by, "price").agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("volume"),
        _volume_where(d == "buy").alias("buy_volume"),
        _volume_where(d == "sell").alias("sell_volume"),
        _volume_where(d == "unknown").alias("unknown_volume"),
        F.count(F.lit(1)).alias("n_trades"))


def top_symbols_by_volume(trades: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the largest traded volume per session.

    Volumes are first summed per (session, symbol); the ranking window then
    runs over one row per symbol and is planned as a per-group limit.
    """
    totals = trades.groupBy("session_date", "symbol").agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("volume"),
        F.count(F.lit(1)).alias("n_trades"))
    order = Window.partitionBy("session_date").orderBy(F.col("volume").desc(), F.col("symbol").asc())
    return (totals.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("session_date", F.col("rank").cast("int").alias("rank"), "symbol", "volume",
                    "n_trades"))


def bar_returns(bars: DataFrame, by: Sequence[str] = KEYS) -> DataFrame:
    """Close-to-close returns between consecutive priced bars of a key."""
    priced = bars.where(F.col("close").isNotNull())
    prev = F.lag("close").over(Window.partitionBy(*by).orderBy("bar"))
    return (priced.select(*by, "bar", "close", prev.alias("prev_close"))
            .withColumn("ret", simple_return(F.col("close"), F.col("prev_close"))))


def quote_imbalance_bars(quote_bars: DataFrame) -> DataFrame:
    """``(bid_size - ask_size) / (bid_size + ask_size)`` of each bar's last sizes."""
    bid, ask = F.col("bid_size"), F.col("ask_size")
    return quote_bars.select("symbol", "session_date", "bar", "bid_size", "ask_size",
                             ratio((bid - ask).cast("double"), (bid + ask).cast("double"))
                             .alias("imbalance"))


def approx_trade_size_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trade size per symbol.

    ``percentile_approx`` keeps a mergeable sketch per group, so a symbol with
    a large share of the trades is reduced map-side like any other.
    """
    sized = trades.where(F.col("volume").isNotNull())
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    return (sized.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("symbol", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_spread_quantiles(quotes: DataFrame, accuracy: int = 10_000,
                            by: Sequence[str] = KEYS) -> DataFrame:
    """Approximate median and 95th percentile of the quoted spread per key."""
    two_sided = quotes.where(F.col("bid_price").isNotNull() & F.col("ask_price").isNotNull())
    spread = F.col("ask_price") - F.col("bid_price")
    q = F.percentile_approx(spread, [0.5, 0.95], accuracy)
    return (two_sided.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*by, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def approx_distinct_price_levels(trades: DataFrame, log_buckets: int = 14,
                                 by: Sequence[str] = KEYS) -> DataFrame:
    """Approximate count of distinct traded prices per key, from a HyperLogLog sketch.

    The sketch holds few values exactly, so small groups are counted right as well.
    """
    sketch = F.hll_sketch_agg(F.col("price").cast("string"), F.lit(log_buckets))
    return trades.groupBy(*by).agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias("n_levels"),
        F.count(F.lit(1)).alias("n_trades"))


def realized_volatility(bars: DataFrame, by: Sequence[str] = KEYS) -> DataFrame:
    """Realized variance and volatility per key from consecutive priced bars.

    Uses the log returns between each bar with a close and the previous bar
    with a close (empty bars are skipped, never bridged across keys); a
    return is skipped when either close is not positive. ``realized_var`` is
    the sum of squared log returns, ``realized_vol`` its square root.
    """
    returns = bar_returns(bars, by)
    positive = (F.col("close") > 0) & (F.col("prev_close") > 0)
    log_ret = F.when(positive, F.log(F.col("close") / F.col("prev_close")))
    return returns.withColumn("_r", log_ret).groupBy(*by).agg(
        F.count("_r").alias("n_returns"),
        F.sum(F.col("_r") * F.col("_r")).alias("realized_var")).withColumn(
        "realized_vol", F.sqrt("realized_var"))


def vwap_dispersion_bars(trades: DataFrame, every: str | int = "5 minutes",
                         by: Sequence[str] = KEYS) -> DataFrame:
    """Per bucket, how widely trades printed around the bucket's VWAP.

    Over trades with both a price and a volume: ``volume``, ``vwap`` and
    ``vwap_std``, the volume-weighted standard deviation of price around the
    VWAP, ``sqrt(sum(v * (p - vwap)^2) / sum(v))``. Trades are first summed per price
    level, then distances are taken from the finished VWAP, so a bucket with one price
    deviates by exactly 0. Buckets whose volume sums to 0 have NULL ``vwap`` and
    ``vwap_std``.
    """
    levels = (with_bar(trades.where(F.col("time").isNotNull() & F.col("price").isNotNull()
                                    & F.col("volume").isNotNull()), every)
              .groupBy(*by, "bar", "price").agg(F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("n_trd")))
    bucket = Window.partitionBy(*by, "bar")
    low, high = F.min("price").over(bucket), F.max("price").over(bucket)
    mean = vwap(F.sum(F.col("volume") * F.col("price")).over(bucket), F.sum("volume").over(bucket), F.lit(True), low, high)
    distance = F.col("price") - F.col("vwap")
    return levels.withColumn("vwap", mean).groupBy(*by, "bar").agg(
        F.sum("volume").alias("volume"), F.first("vwap").alias("vwap"),
        F.sqrt(ratio(F.sum(F.col("volume") * distance * distance), F.sum("volume"))).alias("vwap_std"),
        F.sum("n_trd").alias("n_trd"))


def flow_signal(imbalance: DataFrame, returns: DataFrame, every: str | int = "5 minutes",
                by: Sequence[str] = KEYS) -> DataFrame:
    """Per symbol, the least-squares line of the next bar's return on a bar's flow imbalance.

    Takes :func:`order_flow_imbalance` and :func:`bar_returns`; pairs never span
    sessions. The line is NULL if all imbalances are equal, ``r2`` also if all returns are.
    """
    width = F.expr(f"INTERVAL {duration_micros(every)} MICROSECOND")
    before = returns.where(F.col("ret").isNotNull()).select(*by, (F.col("bar") - width).alias("bar"), F.col("ret").alias("y"))
    pairs = imbalance.where(F.col("imbalance").isNotNull()).join(before, [*by, "bar"])
    varied, answered = (F.min(c) < F.max(c) for c in ("imbalance", "y"))
    return pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.when(varied, F.regr_slope("y", "imbalance")).alias("slope"),
        F.when(varied, F.regr_intercept("y", "imbalance")).alias("intercept"),
        F.when(varied & answered, F.least(F.lit(1.0), F.regr_r2("y", "imbalance"))).alias("r2"))


def execution_costs(trades: DataFrame, quotes: DataFrame, horizon: str | int = "5 minutes",
                    by: Sequence[str] = KEYS) -> DataFrame:
    """Volume-weighted effective spread per key, split into price impact and realized spread.

    The effective spread compares a trade with the mid at its time, the realized one
    with the mid ``horizon`` later, and the impact is how far the mid moved the
    trade's way. Both mids come from one lookup on the tape: every trade is placed on
    it twice, the second time ``horizon`` later.
    """
    shift = duration_micros(horizon)
    key = [*by, "seq", "price", "volume"]
    usable = trades.where("time is not null and price is not null and volume > 0")
    twice = usable.unionByName(usable.withColumns({
        "time": F.col("time") + F.expr(f"INTERVAL {shift} MICROSECOND"), "seq": -F.col("seq") - 1}))
    seen = classify_trades(twice, quotes, carry_quotes=True, by=by)
    later = F.col("seq") < 0
    now = [F.when(~later, F.col(c)) for c in ("mid", "direction")]
    # Copies of a trade share a key and have equal mids, so one value stands for all of them.
    each = seen.withColumns({"_now": ~later, "_mid": now[0], "_side": now[1], "_later": F.when(later, F.col("mid")),
                             "seq": F.when(later, -F.col("seq") - 1).otherwise(F.col("seq")),
                             "time": F.when(later, F.col("time") - F.expr(f"INTERVAL {shift} MICROSECOND"))
                             .otherwise(F.col("time"))}) \
        .groupBy(*key, "time").agg(F.max("_mid").alias("mid"), F.max("_side").alias("side"),
                                   F.max("_later").alias("later"), F.count_if("_now").alias("copies")) \
        .where(F.col("mid") > 0)
    sign = F.when(F.col("side") == "buy", 2.0).otherwise(-2.0) / F.col("mid")
    weight = F.col("volume") * F.col("copies")

    def mean(value):
        return ratio(F.sum(sign * value * weight), F.sum(F.when(value.isNotNull(), weight)).cast("double"))

    return each.groupBy(*by).agg(
        mean(F.col("price") - F.col("mid")).alias("effective_spread"),
        mean(F.col("price") - F.col("later")).alias("realized_spread"),
        mean(F.col("later") - F.col("mid")).alias("price_impact"),
        F.sum(weight).cast("long").alias("volume"), F.sum("copies").cast("long").alias("n_trades"))
