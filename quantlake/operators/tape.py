"""The trade-and-quote tape and as-of lookups along it.

Trades and quotes of a symbol and session form one ordered tape. Order is
``(time, kind, seq)``: by default a quote stamped at the same instant as a
trade comes first, so the trade sees it.

Looking back along the tape ("the last bid before this trade") is an as-of
join. It is written as a running ``last(..., ignorenulls)`` window rather
than an inequality join. To keep one busy symbol from landing in a single
task, the tape is cut into short time slices (ten seconds by default) and the
window runs per ``(symbol, session, slice)``. Each slice's final values are
then carried forward on the small per-slice table and joined back as the
starting values of the next slices. The big side is shuffled once; the slice
table is reduced map-side before its own small shuffle, and the largest task
holds one slice of one symbol instead of a whole session.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions.timeparse import bucket_end, duration_micros, slice_start

KEYS = ("symbol", "session_date")
TAPE_ORDER = ("time", "_kind", "seq")
DEFAULT_SLICE = "10 seconds"


def tape_rows(trades: DataFrame, quotes: DataFrame, same_time_quote: bool = True,
              extra: Sequence[str] = ()) -> DataFrame:
    """Union of trades and quotes tagged by ``type``; the other kind's columns are NULL.

    ``_kind`` ranks the two kinds at equal time: quotes first when
    ``same_time_quote`` is true, trades first otherwise.
    """
    quote_rank, trade_rank = (0, 1) if same_time_quote else (1, 0)
    t = trades.select(*KEYS, "time", "seq", "price", "volume", *extra,
                      F.lit("trade").alias("type"), F.lit(trade_rank).alias("_kind"))
    q = quotes.select(*KEYS, "time", "seq", "bid_price", "bid_size", "ask_price", "ask_size",
                      *extra, F.lit("quote").alias("type"), F.lit(quote_rank).alias("_kind"))
    return t.unionByName(q, allowMissingColumns=True)


def _slice_width(slice_every: str | int, bucket_us: int | None) -> int:
    width = duration_micros(slice_every)
    if bucket_us is not None:
        width = math.gcd(width, bucket_us)
    return math.gcd(width, 86_400_000_000)


def look_back(tape: DataFrame, values: Mapping[str, Column], by: Sequence[str] = KEYS,
              reset: str | None = None, slice_every: str | int = DEFAULT_SLICE,
              reset_every: str | int | None = None, collapse_copies: bool = False) -> DataFrame:
    """Adds, for each name, the last non-NULL value of its expression among earlier tape rows.

    Earlier means earlier in ``(time, _kind, seq)`` order within ``by``; when
    ``reset`` names a bucket column, nothing is carried across buckets.
    ``reset_every`` is that bucket's width, so that slices nest inside buckets.

    ``collapse_copies=True`` guards against feeds where one replayed row has
    a huge number of identical copies: copies share a time, so they would all
    land in one slice. They are first counted into one row (an aggregate
    reduced map-side), looked up once, and expanded back afterwards; identical
    rows see the same earlier rows, so the result is unchanged. It costs one
    extra shuffle of the distinct rows.
    """
    bucket_us = duration_micros(reset_every) if reset_every is not None else None
    width = _slice_width(slice_every, bucket_us)
    names = list(values)
    if collapse_copies:
        tape = tape.groupBy(*tape.columns).agg(F.count(F.lit(1)).alias("_copies"))
    staged = tape.withColumn("_slice", slice_start(F.col("time"), width))
    for n in names:
        staged = staged.withColumn(f"_v_{n}", values[n])
    part = [*by, "_slice"]

    # The only full shuffle: the tape, hash-partitioned by (key, slice) for the window.
    running = Window.partitionBy(*part).orderBy(*TAPE_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    inner = staged.select("*", *[F.last(f"_v_{n}", ignorenulls=True).over(running).alias(f"_in_{n}")
                                 for n in names])

    # Last value of each slice, aggregated map-side before a small shuffle.
    scope = [*by, *([reset] if reset else [])]
    order_key = F.struct(*[F.col(c) for c in TAPE_ORDER])
    ends = staged.groupBy(*scope, "_slice").agg(*[
        F.max_by(F.col(f"_v_{n}"), F.when(F.col(f"_v_{n}").isNotNull(), order_key)).alias(f"_end_{n}")
        for n in names])
    carry_window = Window.partitionBy(*scope).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(*by, "_slice", *[F.last(f"_end_{n}", ignorenulls=True).over(carry_window)
                                         .alias(f"_carry_{n}") for n in names])

    joined = inner.join(carry, part, "left")
    found = joined.select(*tape.columns, *[F.coalesce(F.col(f"_in_{n}"), F.col(f"_carry_{n}")).alias(n)
                                           for n in names])
    if collapse_copies:
        found = (found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
                 .drop("_copies", "_copy"))
    return found


def merge_tape(trades: DataFrame, quotes: DataFrame, by: Sequence[str] = KEYS,
               same_time_quote: bool = True, slice_every: str | int = DEFAULT_SLICE) -> DataFrame:
    """One ordered tape per key, numbered from 1 by ``pos``.

    Numbering is done per time slice and shifted by the row counts of the
    earlier slices, which come from a small running sum over slice counts.
    """
    width = _slice_width(slice_every, None)
    tape = (tape_rows(trades, quotes, same_time_quote)
            .withColumn("_slice", slice_start(F.col("time"), width)))
    part = [*by, "_slice"]
    in_slice = Window.partitionBy(*part).orderBy(*TAPE_ORDER)
    numbered = tape.withColumn("_rn", F.row_number().over(in_slice))
    counts = tape.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = numbered.join(offsets, part, "left")
    pos = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rn")).cast("long").alias("pos")
    return out.select(*by, pos, "time", "type", "seq", "price", "volume",
                      "bid_price", "bid_size", "ask_price", "ask_size")


def classified_tape(trades: DataFrame, quotes: DataFrame, same_time_quote: bool = True,
                    carry_quotes: bool = False, every: str | int = "5 minutes",
                    by: Sequence[str] = KEYS, slice_every: str | int = DEFAULT_SLICE,
                    collapse_copies: bool = False) -> DataFrame:
    """The whole tape with ``bar``, prevailing ``bid``, ``ask`` and ``mid``, and ``direction``.

    See :func:`classify_trades`; quote rows are kept, with a meaningless direction.
    """
    width = duration_micros(every)
    bar = bucket_end(F.col("time"), F.col("session_date"), width)
    tape = tape_rows(trades.withColumn("bar", bar), quotes.withColumn("bar", bar),
                     same_time_quote, extra=("bar",))
    seen = look_back(tape, {"bid": F.col("bid_price"), "ask": F.col("ask_price")}, by,
                     reset=None if carry_quotes else "bar", slice_every=slice_every,
                     reset_every=None if carry_quotes else every, collapse_copies=collapse_copies)
    price = F.col("price")
    direction = (F.when(price < F.col("mid"), "sell")
                 .when(price >= F.col("mid"), "buy")
                 .otherwise("unknown"))
    return seen.withColumn("mid", (F.col("bid") + F.col("ask")) / F.lit(2.0)).withColumn("direction", direction)


def classify_trades(trades: DataFrame, quotes: DataFrame, same_time_quote: bool = True,
                    carry_quotes: bool = False, every: str | int = "5 minutes",
                    by: Sequence[str] = KEYS, slice_every: str | int = DEFAULT_SLICE,
                    collapse_copies: bool = False) -> DataFrame:
    """Each trade with the prevailing bid, ask and mid, and its direction.

    ``bid`` and ``ask`` are, independently, the last non-NULL quote prices
    before the trade on the tape. By default the lookup restarts at every
    bucket, so trades before a bucket's first quote are ``unknown``;
    ``carry_quotes=True`` carries quotes across buckets within the session.
    A trade priced below the mid is a ``sell``, at or above it a ``buy``, and
    without a mid or a price ``unknown``.
    """
    tape = classified_tape(trades, quotes, same_time_quote, carry_quotes, every, by, slice_every, collapse_copies)
    return tape.where(F.col("type") == "trade").select(
        *by, "time", "seq", "price", "volume", "bar", "bid", "ask", "mid", "direction")


def trade_quote_asof(trades: DataFrame, quotes: DataFrame, by: Sequence[str] = KEYS,
                     slice_every: str | int = DEFAULT_SLICE, collapse_copies: bool = False) -> DataFrame:
    """Each trade with the last whole quote at or before its time in its symbol and session.

    The quote's columns are taken together, NULL sides included, rather than
    filled side by side.
    """
    tape = tape_rows(trades, quotes, same_time_quote=True)
    quote = F.when(F.col("type") == "quote", F.struct(
        F.col("seq").alias("quote_seq"), F.col("time").alias("quote_time"),
        "bid_price", "bid_size", "ask_price", "ask_size"))
    seen = look_back(tape, {"q": quote}, by, slice_every=slice_every, collapse_copies=collapse_copies)
    return (seen.where(F.col("type") == "trade")
            .select(*by, "time", "seq", "price", "volume", "q.quote_seq", "q.quote_time",
                    "q.bid_price", "q.bid_size", "q.ask_price", "q.ask_size"))
