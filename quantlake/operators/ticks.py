"""Parsing raw ticks into event-time rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.functions.timeparse import event_time

TRADE_COLUMNS = ["symbol", "session_date", "time", "seq", "price", "volume", "cond"]
QUOTE_COLUMNS = ["symbol", "session_date", "time", "seq",
                 "bid_price", "bid_size", "ask_price", "ask_size"]


def load_trade_ticks(raw: DataFrame) -> DataFrame:
    """Raw trade prints with the time of day turned into a full UTC timestamp.

    Every input row is kept, repeated rows included; a malformed time gives a
    NULL ``time``.
    """
    return raw.select(*[
        event_time(F.col("session_date"), F.col("time")).alias("time") if c == "time" else F.col(c)
        for c in TRADE_COLUMNS])


def load_quote_ticks(raw: DataFrame) -> DataFrame:
    """Raw top-of-book updates with the time of day turned into a full UTC timestamp."""
    return raw.select(*[
        event_time(F.col("session_date"), F.col("time")).alias("time") if c == "time" else F.col(c)
        for c in QUOTE_COLUMNS])


def load_ticks(raw: DataFrame, kind: str, session_date=None, symbol: str | None = None) -> DataFrame:
    """Parses trade (``kind="trade"``) or quote (``kind="quote"``) ticks of any raw shape.

    Files that carry only a time of day and the measures (one instrument, one
    day) get ``session_date`` and ``symbol`` from the arguments, and a ``seq``
    numbering rows in file order when they have none. That numbering follows
    the scan order, so it reflects arrival order for files read in order.
    """
    columns = TRADE_COLUMNS if kind == "trade" else QUOTE_COLUMNS if kind == "quote" else None
    if columns is None:
        raise ValueError("kind must be 'trade' or 'quote'")
    frame = raw
    if "session_date" not in frame.columns:
        if session_date is None:
            raise ValueError("the input has no session_date column; pass session_date")
        frame = frame.withColumn("session_date", F.lit(session_date).cast("date"))
    if "symbol" not in frame.columns:
        frame = frame.withColumn("symbol", F.lit(symbol).cast("string"))
    if "seq" not in frame.columns:
        frame = frame.withColumn("seq", F.monotonically_increasing_id())
    for c in columns:
        if c not in frame.columns:
            frame = frame.withColumn(c, F.lit(None).cast("string" if c == "cond" else "double"))
    frame = frame.select(*[F.col(c) for c in columns])
    return load_trade_ticks(frame) if kind == "trade" else load_quote_ticks(frame)


def _is_missing(column: str):
    return F.col(column).isNull() | F.isnan(F.col(column).cast("double"))


def check_ticks(raw: DataFrame, kind: str) -> DataFrame:
    """One row per distinct ``seq`` with parsed ``time``, ``n_copies`` dropped and a ``reason`` if unusable.

    A trade needs a price and a volume above 0; a quote needs a price on either side
    and must not be crossed. ``reason`` is NULL for clean rows.
    """
    parsed = load_trade_ticks(raw) if kind == "trade" else load_quote_ticks(raw)
    rest = [c for c in parsed.columns if c != "seq"]
    # Rows meet before they are sorted: a task then sorts its share of ``seq``, not all it reads from large files.
    one = parsed.repartition("seq").groupBy("seq").agg(F.min(F.struct(*rest)).alias("_row"), (F.count(F.lit(1)) - 1).alias("n_copies"))
    rows = one.select("seq", "n_copies", "_row.*")
    if kind == "trade":
        reason = F.when(_is_missing("price") | (F.col("price") <= 0), "price").when(
            _is_missing("volume") | (F.col("volume") <= 0), "volume")
    else:
        no_bid, no_ask = _is_missing("bid_price"), _is_missing("ask_price")
        reason = F.when(no_bid & no_ask, "no price").when(
            ~no_bid & ~no_ask & (F.col("bid_price") > F.col("ask_price")), "crossed")
    return rows.select(*parsed.columns, "n_copies", F.when(F.col("time").isNull(), "time").otherwise(reason).alias("reason"))
