"""Hand-worked tick cases: one symbol, one day, five-minute buckets."""

from __future__ import annotations

import datetime as dt

import pytest

from quantlake.operators import bars, liquidity, tape
from quantlake.operators.ticks import load_quote_ticks, load_trade_ticks
from quantlake.sources.schemas import QUOTE_TICKS, TRADE_TICKS

DAY = dt.date(2024, 3, 4)
QUOTES = [  # seq, time, bid_price, bid_size, ask_price, ask_size
    (1, "09:30:01.000", 10.00, 100, 10.50, 200),
    (2, "09:31:00.000", 10.25, 300, 10.75, 100),
    (3, "09:32:00.000", 10.25, 50, None, None),
    (4, "09:36:00.000", 10.50, 10, 11.00, 20),
    (5, "09:46:00.000", 10.75, 5, 11.25, 5),
]
TRADES = [  # seq, time, price, volume
    (1, "09:30:00.000", 9.75, 5),
    (2, "09:30:30.000", 10.25, 10),
    (3, "09:31:00.000", 10.25, 20),
    (4, "09:34:59.999", 10.75, 15),
    (5, "09:35:00.000", 10.50, 40),
    (6, "09:37:00.000", 10.50, 60),
]


def at(hh, mm, ss=0, us=0):
    return dt.datetime(2024, 3, 4, hh, mm, ss, us)


@pytest.fixture
def trades(spark):
    rows = [("ABC", DAY, t, s, p, v, "@") for s, t, p, v in TRADES]
    return load_trade_ticks(spark.createDataFrame(rows, TRADE_TICKS))


@pytest.fixture
def quotes(spark):
    rows = [("ABC", DAY, t, s, bp, bs, ap, az) for s, t, bp, bs, ap, az in QUOTES]
    return load_quote_ticks(spark.createDataFrame(rows, QUOTE_TICKS))


def by_bar(df):
    return {r["bar"]: r.asDict() for r in df.collect()}


def test_time_of_day_parsing(spark):
    rows = [("X", DAY, t, 1, 1.0, 1, None) for t in
            ("09:30:00.5", "09:30:00.123456", "09:30:00.12", "9:30:00.1", "09:30:00", "24:00:00.0")]
    parsed = [r["time"] for r in load_trade_ticks(spark.createDataFrame(rows, TRADE_TICKS)).collect()]
    assert parsed == [at(9, 30, 0, 500000), at(9, 30, 0, 123456), at(9, 30, 0, 120000), None, None, None]


def test_tick_bars(trades, quotes):
    got = by_bar(bars.tick_bars(trades, quotes))
    assert sorted(got) == [at(9, 35), at(9, 40), at(9, 45), at(9, 50)]
    first = got[at(9, 35)]
    assert (first["open"], first["high"], first["low"], first["close"]) == (9.75, 10.75, 9.75, 10.75)
    assert (first["volume"], first["n_trd"]) == (50, 4)
    assert first["vwap"] == pytest.approx(10.35)
    assert first["twap"] == pytest.approx(10.25)
    assert (first["bid_price"], first["bid_size"], first["ask_price"], first["ask_size"],
            first["n_quo"]) == (10.25, 50, 10.75, 100, 3)
    second = got[at(9, 40)]
    assert (second["open"], second["close"], second["volume"], second["vwap"], second["n_trd"]) == (
        10.50, 10.50, 100, 10.50, 2)
    assert (second["bid_price"], second["ask_size"], second["n_quo"]) == (10.50, 20, 1)
    empty = got[at(9, 45)]
    assert empty["n_quo"] == 0 and empty["bid_price"] is None
    assert empty["n_trd"] is None and empty["volume"] is None
    last = got[at(9, 50)]
    assert (last["bid_price"], last["bid_size"], last["ask_price"], last["ask_size"], last["n_quo"]) == (
        10.75, 5, 11.25, 5, 1)
    assert last["open"] is None and last["volume"] is None


def directions(df):
    return {r["seq"]: r["direction"] for r in df.collect()}


def test_classification_defaults(trades, quotes):
    got = directions(tape.classify_trades(trades, quotes))
    assert got == {1: "unknown", 2: "buy", 3: "sell", 4: "buy", 5: "unknown", 6: "sell"}


def test_classification_trade_first(trades, quotes):
    got = directions(tape.classify_trades(trades, quotes, same_time_quote=False))
    assert got[3] == "buy"


def test_classification_carry_quotes(trades, quotes):
    got = directions(tape.classify_trades(trades, quotes, carry_quotes=True))
    assert got[5] == "buy" and got[1] == "unknown"


def test_prevailing_sides_are_independent(trades, quotes):
    row = {r["seq"]: r for r in tape.classify_trades(trades, quotes).collect()}[4]
    assert (row["bid"], row["ask"], row["mid"]) == (10.25, 10.75, 10.50)


@pytest.mark.parametrize("slice_every", ["1 second", "1 minute", "5 minutes"])
def test_slicing_does_not_change_classification(trades, quotes, slice_every):
    base = directions(tape.classify_trades(trades, quotes))
    assert directions(tape.classify_trades(trades, quotes, slice_every=slice_every)) == base
    carry = directions(tape.classify_trades(trades, quotes, carry_quotes=True))
    assert directions(tape.classify_trades(trades, quotes, carry_quotes=True,
                                           slice_every=slice_every)) == carry


def test_liquidity_flow(trades, quotes):
    got = {(r["bar"], r["price"]): (r["add_bid_size"], r["add_ask_size"], r["take_buy_size"],
                                    r["take_sell_size"])
           for r in liquidity.liquidity_flow(trades, quotes).collect()}
    assert got == {
        (at(9, 35), 10.00): (100, 0, 0, 0),
        (at(9, 35), 10.25): (350, 0, 10, 20),
        (at(9, 35), 10.50): (0, 200, 0, 0),
        (at(9, 35), 10.75): (0, 100, 15, 0),
        (at(9, 40), 10.50): (10, 0, 0, 60),
        (at(9, 40), 11.00): (0, 20, 0, 0),
        (at(9, 50), 10.75): (5, 0, 0, 0),
        (at(9, 50), 11.25): (0, 5, 0, 0),
    }


def test_merge_tape_positions(trades, quotes):
    rows = tape.merge_tape(trades, quotes, slice_every="1 second").orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(1, 12))
    order = [(r["type"], r["seq"]) for r in rows]
    assert order.index(("quote", 2)) == order.index(("trade", 3)) - 1
    times = [r["time"] for r in rows]
    assert times == sorted(times)


def test_trade_quote_asof_takes_the_whole_quote(trades, quotes):
    got = {r["seq"]: r for r in tape.trade_quote_asof(trades, quotes).collect()}
    assert got[1]["quote_seq"] is None
    assert got[3]["quote_seq"] == 2
    assert got[4]["quote_seq"] == 3 and got[4]["ask_price"] is None
    assert got[5]["quote_seq"] == 3


def test_vwap_is_null_when_a_volume_is_missing(spark):
    rows = [("X", DAY, "10:00:00.0", 1, 10.0, 5, None), ("X", DAY, "10:00:01.0", 2, 12.0, None, None),
            ("X", DAY, "10:10:00.0", 3, 11.0, 0, None)]
    got = by_bar(bars.trade_bars(load_trade_ticks(spark.createDataFrame(rows, TRADE_TICKS))))
    assert got[at(10, 5)]["vwap"] is None and got[at(10, 5)]["volume"] == 5
    assert got[at(10, 15)]["vwap"] is None and got[at(10, 15)]["volume"] == 0
    assert got[at(10, 10)]["n_trd"] == 0 and got[at(10, 10)]["volume"] == 0


def test_open_and_close_skip_missing_prices(spark):
    rows = [("X", DAY, "10:00:00.0", 1, None, 5, None), ("X", DAY, "10:00:01.0", 2, 12.0, 1, None),
            ("X", DAY, "10:00:02.0", 3, 13.0, 1, None), ("X", DAY, "10:00:03.0", 4, None, 1, None)]
    row = bars.trade_bars(load_trade_ticks(spark.createDataFrame(rows, TRADE_TICKS))).collect()[0]
    assert (row["open"], row["close"], row["n_trd"]) == (12.0, 13.0, 2)


def test_symbols_and_sessions_are_independent(spark, trades, quotes):
    other_day = dt.date(2024, 3, 5)
    extra_t = [("ZZZ", other_day, t, s + 100, p, v, "@") for s, t, p, v in TRADES]
    extra_q = [("ZZZ", other_day, t, s + 100, bp, bs, ap, az) for s, t, bp, bs, ap, az in QUOTES]
    both_t = trades.unionByName(load_trade_ticks(spark.createDataFrame(extra_t, TRADE_TICKS)))
    both_q = quotes.unionByName(load_quote_ticks(spark.createDataFrame(extra_q, QUOTE_TICKS)))
    flow = liquidity.liquidity_flow(both_t, both_q)
    alone = liquidity.liquidity_flow(trades, quotes)
    mine = sorted(tuple(r)[2:] for r in flow.where("symbol = 'ABC'").collect())
    assert mine == sorted(tuple(r)[2:] for r in alone.collect())
    assert flow.where("symbol = 'ZZZ'").count() == alone.count()


def test_collapsing_copies_keeps_every_row(spark, trades, quotes):
    # A made-up feed in which one quote and one trade were replayed many times.
    from pyspark.sql import functions as F
    forty = F.explode(F.sequence(F.lit(1), F.lit(40)))
    copies_t = trades.unionByName(trades.where("seq = 4").withColumn("_n", forty).drop("_n"))
    copies_q = quotes.unionByName(quotes.where("seq = 3").withColumn("_n", forty).drop("_n"))
    plain = tape.classify_trades(copies_t, copies_q)
    collapsed = tape.classify_trades(copies_t, copies_q, collapse_copies=True)
    assert collapsed.count() == plain.count() == len(TRADES) + 40
    assert sorted(map(tuple, collapsed.collect())) == sorted(map(tuple, plain.collect()))
    flow = liquidity.liquidity_flow(copies_t, copies_q, collapse_copies=True)
    assert sorted(map(tuple, flow.collect())) == sorted(map(tuple, liquidity.liquidity_flow(copies_t, copies_q).collect()))
