"""Properties: brute-force agreement on random inputs and the laws the results obey."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quantlake.operators import futures as fut
from quantlake.operators import tape
from quantlake.operators.ticks import load_quote_ticks, load_trade_ticks
from quantlake.plans import futures as fplans
from quantlake.plans import ticks as tplans
from quantlake.sources.schemas import QUOTE_TICKS, TRADE_TICKS

DAY = dt.date(2024, 3, 4)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

prices = st.one_of(st.none(), st.sampled_from([9.5, 10.0, 10.25, 10.5, 11.0]))
seconds = st.integers(min_value=0, max_value=900)


def clock(sec):
    base = dt.datetime(2024, 3, 4, 9, 30) + dt.timedelta(seconds=sec)
    return base.strftime("%H:%M:%S.000"), base


@st.composite
def tapes(draw):
    """Random trades and quotes of two symbols, with shared times and NULL sides."""
    n_q = draw(st.integers(0, 25))
    n_t = draw(st.integers(1, 25))
    quotes = [(draw(st.sampled_from("AB")), draw(seconds), draw(prices), draw(prices)) for _ in range(n_q)]
    trades = [(draw(st.sampled_from("AB")), draw(seconds), draw(prices), draw(st.integers(0, 9)))
              for _ in range(n_t)]
    return quotes, trades


def brute_classify(quotes, trades, quote_first, carry):
    """Direction of each trade by scanning the tape in order, as a person would."""
    events = [(s, sec, 0 if quote_first else 1, i, ("q", b, a)) for i, (s, sec, b, a) in enumerate(quotes)]
    events += [(s, sec, 1 if quote_first else 0, 1000 + i, ("t", p, i)) for i, (s, sec, p, _) in enumerate(trades)]
    out = {}
    state = {}
    for s, sec, _, _, ev in sorted(events, key=lambda e: (e[0], e[1], e[2], e[3])):
        key = (s, None if carry else sec // 300)
        bid, ask = state.get(key, (None, None))
        if ev[0] == "q":
            state[key] = (ev[1] if ev[1] is not None else bid, ev[2] if ev[2] is not None else ask)
        else:
            price = ev[1]
            mid = (bid + ask) / 2 if bid is not None and ask is not None else None
            out[1000 + ev[2]] = ("sell" if price is not None and mid is not None and price < mid else
                                 "buy" if price is not None and mid is not None and price >= mid else "unknown")
    return out


def frames(spark, quotes, trades):
    q = [(s, DAY, clock(sec)[0], i, b, 1, a, 1) for i, (s, sec, b, a) in enumerate(quotes)]
    t = [(s, DAY, clock(sec)[0], 1000 + i, p, v, None) for i, (s, sec, p, v) in enumerate(trades)]
    return (load_trade_ticks(spark.createDataFrame(t, TRADE_TICKS)),
            load_quote_ticks(spark.createDataFrame(q, QUOTE_TICKS)))


@SETTINGS
@given(tapes(), st.booleans(), st.booleans(), st.sampled_from(["10 seconds", "1 minute", "5 minutes"]))
def test_classification_matches_a_sequential_scan(spark, data, quote_first, carry, slice_every):
    quotes, trades = data
    t, q = frames(spark, quotes, trades)
    got = {r["seq"]: r["direction"] for r in tape.classify_trades(
        t, q, same_time_quote=quote_first, carry_quotes=carry, slice_every=slice_every).collect()}
    assert got == brute_classify(quotes, trades, quote_first, carry)


@SETTINGS
@given(tapes(), st.sampled_from(["10 seconds", "1 minute", "5 minutes"]))
def test_tape_positions_are_a_numbering_in_tape_order(spark, data, slice_every):
    quotes, trades = data
    t, q = frames(spark, quotes, trades)
    rows = tape.merge_tape(t, q, slice_every=slice_every).collect()
    for symbol in "AB":
        mine = sorted((r["pos"], r["time"], r["type"] == "trade", r["seq"]) for r in rows if r["symbol"] == symbol)
        assert [m[0] for m in mine] == list(range(1, len(mine) + 1))
        assert [m[1:] for m in mine] == sorted(m[1:] for m in mine)


@st.composite
def open_interest_days(draw):
    n = draw(st.integers(1, 7))
    return [(f"K{i}", dt.date(2024, draw(st.integers(1, 12)), 15), draw(st.one_of(st.none(), st.integers(0, 5))))
            for i in range(n)]


def greedy(rows, n=3):
    """Label by repeated passes, each taking the most active unlabelled contract above the floor."""
    live = sorted([r for r in rows if r[2] is not None], key=lambda r: (-r[2], r[1], r[0]))
    labels, floor = {}, None
    for k in range(1, n + 1):
        pick = next((r for r in live if r[0] not in labels and (floor is None or r[1] >= floor)), None)
        if pick is None:
            break
        labels[pick[0]] = f"v{k}"
        floor = pick[1]
    return labels


@SETTINGS
@given(open_interest_days())
def test_open_interest_ranking_matches_repeated_passes(spark, rows):
    panel = spark.createDataFrame(
        [(c, DAY, "XYZ", None, e, None, None, None, 1.0, None, None, oi) for c, e, oi in rows],
        "ts_code string, trade_date date, fut_code string, list_date date, delist_date date, open double, "
        "high double, low double, close double, settle double, vol bigint, oi bigint")
    got = {r["ts_code"]: r["series"] for r in fut.rank_by_open_interest(panel).collect()}
    assert got == greedy(rows)


def test_bar_laws(spark, tables_mid):
    bars = tplans.trade_bars(spark, tables_mid)
    assert bars.where((F.col("vwap") < F.col("low") - 1e-9) | (F.col("vwap") > F.col("high") + 1e-9)).count() == 0
    flow = tplans.order_flow_imbalance(spark, tables_mid)
    volume = bars.select("symbol", "session_date", "bar", "volume")
    joined = flow.join(volume, ["symbol", "session_date", "bar"])
    assert joined.where(F.col("buy_volume") + F.col("sell_volume") + F.col("unknown_volume")
                        != F.col("volume")).count() == 0
    assert flow.where(F.abs("imbalance") > 1).count() == 0
    taken = tplans.liquidity_taken(spark, tables_mid).groupBy("symbol", "session_date", "bar").agg(
        F.sum(F.col("take_buy_size") + F.col("take_sell_size")).alias("taken"))
    assert taken.join(volume, ["symbol", "session_date", "bar"]).where(F.col("taken") > F.col("volume")).count() == 0


def test_futures_laws(spark, tables_mid):
    ranked = fplans.rank_by_open_interest(spark, tables_mid)
    w = __import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("fut_code", "trade_date").orderBy("series")
    falls = ranked.withColumn("_prev", F.lag("delist_date").over(w)).where(F.col("delist_date") < F.col("_prev"))
    assert falls.count() == 0
    adjusted = fplans.back_adjust(spark, tables_mid)
    last = adjusted.groupBy("fut_code", "series").agg(F.max_by("factor", "trade_date").alias("f"))
    assert last.where(F.col("f") != 1.0).count() == 0
    stats = fplans.front_gap_stats(spark, tables_mid)
    kept = fplans.drop_expiry_outliers(spark, tables_mid).groupBy("fut_code").count()
    assert stats.join(kept, "fut_code", "left").where(F.coalesce("count", F.lit(0)) != F.col("n_kept")).count() == 0


def test_many_symbols_equal_each_symbol_alone(spark, tables_small):
    t, q = tplans.trades(spark, tables_small), tplans.quotes(spark, tables_small)
    everything = tplans.liquidity_flow(spark, tables_small)
    symbol = t.groupBy("symbol").count().orderBy(F.desc("count")).first()["symbol"]
    from quantlake.operators.liquidity import liquidity_flow
    alone = liquidity_flow(t.where(F.col("symbol") == symbol), q.where(F.col("symbol") == symbol))
    assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, everything.where(F.col("symbol") == symbol).collect()))


def test_results_do_not_depend_on_partitioning(spark, tables_small):
    t, q = tplans.trades(spark, tables_small), tplans.quotes(spark, tables_small)
    a = tape.classify_trades(t, q)
    b = tape.classify_trades(t.repartition(7, "seq"), q.repartition(3))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
