"""Reports built on several jobs, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
from bisect import bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantlake.operators import auctions as auc
from quantlake.operators import futures as fut
from quantlake.operators.ticks import check_ticks
from quantlake.plans import auctions, futures, ticks
from quantlake.sources.schemas import AUCTION_CLOSES, AUCTIONED_TABLE, WI_QUOTES
from quantlake.sources.tables import read_trade_ticks


def test_execution_costs(spark, tables_small):
    quotes = defaultdict(list)
    for q in ticks.quotes(spark, tables_small).where("time is not null").orderBy("time", "seq").collect():
        quotes[q.symbol, q.session_date].append(q)
    sides = {k: {s: ([q.time for q in qs if q[s] is not None], [q[s] for q in qs if q[s] is not None])
                 for s in ("bid_price", "ask_price")} for k, qs in quotes.items()}

    def mid(key, time):
        at = [(bisect_right(times, time), values) for times, values in sides[key].values()]
        return None if min(i for i, _ in at) == 0 else sum(values[i - 1] for i, values in at) / 2

    want = defaultdict(lambda: [0.0, 0.0, 0.0, 0, 0])
    for t in ticks.trades(spark, tables_small).where("time is not null and price is not null and volume > 0").collect():
        key = (t.symbol, t.session_date)
        now = mid(key, t.time) if key in sides else None
        if now and now > 0:
            later, sign = mid(key, t.time + dt.timedelta(minutes=5)), 2 if t.price >= now else -2
            for i, part in enumerate((t.price - now, t.price - later, later - now)):
                want[key][i] += sign * part / now * t.volume
            want[key][3] += t.volume
            want[key][4] += 1
    got = {(r.symbol, r.session_date): r for r in ticks.execution_cost_report(spark, tables_small).collect()}
    assert got.keys() == want.keys() and got
    for key, (effective, realized, impact, volume, n) in want.items():
        r = got[key]
        assert (r.volume, r.n_trades) == (volume, n)
        assert [r.effective_spread, r.realized_spread, r.price_impact] == pytest.approx(
            [effective / volume, realized / volume, impact / volume], abs=1e-12)


def test_flow_signal(spark, tables_small):
    returns = {(r.symbol, r.session_date, r.bar): r.ret for r in ticks.bar_returns(spark, tables_small).collect()}
    pairs = defaultdict(list)
    for r in ticks.order_flow_imbalance(spark, tables_small).collect():
        y = returns.get((r.symbol, r.session_date, r.bar + dt.timedelta(minutes=5)))
        if r.imbalance is not None and y is not None:
            pairs[r.symbol].append((r.imbalance, y))
    got = {r.symbol: r for r in ticks.flow_signal_study(spark, tables_small).collect()}
    assert {s: r.n_pairs for s, r in got.items()} == {s: len(p) for s, p in pairs.items()}
    for symbol, p in pairs.items():
        x, y = np.array(p).T
        if np.ptp(x) == 0:
            assert got[symbol].slope is None and got[symbol].r2 is None
            continue
        slope, intercept = np.polyfit(x, y, 1)
        assert [got[symbol].slope, got[symbol].intercept] == pytest.approx([slope, intercept], abs=1e-10)
        if np.ptp(y):
            assert got[symbol].r2 == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2, abs=1e-10)


def test_rolling_profit(spark, tables_small):
    closes = defaultdict(list)
    for r in futures.panel(spark, tables_small).where("close is not null").orderBy("trade_date").collect():
        closes[r.ts_code].append((r.trade_date, r.close))
    multiplier = {r.ts_code: r.multiplier for r in futures.contracts_table(spark, tables_small).collect()}

    def price(code, day):
        known = [c for d, c in closes[code] if d <= day]
        return known[-1] if known else None

    got = {tuple(r)[:4]: r for r in futures.rolling_futures_pnl(spark, tables_small).collect()}
    rows = futures.both_methods(spark, tables_small).orderBy("method", "fut_code", "series", "trade_date").collect()
    assert len(got) == len(rows)
    last, total = None, 0.0
    for r in rows:
        new = last is None or tuple(last)[:3] != tuple(r)[:3]
        held = None if new else last.ts_code
        total = 0.0 if new else total
        found = got[r.method, r.fut_code, r.series, r.trade_date]
        before, now = (price(held, last.trade_date), price(held, r.trade_date)) if held else (None, None)
        assert (found.held_code, found.prev_px, found.px) == (held, before, now)
        if None not in (before, now):
            assert found.pnl == pytest.approx((now - before) * multiplier[held])
            total += found.pnl
        else:
            assert found.pnl is None
        assert found.cum_pnl == pytest.approx(total, abs=1e-6)
        last = r


def test_a_roll_alone_makes_no_profit(spark):
    day = [dt.date(2024, 1, d) for d in range(2, 6)]
    both = spark.createDataFrame([("expiry", "AAA", "c1", d, c) for d, c in zip(day, "xxyy", strict=True)],
                                 "method string, fut_code string, series string, trade_date date, ts_code string")
    panel = spark.createDataFrame([(c, d, p) for c, p in (("x", 10.0), ("y", 500.0)) for d in day],
                                  "ts_code string, trade_date date, close double")
    contracts = spark.createDataFrame([("x", 5), ("y", 5)], "ts_code string, multiplier int")
    assert {r.cum_pnl for r in fut.rolling_pnl(both, panel, contracts).collect()} == {0.0}


def stored(spark, rows):
    """Made-up stored results: (version day, cusip, price, amount, maturity)."""
    made = [(dt.datetime(2024, 1, v), "Bill", "4-Week", "No", c, dt.datetime(2024, 1, 9), None, None, None, p,
             json.dumps({"offeringAmount": a, "maturityDate": m})) for v, c, p, a, m in rows]
    names = ["version", "type", "term", "reopening", "cusip", "issueDate", "highYield", "highDiscountMargin",
             "interestRate", "highPrice", "blob"]
    return spark.createDataFrame(made, names_schema(names))


def names_schema(names):
    return type(AUCTIONED_TABLE)([AUCTIONED_TABLE[n] for n in names])


def test_record_history(spark):
    end = "2024-03-09T00:00:00"
    table = stored(spark, [(1, "A", 99.0, "5", end), (2, "A", 99.0, "5", end), (3, "A", 98.0, "5", end),
                           (5, "A", 98.0, "5", end), (5, "A", 99.5, "5", end), (4, "B", None, "5", end)])
    got = sorted((r.cusip, r.valid_from.day, r.valid_to and r.valid_to.day, r.n_versions, r.highPrice)
                 for r in auc.record_history(table).collect())
    assert got == [("A", 1, 3, 2, 99.0), ("A", 3, 4, 1, 98.0), ("A", 5, None, 1, 98.0), ("B", 4, 5, 1, None)]


def test_debt_outstanding(spark):
    table = stored(spark, [(1, "A", 99.0, "7", "2024-03-09T00:00:00"), (2, "A", 99.0, "9", "2024-03-09T00:00:00"),
                           (2, "A", 99.0, "5", "2024-03-20T00:00:00"), (2, "B", 99.0, "100", "2024-01-31T00:00:00"),
                           (2, "C", 99.0, "n/a", "2024-03-09T00:00:00"), (2, "D", 99.0, "1", "2024-13-09T00:00:00")])
    got = sorted(tuple(r)[1:] for r in auc.debt_outstanding(table).collect())
    assert got == [(dt.date(2024, 1, 1), 105, 100, 5), (dt.date(2024, 3, 1), 0, 5, 0)]


def test_auction_tail(spark, tables_small):
    day, at = dt.date(2024, 1, 9), dt.datetime(2024, 1, 5, 18)
    latest = spark.createDataFrame([("Note", c, dt.datetime(2024, 1, 9), "2-Year", 4.5) for c in "ABC"],
                                   "type string, cusip string, issueDate timestamp, term string, highYield double")
    closes = spark.createDataFrame([("A", day, at), ("A", day, at), ("B", day, at)], AUCTION_CLOSES)
    minute = dt.timedelta(minutes=1)
    quotes = spark.createDataFrame([
        (1, "A", day, at - minute, 4.0), (2, "A", day, at, 4.25), (3, "A", day, at, 4.375), (4, "A", day, at + minute, 9.0),
        (5, "A", day, at, None), (6, "A", day, at, float("nan")), (3, "A", day, at, 4.375), (7, "C", day, at, 4.0)], WI_QUOTES)
    got = {r.cusip: (r.close_time, r.wi_yield, r.tail) for r in auc.auction_tail(latest, closes, quotes).collect()}
    assert got == {"A": (at, 4.375, 0.125), "B": (at, None, None), "C": (None, None, None)}
    assert auctions.auction_tail(spark, tables_small).count() == auctions.latest_auction_results(spark, tables_small).count()


def test_ticks_are_sorted_once_after_they_are_dealt_out(spark, tables_small):
    checked = check_ticks(read_trade_ticks(spark, f"{tables_small}/tick_trades.parquet"), "trade")
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort [" not in plan[plan.index("Exchange"):]


def test_clean_ticks(spark, tables_small, scratch):
    paths = [f"{tables_small}/tick_{k}.parquet" for k in ("trades", "quotes")]
    counts = ticks.run_clean_ticks(spark, *paths, scratch).collect()
    assert all(r.n_rows == r.n_copies + r.n_quarantined + r.n_clean for r in counts)
    for kind, path in zip(("trade", "quote"), paths, strict=True):
        raw = spark.read.parquet(path)
        assert sum(r.n_rows for r in counts if r.kind == kind) == raw.count()
        clean, bad = spark.read.parquet(f"{scratch}/{kind}s"), spark.read.parquet(f"{scratch}/quarantine_{kind}s")
        assert clean.count() + bad.count() == raw.select("seq").distinct().count()
        wrong = "price is null or volume is null or price <= 0 or volume <= 0" if kind == "trade" else \
            "(bid_price is null and ask_price is null) or bid_price > ask_price"
        assert clean.where(wrong).count() == 0 and bad.where(f"not coalesce({wrong}, false) and time is not null").count() == 0
    doubled = [spark.read.parquet(p).unionByName(spark.read.parquet(p)) for p in paths]
    for frame, name in zip(doubled, "tq", strict=True):
        frame.write.parquet(f"{scratch}/twice/{name}")
    again = ticks.run_clean_ticks(spark, f"{scratch}/twice/t", f"{scratch}/twice/q", scratch).collect()
    keys = ("kind", "symbol", "session_date", "n_quarantined", "n_clean")
    assert sorted(str([r[k] for k in keys]) for r in again) == sorted(str([r[k] for k in keys]) for r in counts)


def test_futures_read_each_table_once(spark, tables_small):
    plan = fut.continuous_by_expiry(futures.panel(spark, tables_small))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2
    assert futures.continuous_by_expiry(spark, tables_small).where(F.col("series") == "c1").count() > 0
