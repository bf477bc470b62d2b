"""Small cases whose results were worked out by hand from what each job promises."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from quantlake.operators import auctions as auc
from quantlake.operators import bars, tape
from quantlake.operators import futures as fut
from quantlake.operators import microstructure as micro

DAY = dt.date(2025, 3, 3)


def at(clock: str) -> dt.datetime:
    return dt.datetime.combine(DAY, dt.time.fromisoformat(clock))


def table(df, *columns):
    """Rows as tuples of the given columns, times as HH:MM, sorted."""
    rows = [tuple(r[c].strftime("%H:%M") if isinstance(r[c], dt.datetime) else r[c] for c in columns)
            for r in df.collect()]
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def trades(spark):
    # The first comes before any quote; the others meet mids of 11, 12, 12 and 21.
    rows = [("09:29:00", 9.0, 7), ("09:31:00", 12.0, 10), ("09:33:00", 11.0, 20), ("09:34:00", 12.0, 5),
            ("09:37:00", 22.0, 4)]
    return spark.createDataFrame([("A", DAY, at(t), i, p, v, "@") for i, (t, p, v) in enumerate(rows)],
                                 "symbol string, session_date date, time timestamp, seq long, price double, "
                                 "volume long, cond string")


@pytest.fixture(scope="module")
def quotes(spark):
    rows = [("09:30:01", 10.0, 100, 12.0, 300), ("09:32:00", 11.0, 200, 13.0, 200), ("09:36:00", 20.0, 50, 22.0, 150)]
    return spark.createDataFrame([("A", DAY, at(t), 100 + i, *book) for i, (t, *book) in enumerate(rows)],
                                 "symbol string, session_date date, time timestamp, seq long, bid_price double, "
                                 "bid_size long, ask_price double, ask_size long")


def test_one_minute_bars_and_returns(trades):
    minutes = table(bars.trade_bars(trades, "1 minute"), "bar", "n_trd", "close")
    assert minutes == [("09:30", 1, 9.0), ("09:31", 0, None), ("09:32", 1, 12.0), ("09:33", 0, None), ("09:34", 1, 11.0),
                       ("09:35", 1, 12.0), ("09:36", 0, None), ("09:37", 0, None), ("09:38", 1, 22.0)]
    five = bars.trade_bars(trades)
    assert table(micro.bar_returns(five), "bar", "ret") == [
        ("09:30", None), ("09:35", pytest.approx(1 / 3)), ("09:40", pytest.approx(5 / 6))]
    variance = math.log(4 / 3) ** 2 + math.log(11 / 6) ** 2
    assert table(micro.realized_volatility(five), "n_returns", "realized_var", "realized_vol") == [
        (2, pytest.approx(variance), pytest.approx(variance**0.5))]


def test_directions_and_effective_spreads(trades, quotes):
    classified = tape.classify_trades(trades, quotes)
    assert table(micro.trade_direction_totals(classified), "direction", "n_trades", "volume") == [
        ("buy", 3, 19), ("sell", 1, 20), ("unknown", 1, 7)]
    assert table(micro.session_volume_profile(classified), "price", "volume", "buy_volume", "sell_volume",
                 "unknown_volume", "n_trades") == [
        (11.0, 20, 0, 20, 0, 1), (12.0, 15, 15, 0, 0, 2), (22.0, 4, 4, 0, 0, 1), (9.0, 7, 0, 0, 7, 1)]
    assert table(micro.effective_spread_bars(classified), "bar", "avg_effective_spread", "max_effective_spread",
                 "n_qualified") == [("09:35", pytest.approx((2 / 11 + 1 / 6) / 3), pytest.approx(2 / 11), 3),
                                    ("09:40", pytest.approx(2 / 21), pytest.approx(2 / 21), 1)]


def test_quoted_spreads_and_book_imbalance(quotes):
    assert table(micro.quoted_spread_bars(quotes), "bar", "avg_spread", "min_spread", "max_spread", "n_two_sided") == [
        ("09:35", 2.0, 2.0, 2.0, 2), ("09:40", 2.0, 2.0, 2.0, 1)]
    assert table(micro.quote_imbalance_bars(bars.quote_bars(quotes)), "bar", "imbalance") == [("09:35", 0.0), ("09:40", -0.5)]


def test_largest_symbols(spark, trades):
    more = trades.selectExpr("'B' symbol", "session_date", "time", "seq", "price", "volume * 2 volume", "cond")
    both = trades.unionByName(more)
    assert table(micro.top_symbols_by_volume(both, k=1), "rank", "symbol", "volume", "n_trades") == [(1, "B", 92, 5)]


@pytest.fixture(scope="module")
def panel(spark):
    """Three monthly contracts over three days; the first expires after the second day."""
    expiry = {"XA": dt.date(2024, 2, 15), "XB": dt.date(2024, 3, 15), "XC": dt.date(2024, 4, 15)}
    closes = {"XA": [10.0, 11.0], "XB": [20.0, 22.0, 24.0], "XC": [40.0, 40.0, 44.0]}
    interest = {"XA": 5, "XB": 10, "XC": 5}
    return spark.createDataFrame(
        [(c, dt.date(2024, 2, 14 + i), "X", None, expiry[c], p, interest[c] + i, 100 * (i + 1))
         for c, prices in closes.items() for i, p in enumerate(prices)],
        "ts_code string, trade_date date, fut_code string, list_date date, delist_date date, close double, oi long, vol long")


def test_spread_and_carry(panel):
    series = fut.continuous_by_expiry(panel, max_z=None)
    assert table(fut.calendar_spread(series), "trade_date", "c1_code", "c2_code", "spread") == [
        (dt.date(2024, 2, 14), "XA", "XB", 10.0), (dt.date(2024, 2, 15), "XA", "XB", 11.0),
        (dt.date(2024, 2, 16), "XB", "XC", 20.0)]
    assert table(fut.roll_yield(series, panel), "days_between", "roll_yield") == [
        (29, pytest.approx(math.log(10 / 20) * 365 / 29)), (29, pytest.approx(math.log(11 / 22) * 365 / 29)),
        (31, pytest.approx(math.log(24 / 44) * 365 / 31))]


def test_rolls_and_adjusted_returns(panel):
    series = fut.continuous_by_expiry(panel, n=2, max_z=None)
    both = fut.with_method(series, series.limit(0))
    assert table(fut.roll_schedule(both), "series", "trade_date", "from_code", "to_code", "from_px", "to_px") == [
        ("c1", dt.date(2024, 2, 16), "XA", "XB", 11.0, 24.0), ("c2", dt.date(2024, 2, 16), "XB", "XC", 22.0, 44.0)]
    # The day before the roll scales history by its own return, 11 / 10: 11, 12.1, 24.
    assert table(fut.adjusted_returns(both).where("series = 'c1'"), "trade_date", "px_adj", "ret", "raw_ret") == [
        (dt.date(2024, 2, 14), pytest.approx(11), None, None),
        (dt.date(2024, 2, 15), pytest.approx(12.1), pytest.approx(0.1), pytest.approx(0.1)),
        (dt.date(2024, 2, 16), pytest.approx(24), pytest.approx(24 / 12.1 - 1), pytest.approx(24 / 11 - 1))]


def test_interest_share_and_contract_lives(panel):
    assert table(fut.open_interest_share(panel), "n_contracts", "total_oi", "top_code", "top_oi", "share") == [
        (2, 19, "XB", 12, pytest.approx(12 / 19)), (3, 20, "XB", 10, 0.5), (3, 23, "XB", 11, pytest.approx(11 / 23))]
    assert table(fut.contract_activity_summary(panel), "ts_code", "n_days", "max_oi", "total_vol") == [
        ("XA", 2, 6, 300), ("XB", 3, 12, 600), ("XC", 3, 7, 600)]


def test_yields_reopenings_and_calendar(spark):
    v1, v2, first, second = (dt.datetime(2024, *d) for d in ((1, 2), (1, 3), (1, 9), (2, 9)))
    latest = spark.createDataFrame(
        [("Note", "A", first, "2-Year", "No", 4.0, 99.0), ("Note", "A", second, "2-Year", "Yes", 4.5, 98.0),
         ("Note", "B", second, "2-Year", "No", None, 97.0)],
        "type string, cusip string, issueDate timestamp, term string, reopening string, highYield double, highPrice double")
    assert table(auc.yield_history(latest), "highYield", "prev_yield", "change") == [(4.0, None, None), (4.5, 4.0, 0.5)]
    assert table(auc.reopening_history(latest), "cusip", "n_issues", "n_reopenings", "first_term") == [
        ("A", 2, 1, "2-Year"), ("B", 1, 0, "2-Year")]
    upcoming = spark.createDataFrame(
        [(v1, "Note", "A", second, "7"), (v2, "Note", "A", second, "8"), (v1, "Note", "C", second, "5")],
        "version timestamp, type string, cusip string, issueDate timestamp, offeringAmount string") \
        .selectExpr("*", "'2-Year' term", "'No' reopening", "issueDate announcementDate", "issueDate auctionDate")
    held = latest.selectExpr("timestamp'2024-02-10' version", "*")
    matched = auc.upcoming_to_auctioned_match(upcoming, held, latest).collect()
    assert sorted((r.cusip, r.first_upcoming_version, r.last_upcoming_version, r.offeringAmount, r.high_yield)
                  for r in matched) == [("A", v1, v2, "8", 4.5), ("C", v1, v1, "5", None)]
    assert table(auc.current_upcoming_calendar(upcoming), "cusip", "offeringAmount") == [("A", "8")]
