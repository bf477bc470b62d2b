"""Approximate aggregates against exact brute-force answers computed in DuckDB."""

from __future__ import annotations

import math

import duckdb

from quantlake.operators import bars
from quantlake.operators import microstructure as micro
from quantlake.plans import ticks


def exact(folder, sql):
    con = duckdb.connect()
    for t in ("tick_trades", "tick_quotes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def rank_ok(sorted_values, value, q, n):
    """True if ``value`` occurs with a rank within 1% of n of the exact rank ceil(q * n)."""
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_trade_size_quantiles(spark, tables_mid):
    got = {r["symbol"]: r for r in ticks.approx_trade_size_quantiles(spark, tables_mid).collect()}
    values = {}
    for symbol, volume in exact(tables_mid, "SELECT symbol, volume FROM tick_trades WHERE volume IS NOT NULL"):
        values.setdefault(symbol, []).append(volume)
    assert set(got) == set(values)
    for symbol, vols in values.items():
        vols.sort()
        r = got[symbol]
        assert r["n"] == len(vols)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert rank_ok(vols, r[col], q, len(vols)), (symbol, col)


def test_spread_quantiles(spark, tables_mid):
    got = {(r["symbol"], r["session_date"]): r for r in ticks.approx_spread_quantiles(spark, tables_mid).collect()}
    values = {}
    for s, d, spread in exact(tables_mid, "SELECT symbol, session_date, ask_price - bid_price FROM tick_quotes "
                                          "WHERE bid_price IS NOT NULL AND ask_price IS NOT NULL"):
        values.setdefault((s, d), []).append(spread)
    assert set(got) == set(values)
    for key, spreads in values.items():
        spreads.sort()
        assert got[key]["n"] == len(spreads)
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            assert rank_ok(spreads, got[key][col], q, len(spreads)), (key, col)


def test_distinct_price_levels(spark, tables_mid):
    got = {(r["symbol"], r["session_date"]): r for r in ticks.approx_distinct_price_levels(spark, tables_mid).collect()}
    truth = exact(tables_mid, "SELECT symbol, session_date, count(DISTINCT price), count(*) FROM tick_trades GROUP BY 1, 2")
    assert len(got) == len(truth)
    for s, d, levels, n in truth:
        r = got[(s, d)]
        assert r["n_trades"] == n
        assert abs(r["n_levels"] - levels) <= 0.05 * levels


def test_vwap_dispersion_matches_a_two_pass_computation(spark, tables_mid):
    """Brute force: VWAP first, then the weighted squared deviations, bar by bar in Python."""
    import datetime as dt
    from collections import defaultdict

    got = {(r["symbol"], r["session_date"], r["bar"]): r
           for r in ticks.vwap_dispersion_bars(spark, tables_mid).collect()}
    groups = defaultdict(list)
    for s, d, t, p, v in exact(tables_mid, "SELECT symbol, session_date, time, price, volume FROM tick_trades "
                                           "WHERE price IS NOT NULL AND volume IS NOT NULL"):
        hh, mm, rest = t.split(":")
        offset = (int(hh) * 3600 + int(mm) * 60 + float(rest)) // 300
        bar = dt.datetime.combine(d, dt.time()) + dt.timedelta(seconds=300 * (offset + 1))
        groups[(s, d, bar)].append((p, v))
    assert set(got) == set(groups)
    for key, rows in groups.items():
        volume = sum(v for _, v in rows)
        r = got[key]
        assert r["volume"] == volume and r["n_trd"] == len(rows)
        if volume == 0:
            assert r["vwap"] is None and r["vwap_std"] is None
            continue
        vwap = sum(p * v for p, v in rows) / volume
        std = (sum(v * (p - vwap) ** 2 for p, v in rows) / volume) ** 0.5
        assert abs(r["vwap"] - vwap) <= 1e-9 * abs(vwap)
        assert abs(r["vwap_std"] - std) <= 1e-6 * max(abs(vwap), 1.0) ** 0.5 + 1e-9


def test_vwap_lies_between_low_and_high(spark, tables_mid):
    outside = bars.trade_bars(ticks.trades(spark, tables_mid)).where("vwap < low or vwap > high")
    assert outside.count() == 0


def test_one_price_has_no_dispersion(spark, tables_small):
    found = micro.vwap_dispersion_bars(ticks.trades(spark, tables_small))
    single = (bars.sparse_trade_bars(ticks.trades(spark, tables_small).where("price is not null and volume > 0"))
              .where("low = high").select("symbol", "session_date", "bar"))
    joined = found.join(single, ["symbol", "session_date", "bar"]).where("volume > 0")
    assert joined.count() > 0 and joined.where("vwap_std <> 0").count() == 0


def test_distinct_prices_of_thousands_of_small_groups(spark):
    trades = spark.range(5000 * 15).selectExpr("cast(id % 5000 as string) as symbol", "date'2025-03-03' as session_date",
                                               "10 + floor(id / 5000) * 0.01D as price")
    assert micro.approx_distinct_price_levels(trades).where("n_levels <> 15 or n_trades <> 15").count() == 0
