"""Hand-worked futures cases: rolls, back adjustment, nearest expiry and most active."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quantlake.operators import futures as fut
from quantlake.sources.schemas import FUT_CONTRACTS, FUT_PRICES

PANEL_SCHEMA = ("ts_code string, trade_date date, fut_code string, list_date date, delist_date date, "
                "open double, high double, low double, close double, settle double, vol bigint, oi bigint")


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def panel(spark, rows):
    """rows: (ts_code, trade_date, delist_date, close, oi)."""
    return spark.createDataFrame(
        [(c, d, "XYZ", None, e, None, None, None, p, None, None, oi) for c, d, e, p, oi in rows],
        PANEL_SCHEMA)


def test_roll_flags_and_back_adjustment(spark):
    series = spark.createDataFrame(
        [("XYZ", day(i), "c1", code, px) for i, (code, px) in
         enumerate([("A", 100.0), ("A", 110.0), ("B", 120.0), ("B", 126.0), ("C", 130.0)])],
        "fut_code string, trade_date date, series string, ts_code string, px double")
    rows = fut.back_adjust(fut.roll_calendar(series)).orderBy("trade_date").collect()
    assert [r["is_roll"] for r in rows] == [True, False, True, False, True]
    assert [r["ratio"] for r in rows][1] == pytest.approx(1.1)
    assert [r["ratio"] for r in rows][3] == pytest.approx(1.05)
    assert [r["ratio"] is None for r in rows] == [True, False, True, False, True]
    assert [r["factor"] for r in rows] == pytest.approx([1.155, 1.155, 1.05, 1.05, 1.0])
    assert [r["px_adj"] for r in rows] == pytest.approx([115.5, 127.05, 126.0, 132.3, 130.0])


def test_pre_roll_flags_follow_the_next_row(spark):
    series = spark.createDataFrame(
        [("XYZ", day(i), "c2", code, px) for i, (code, px) in
         enumerate([(None, None), ("A", 10.0), ("A", 10.0), ("B", 0.0), ("C", 5.0)])],
        "fut_code string, trade_date date, series string, ts_code string, px double")
    rows = fut.back_adjust(fut.roll_calendar(series)).orderBy("trade_date").collect()
    assert [r["is_roll"] for r in rows] == [True, True, False, True, True]
    assert [r["ratio"] for r in rows] == [None, None, 1.0, 0.0, None]
    assert rows[0]["px_adj"] is None and rows[-1]["factor"] == 1.0


def test_zero_previous_price_gives_no_ratio(spark):
    series = spark.createDataFrame(
        [("XYZ", day(i), "c1", code, px) for i, (code, px) in
         enumerate([("A", 0.0), ("A", 4.0), ("B", 5.0)])],
        "fut_code string, trade_date date, series string, ts_code string, px double")
    rows = fut.back_adjust(fut.roll_calendar(series)).orderBy("trade_date").collect()
    assert [r["ratio"] for r in rows] == [None, None, None]
    assert [r["px_adj"] for r in rows] == [0.0, 4.0, 5.0]


def test_outlier_filter(spark):
    gaps = [90, 10, 9, 8, 7]
    front = spark.createDataFrame([("XYZ", day(i), f"K{i}", g) for i, g in enumerate(gaps)],
                                  "fut_code string, trade_date date, ts_code string, gap_days int")
    kept = {r["gap_days"]: r["zscore"] for r in fut.drop_expiry_outliers(front).collect()}
    assert sorted(kept) == [7, 8, 9, 10]
    stats = fut.front_gap_stats(front).collect()[0]
    assert stats["mean_gap"] == pytest.approx(24.8)
    assert stats["sd_gap"] == pytest.approx(36.465, abs=1e-3)
    assert stats["n_kept"] == 4


def test_outlier_filter_drops_both_ends_of_a_cycle(spark):
    front = spark.createDataFrame([("XYZ", day(i), "K", g) for i, g in enumerate(range(30))],
                                  "fut_code string, trade_date date, ts_code string, gap_days int")
    kept = sorted(r["gap_days"] for r in fut.drop_expiry_outliers(front).collect())
    assert kept == list(range(2, 28))


def test_one_date_keeps_nothing(spark):
    front = spark.createDataFrame([("XYZ", day(0), "K", 5)],
                                  "fut_code string, trade_date date, ts_code string, gap_days int")
    assert fut.drop_expiry_outliers(front).count() == 0


def test_rank_by_expiry_month_offsets(spark):
    d = day(0)
    p = panel(spark, [("DEC24", d, dt.date(2024, 12, 15), 1.0, 1), ("JAN25", d, dt.date(2025, 1, 15), 2.0, 1),
                      ("MAR25", d, dt.date(2025, 3, 15), 3.0, 1)])
    got = {r["series"]: r["ts_code"] for r in fut.rank_by_expiry(p, max_z=None).collect()}
    assert got == {"c1": "DEC24", "c2": "JAN25"}
    p2 = p.unionByName(panel(spark, [("JAN26", d, dt.date(2026, 1, 15), 4.0, 1)]))
    got2 = {r["series"]: r["ts_code"] for r in fut.rank_by_expiry(p2, max_z=None).collect()}
    assert got2 == {"c1": "DEC24", "c2": "JAN25"}


def test_rank_by_open_interest(spark):
    jan, may, sep = dt.date(2024, 1, 15), dt.date(2024, 5, 15), dt.date(2024, 9, 15)
    p = panel(spark, [("JAN", day(0), jan, 1.0, 900), ("MAY", day(0), may, 1.0, 500), ("SEP", day(0), sep, 1.0, 300),
                      ("JAN", day(1), jan, 1.0, 500), ("MAY", day(1), may, 1.0, 900), ("SEP", day(1), sep, 1.0, 300)])
    got = {(r["trade_date"], r["series"]): r["ts_code"] for r in fut.rank_by_open_interest(p).collect()}
    assert got == {(day(0), "v1"): "JAN", (day(0), "v2"): "MAY", (day(0), "v3"): "SEP",
                   (day(1), "v1"): "MAY", (day(1), "v2"): "SEP"}


def test_open_interest_ties_and_nulls(spark):
    e1, e2 = dt.date(2024, 3, 15), dt.date(2024, 6, 15)
    p = panel(spark, [("B", day(0), e1, 1.0, 100), ("A", day(0), e1, 1.0, 100), ("C", day(0), e2, 1.0, None)])
    got = {r["series"]: r["ts_code"] for r in fut.rank_by_open_interest(p).collect()}
    assert got == {"v1": "A", "v2": "B"}


def test_series_panel_fills_forward_and_leaves_leading_gaps(spark):
    ranked = spark.createDataFrame(
        [("XYZ", day(0), "c1", "A", None, 1.0), ("XYZ", day(1), "c1", "A", None, None),
         ("XYZ", day(1), "c2", "B", None, 5.0), ("XYZ", day(2), "c1", "A", None, 3.0)],
        "fut_code string, trade_date date, series string, ts_code string, delist_date date, close double")
    got = {(r["trade_date"], r["series"]): (r["ts_code"], r["px"]) for r in fut.series_panel(ranked).collect()}
    assert got == {(day(0), "c1"): ("A", 1.0), (day(1), "c1"): ("A", 1.0), (day(2), "c1"): ("A", 3.0),
                   (day(0), "c2"): (None, None), (day(1), "c2"): ("B", 5.0), (day(2), "c2"): ("B", 5.0)}
    wide = fut.series_panel_wide(fut.series_panel(ranked)).where(F.col("trade_date") == day(2)).collect()[0]
    assert (wide["c1"], wide["c2"], wide["c3"], wide["c2_code"]) == (3.0, 5.0, None, "B")


def test_contract_panel_parses_dates_and_drops_copies(spark):
    contracts = spark.createDataFrame([("A", "XYZ", "X", "n", 10, 20230101, 20240315),
                                       ("B", "XYZ", "X", "n", 10, None, 20240230)], FUT_CONTRACTS)
    prices = spark.createDataFrame([("A", 20240102, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1)] * 2
                                   + [("B", 20240102, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1),
                                      ("Z", 20240102, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1)], FUT_PRICES)
    rows = {r["ts_code"]: r for r in fut.contract_panel(contracts, prices).collect()}
    assert sorted(rows) == ["A", "B"]
    assert rows["A"]["delist_date"] == dt.date(2024, 3, 15) and rows["A"]["trade_date"] == dt.date(2024, 1, 2)
    assert rows["B"]["delist_date"] is None and rows["B"]["list_date"] is None
    missing = fut.panel_unmatched_prices(contracts, prices).collect()
    assert [(r["ts_code"], r["n_rows"]) for r in missing] == [("Z", 1)]
