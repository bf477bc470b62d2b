"""Plan shape: no Python evaluation, no nested-loop joins, filters and columns reach the scan."""

from __future__ import annotations

import re

import pytest

from quantlake.plans import auctions, futures, ticks

KEYED = [
    (ticks, "trade_bars"), (ticks, "quote_bars"), (ticks, "tick_bars"), (ticks, "classify_trades"),
    (ticks, "classify_trades_carry_quotes"), (ticks, "liquidity_flow"), (ticks, "merge_tape"),
    (ticks, "trade_quote_asof"), (ticks, "session_volume_profile"), (futures, "continuous_by_expiry"),
    (futures, "continuous_by_activity"), (futures, "roll_schedule"), (auctions, "auction_validation_gate"),
    (auctions, "parse_auctions"),
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", KEYED)
def test_no_python_or_nested_loops(spark, tables_small, module, name):
    text = plan_text(getattr(module, name)(spark, tables_small))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans a {node}"


def test_tick_windows_are_partitioned_by_slice(spark, tables_small):
    text = plan_text(ticks.classify_trades(spark, tables_small))
    assert "Window" in text and "_slice" in text


def test_columns_are_pruned_at_the_scan(spark, tables_small):
    text = plan_text(ticks.top_symbols_by_volume(spark, tables_small))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scan and "price" not in scan[0] and "ReadSchema: struct<symbol:string,session_date:date,volume:bigint>" in scan[0]


def test_product_filter_reaches_the_scan(spark, tables_small):
    from pyspark.sql import functions as F
    df = futures.panel(spark, tables_small).where(F.col("fut_code") == "XYZ")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(fut_code), EqualTo(fut_code,XYZ)" in text


def exchange_children(plan: str) -> list[str]:
    """For each hash exchange keyed on the slice, the operator directly beneath it."""
    lines = plan.splitlines()
    children = []
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line and "_slice" in line and i + 1 < len(lines):
            child = re.sub(r"^[\s:+\-]*(\*\(\d+\)\s*)?", "", lines[i + 1])
            children.append(re.match(r"[A-Za-z]*", child).group(0))
    return children


@pytest.mark.parametrize("name", ["classify_trades", "classify_trades_carry_quotes", "merge_tape",
                                  "trade_quote_asof"])
def test_raw_tape_is_shuffled_once(spark, tables_small, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(getattr(ticks, name)(spark, tables_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    children = exchange_children(plan)
    assert children.count("Union") == 1, children
    assert all(c == "Union" or "Aggregate" in c for c in children), children
