"""CSV files read by their own headers, with lines in order however files are split."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quantlake.plans import ticks as tplans
from quantlake.session import checkpointed
from quantlake.sources.csv_files import read_csv_files
from quantlake.sources.tables import read_quote_ticks, read_tick_files


def put(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_each_file_is_read_by_its_own_header(spark, scratch):
    put(f"{scratch}/in/a.csv", "time,price,volume\n09:30:00.1,10.5,5\n09:30:00.2,,7.0\n")
    put(f"{scratch}/in/b.csv", "﻿volume, note ,price,time\r\n\r\n3,\"x, \"\"y\"\"\",9.25,10:00:00.0\r\n")
    put(f"{scratch}/in/c.csv", "time,volume\n11:00:00.0,1\n")
    put(f"{scratch}/in/d.csv", "time,price\n")
    put(f"{scratch}/in/e.csv", "")
    found = read_csv_files(spark, f"{scratch}/in", ["price", "time", "note", "volume", "cond"])
    assert found.columns == ["price", "time", "note", "volume", "_file", "_line"]
    assert rows(found.drop("_file", "_line")) == sorted([
        ("10.5", "09:30:00.1", None, "5"), (None, "09:30:00.2", None, "7.0"), ("9.25", "10:00:00.0", 'x, "y"', "3"),
        (None, "11:00:00.0", None, "1")], key=repr)
    typed = read_tick_files(spark, f"{scratch}/in", "trade", files=found.select(
        F.col("_file").alias("path"), F.lit("007").alias("symbol"), F.lit("2025-03-03").cast("date").alias("session_date")).distinct())
    assert sorted((r.volume, r.price or 0) for r in typed.collect()) == [(1, 0), (3, 9.25), (5, 10.5), (7, 0)]
    assert {r.symbol for r in typed.collect()} == {"007"}


def test_quote_files_of_different_column_orders_keep_their_values(spark, scratch):
    put(f"{scratch}/in/a.csv", "symbol,time,bid_price,bid_size\nA,09:30:00.0,1.5,10\n")
    put(f"{scratch}/in/b.csv", "bid_size,bid_price,time,symbol\n20,2.5,09:31:00.0,B\n")
    found = read_quote_ticks(spark, f"{scratch}/in", fmt="csv")
    assert rows(found.select("symbol", "time", "bid_price", "bid_size")) == [("A", "09:30:00.0", 1.5, 10), ("B", "09:31:00.0", 2.5, 20)]


def test_lines_keep_their_order_when_files_are_split(spark, scratch):
    for name in "ab":
        put(f"{scratch}/in/{name}.csv", "n,pad\n" + "".join(f"{i},{'x' * (i % 37)}\n" for i in range(4000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        found = read_csv_files(spark, f"{scratch}/in", ["n"])
        assert found.rdd.getNumPartitions() > 1
        lines = found.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    for file in {r["_file"] for r in lines}:
        own = sorted((r["_line"], int(r["n"])) for r in lines if r["_file"] == file)
        assert [n for _, n in own] == list(range(4000))
        assert len({line for line, _ in own}) == 4000


@pytest.mark.parametrize("order", [1, -1])
def test_plain_files_give_the_same_analysis_as_the_tables(spark, tables_small, scratch, order):
    """Files in folders per symbol and session, with columns in either order and one more of them."""
    names = spark.read.parquet(f"{tables_small}/tick_trades.parquet").select("symbol").distinct().orderBy("symbol").limit(2)
    tables = f"{scratch}/tables"
    for kind, columns in (("trades", ["time", "price", "volume"]), ("quotes", ["time", "bid_price", "bid_size", "ask_price", "ask_size"])):
        table = spark.read.parquet(f"{tables_small}/tick_{kind}.parquet").join(names, "symbol", "left_semi")
        table.write.parquet(f"{tables}/tick_{kind}.parquet")
        for (symbol, day), own in table.toPandas().sort_values("seq").groupby(["symbol", "session_date"]):
            own = own.assign(other="x")[[*columns, "other"][::order]]
            put(f"{scratch}/{kind}/symbol={symbol}/session_date={day}/ticks.csv", own.to_csv(index=False))
    flow = tplans.run_tick_files(spark, f"{scratch}/trades", f"{scratch}/quotes", f"{scratch}/bars", f"{scratch}/flow")
    want = tplans.liquidity_flow(spark, tables)
    assert flow.columns == want.columns and rows(flow) == rows(want)
    bars = tplans.tick_bars(spark, tables)
    assert rows(spark.read.schema(bars.schema).parquet(f"{scratch}/bars").select(*bars.columns)) == rows(bars)


def test_lines_stay_where_they_are_read(spark, scratch):
    put(f"{scratch}/in/a.csv", "time,price,volume\n09:30:00.1,10.5,5\n")
    told = checkpointed(spark, read_csv_files(spark, f"{scratch}/in", ["time"]).select(
        F.col("_file").alias("path"), F.lit("A").alias("symbol"), F.lit("2025-03-03").cast("date").alias("session_date")))
    found = read_tick_files(spark, f"{scratch}/in", "trade", files=told)
    assert found.count() == 1
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
