"""Input formats: CSV ticks and landed response files read like the Parquet tables."""

from __future__ import annotations

from quantlake.operators import auctions as auc
from quantlake.operators.ticks import load_trade_ticks
from quantlake.plans import auctions as aplans
from quantlake.plans import ticks as tplans
from quantlake.sources.tables import land_responses, read_landed_responses, read_trade_ticks


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_trade_ticks_from_csv(spark, tables_small, scratch):
    raw = spark.read.parquet(f"{tables_small}/tick_trades.parquet")
    raw.write.option("header", True).csv(f"{scratch}/csv")
    from_csv = load_trade_ticks(read_trade_ticks(spark, f"{scratch}/csv", fmt="csv"))
    assert rows(from_csv) == rows(tplans.trades(spark, tables_small))


def test_landed_files_parse_like_the_table(spark, tables_small, scratch):
    table = aplans.payloads(spark, tables_small)
    land_responses(table, f"{scratch}/landing")
    landed = read_landed_responses(spark, f"{scratch}/landing")
    assert rows(auc.parse_auctions(landed)) == rows(auc.parse_auctions(table))


def test_whole_payload_blob(spark, tables_small):
    table = aplans.payloads(spark, tables_small)
    parsed = auc.parse_auctions(table, blob="payload").select("feed", "requested_type", "blob").distinct()
    bodies = auc.distinct_payloads(table).where("body LIKE '[%'").select("feed", "requested_type", "body")
    assert parsed.join(bodies, (parsed.blob == bodies.body)).count() == parsed.count()


def test_command_line_runs_a_job(spark, tables_small, scratch):
    from quantlake.__main__ import jobs, main
    assert {"trade_bars", "liquidity_flow", "continuous_by_expiry", "ingest_auctions"} <= set(jobs())
    main(["session_bars", "--tables", tables_small, "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() == tplans.session_bars(spark, tables_small).count()


def test_single_instrument_csv_without_keys(spark, scratch):
    from quantlake.operators.bars import trade_bars
    from quantlake.operators.ticks import load_ticks
    path = f"{scratch}/trade.csv"
    with open(path, "w") as fh:
        fh.write("time,price,volume\n09:30:00.000,10.0,5\n09:31:00.5,11.0,5\n09:36:00.000000,12.0,1\n")
    raw = spark.read.option("header", True).schema("time string, price double, volume long").csv(path)
    ticks = load_ticks(raw, "trade", session_date="2024-03-04", symbol="ABC")
    rows = sorted(tuple(r) for r in ticks.select("seq", "price").collect())
    assert [r[1] for r in rows] == [10.0, 11.0, 12.0]
    bars = {r["bar"].strftime("%H:%M"): r for r in trade_bars(ticks).collect()}
    assert bars["09:35"]["vwap"] == 10.5 and bars["09:40"]["close"] == 12.0
