"""Both auction tables appear together, once, whatever happens to their writers."""

from __future__ import annotations
from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from quantlake.plans.auctions import payloads, run_auction_store


def unreadable(folder: str) -> None:
    """Puts a made-up file that is no Parquet into ``folder``; whoever opens it fails."""
    Path(folder).mkdir(parents=True)
    Path(folder, "part-0.parquet").write_text("made up for the test")


def test_new_runs_are_stored_without_reading_other_days(spark, tables_mid, scratch):
    landed, store = payloads(spark, tables_mid), f"{scratch}/store"
    for number, version in enumerate(sorted(r[0] for r in landed.select("version").distinct().collect())):
        landed.where(F.col("version") == version).write.parquet(f"{scratch}/{number}")
        log = run_auction_store(spark, f"{scratch}/{number}", store, f"{scratch}/log").collect()
        if not number:
            for name in ("auctioned", "upcoming"):
                unreadable(f"{store}/{name}/version_date=1999-01-01")
    again = run_auction_store(spark, f"{scratch}/0", store, f"{scratch}/log").collect()
    assert sorted(again) == sorted(log) and len(log) == number + 1
    assert max(r.total_auctioned for r in log) == sum(r.n_auctioned for r in log) > 0
