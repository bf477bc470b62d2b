"""Futures jobs over ``fut_contracts`` and ``fut_prices``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.operators import backtests
from quantlake.operators import futures as fut
from quantlake.session import checkpointed, work_dir
from quantlake.sources.tables import read_fut_contracts, read_fut_prices, table_path


def contracts_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_fut_contracts(spark, table_path(folder, "fut_contracts"))


def prices_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_fut_prices(spark, table_path(folder, "fut_prices"))


def panel(spark: SparkSession, folder: str) -> DataFrame:
    return fut.contract_panel(contracts_table(spark, folder), prices_table(spark, folder))


def contract_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts joined to their daily prices."""
    return panel(spark, folder)


def front_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest-expiring contract per product and date."""
    return fut.front_contract(panel(spark, folder))


def drop_expiry_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Front rows within 1.5 sample deviations of the product's mean days-to-expiry."""
    return fut.drop_expiry_outliers(fut.front_contract(panel(spark, folder)))


def front_gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Days-to-expiry statistics of the front contract per product."""
    return fut.front_gap_stats(fut.front_contract(panel(spark, folder)))


def rank_by_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-expiry labels c1..c3."""
    return fut.rank_by_expiry(panel(spark, folder))


def rank_by_open_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Open-interest labels v1..v3."""
    return fut.rank_by_open_interest(panel(spark, folder))


def series_panel_by_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-filled date-by-series panel of the nearest-expiry labels."""
    return fut.series_panel(fut.rank_by_expiry(panel(spark, folder)))


def series_panel_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-filled date-by-series panel of the open-interest labels."""
    return fut.series_panel(fut.rank_by_open_interest(panel(spark, folder)))


def series_panel_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Wide form of the nearest-expiry panel."""
    return fut.series_panel_wide(series_panel_by_expiry(spark, folder))


def roll_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Roll and pre-roll flags of the nearest-expiry series."""
    return fut.roll_calendar(series_panel_by_expiry(spark, folder))


def back_adjust(spark: SparkSession, folder: str) -> DataFrame:
    """Back-adjusted nearest-expiry series with ratios and factors."""
    return fut.back_adjust(roll_calendar(spark, folder))


def continuous_by_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous nearest-expiry series c1..c3 of every product."""
    return fut.continuous_by_expiry(panel(spark, folder))


def continuous_by_expiry_unfiltered(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-expiry series without the outlier filter."""
    return fut.continuous_by_expiry(panel(spark, folder), max_z=None)


def continuous_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous most-active series v1..v3 of every product."""
    return fut.continuous_by_activity(panel(spark, folder))


def both_methods(spark: SparkSession, folder: str) -> DataFrame:
    p = panel(spark, folder)
    return fut.with_method(fut.continuous_by_expiry(p), fut.continuous_by_activity(p))


def calendar_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Daily c2 - c1 spread per product."""
    return fut.calendar_spread(continuous_by_expiry(spark, folder))


def roll_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Annualised log carry between c1 and c2 per product and date."""
    p = panel(spark, folder)
    return fut.roll_yield(fut.continuous_by_expiry(p), p)


def rolling_futures_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and cumulative profit of holding and rolling each continuous series."""
    return fut.rolling_pnl(both_methods(spark, folder), panel(spark, folder), contracts_table(spark, folder))


def trend_following_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Following each continuous series' trend of the past month, against always holding it."""
    return backtests.trend_following(rolling_futures_pnl(spark, folder))


def futures_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Value at risk and shortfall of books of continuous futures, and what each product adds."""
    return backtests.risk_report(checkpointed(spark, rolling_futures_pnl(spark, folder)))


def adjusted_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Daily returns of both continuous series kinds."""
    return fut.adjusted_returns(both_methods(spark, folder))


def roll_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Contract changes of both continuous series kinds."""
    return fut.roll_schedule(both_methods(spark, folder))


def open_interest_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of open interest held by the most active contract."""
    return fut.open_interest_share(panel(spark, folder))


def contract_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trading life of every contract in the panel."""
    return fut.contract_activity_summary(panel(spark, folder))


def panel_unmatched_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price rows dropped because their contract is not in the reference table."""
    return fut.panel_unmatched_prices(contracts_table(spark, folder), prices_table(spark, folder))


def run_continuous_futures(spark: SparkSession, contracts_path: str, prices_path: str, out: str, n: int = 3,
                           product: str | None = None, method: str | None = None, max_z: float | None = 1.5,
                           fmt: str = "parquet") -> DataFrame:
    """Builds ``n`` continuous series per product and writes them.

    ``product`` and ``method`` (``expiry`` or ``activity``) narrow the run; by default
    all products and both methods are built. ``max_z`` limits the nearest-expiry dates,
    ``None`` keeps all. ``fmt`` is ``parquet`` or ``csv``; CSV files need only the columns
    ``fut_code``, ``ts_code``, ``delist_date`` and ``ts_code``, ``trade_date``, ``close``, ``oi``.

    Output is partitioned by ``fut_code`` with dynamic partition overwrite:
    a roll rescales a product's whole history, so each run rebuilds and
    replaces every product it sees and leaves other products untouched.
    Returns the stored rows, those of ``product`` if one is given.
    """
    if method not in (None, "expiry", "activity"):
        raise ValueError("method must be 'expiry' or 'activity'")
    contracts = read_fut_contracts(spark, contracts_path, fmt)
    if product is not None:
        contracts = contracts.where(F.col("fut_code") == product)
    p = checkpointed(spark, fut.contract_panel(contracts, read_fut_prices(spark, prices_path, fmt)))
    both = fut.with_method(fut.continuous_by_expiry(p, n, max_z), fut.continuous_by_activity(p, n))
    if method is not None:
        both = both.where(F.col("method") == method)
    (both.hint("rebalance", "fut_code").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("fut_code").parquet(out))
    stored = spark.read.schema(both.schema).parquet(out).select(*both.columns)
    return stored if product is None else stored.where(F.col("fut_code") == product)


def continuous_futures_run(spark: SparkSession, folder: str) -> DataFrame:
    """Reads contracts and prices, writes both series kinds, returns the stored rows."""
    return run_continuous_futures(spark, table_path(folder, "fut_contracts"),
                                  table_path(folder, "fut_prices"),
                                  f"{work_dir(spark, 'continuous_futures_run')}/series")
