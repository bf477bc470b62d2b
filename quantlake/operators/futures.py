"""Continuous futures series from contract reference data and daily prices.

A product's contracts are ranked every trading day, either by nearest expiry
(``c1`` is the front contract, ``c2`` and ``c3`` the contracts one and two
expiry months later) or by open interest (``v1`` is the most active, each
later label the most active contract expiring no earlier than the previous
label). The labels form a dense date-by-series panel, forward-filled, from
which roll days and back-adjusted prices follow.

All products run at once. Every window is partitioned by product and either
trading day or series, except that ranking by expiry looks at a product's whole
history: it needs the usual distance to expiry, and so each table is read only once. The contract table is a
dimension joined by ``ts_code``; Spark broadcasts it when its measured size
is under the broadcast threshold and otherwise falls back to a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions.safe import ratio as safe_ratio
from quantlake.functions.safe import simple_return, yyyymmdd_date

SERIES_KEYS = ("fut_code", "series")
CONTINUOUS_COLUMNS = ["fut_code", "series", "trade_date", "ts_code", "px", "px_adj", "is_roll"]


def contract_panel(contracts: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily prices joined to their contract, dates parsed from ``yyyyMMdd`` integers.

    Identical repeated price rows appear once; price rows whose contract is
    not in the reference table are dropped.
    """
    ref = contracts.select("ts_code", "fut_code",
                           yyyymmdd_date(F.col("list_date")).alias("list_date"),
                           yyyymmdd_date(F.col("delist_date")).alias("delist_date"))
    daily = prices.dropDuplicates(["ts_code", "trade_date"]).select(
        "ts_code", yyyymmdd_date(F.col("trade_date")).alias("trade_date"),
        "open", "high", "low", "close", "settle", "vol", "oi")
    return daily.join(ref, "ts_code", "inner").select(
        "ts_code", "trade_date", "fut_code", "list_date", "delist_date",
        "open", "high", "low", "close", "settle", "vol", "oi")


def front_contract(panel: DataFrame) -> DataFrame:
    """Per product and date, the contract with the earliest expiry (then smallest id).

    Whether it is still unexpired is not checked, and a NULL close does not
    disqualify it.
    """
    best = F.min(F.struct(F.col("delist_date").isNull().alias("_no_expiry"), "delist_date",
                          "ts_code", "close")).alias("_front")
    return (panel.groupBy("fut_code", "trade_date").agg(best)
            .select("fut_code", "trade_date", "_front.ts_code", "_front.delist_date",
                    "_front.close",
                    F.datediff(F.col("_front.delist_date"), F.col("trade_date")).alias("gap_days")))


def _scored(front: DataFrame) -> DataFrame:
    """Front rows with the z-score of their days-to-expiry within the product."""
    product = Window.partitionBy("fut_code")
    mean = F.avg("gap_days").over(product)
    sd = F.stddev_samp("gap_days").over(product)
    return (front.withColumn("_mean", mean).withColumn("_sd", sd)
            .withColumn("zscore", safe_ratio(F.abs(F.col("gap_days") - F.col("_mean")), F.col("_sd"))))


def drop_expiry_outliers(front: DataFrame, max_z: float = 1.5) -> DataFrame:
    """Front rows whose days-to-expiry lies within ``max_z`` sample deviations of the mean.

    The filter is two-sided over the product's whole history, so it can drop
    ordinary days next to each expiry as well as far-off early contracts. A
    product with one date or zero deviation keeps no dates.
    """
    return (_scored(front).where(F.col("zscore") <= F.lit(max_z))
            .select("fut_code", "trade_date", "ts_code", "gap_days", "zscore"))


def front_gap_stats(front: DataFrame, max_z: float = 1.5) -> DataFrame:
    """Per product: front-contract date count, gap mean, deviation, maximum and kept dates."""
    return _scored(front).groupBy("fut_code").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.avg("gap_days").alias("mean_gap"),
        F.stddev_samp("gap_days").alias("sd_gap"),
        F.max("gap_days").alias("max_gap"),
        F.count(F.when(F.col("zscore") <= F.lit(max_z), F.lit(1))).alias("n_kept"))


def rank_by_expiry(panel: DataFrame, n: int = 3, max_z: float | None = 1.5) -> DataFrame:
    """Labels ``c1``..``cn`` per product and date by expiry-month offset from the front.

    The front contract is ``c1``; another contract of that day gets
    ``c{k+1}`` when its expiry month is ``k`` months after the front's,
    counted modulo 12 and ignoring the year, for ``1 <= k < n``. A month with
    no contract leaves its label absent; when several contracts share a label
    the earliest ``(delist_date, ts_code)`` keeps it. With ``max_z`` set, only
    dates kept by :func:`drop_expiry_outliers` are labelled.
    """
    product, day = Window.partitionBy("fut_code"), Window.partitionBy("fut_code", "trade_date")
    # Placed by product once, which serves every later window and aggregate as well.
    rows = panel.select("fut_code", "trade_date", "ts_code", "delist_date", "close").repartition("fut_code")
    front = F.min(F.struct(F.col("delist_date").isNull().alias("no_expiry"), "delist_date", "ts_code")).over(day)
    rows = rows.withColumn("_front", front)
    is_front = F.col("ts_code") == F.col("_front.ts_code")
    if max_z is not None:
        gap = F.datediff("_front.delist_date", "trade_date")
        once = F.when(is_front, gap)  # each date counts once
        zscore = safe_ratio(F.abs(gap - F.avg(once).over(product)), F.stddev_samp(once).over(product))
        rows = rows.withColumn("_z", zscore).where(F.col("_z") <= max_z)
    offset = F.pmod(F.month("delist_date") - F.month("_front.delist_date"), F.lit(12))
    series = (F.when(is_front, F.lit("c1"))
              .when((offset >= 1) & (offset < n), F.concat(F.lit("c"), (offset + 1).cast("string"))))
    labelled = rows.withColumn("series", series).where(F.col("series").isNotNull())
    pick = F.min(F.struct("delist_date", "ts_code", "close")).alias("_pick")
    return (labelled.groupBy("fut_code", "trade_date", "series").agg(pick)
            .select("fut_code", "trade_date", "series", "_pick.ts_code", "_pick.delist_date",
                    "_pick.close"))


def rank_by_open_interest(panel: DataFrame, n: int = 3) -> DataFrame:
    """Labels ``v1``..``vn`` per product and date by open interest.

    Contracts are ordered by ``(oi desc, delist_date, ts_code)``; ``v1`` is the
    first and ``v{k+1}`` the first unlabelled contract expiring no earlier
    than ``v{k}``, using that day's rows only. Rows without open interest are
    ignored. The greedy pass needs no loop: a contract is picked exactly when
    its expiry is at least the latest expiry of every contract before it in
    that order, so a running maximum and a row number give the labels.
    """
    rows = panel.where(F.col("oi").isNotNull())
    day = Window.partitionBy("fut_code", "trade_date").orderBy(
        F.col("oi").desc(), F.col("delist_date").asc(), F.col("ts_code").asc())
    floor = F.max("delist_date").over(day.rowsBetween(Window.unboundedPreceding, -1))
    picked = (rows.withColumn("_floor", floor)
              .where(F.col("_floor").isNull() | (F.col("delist_date") >= F.col("_floor"))))
    ranked = picked.withColumn("_k", F.row_number().over(day)).where(F.col("_k") <= n)
    return ranked.select("fut_code", "trade_date",
                         F.concat(F.lit("v"), F.col("_k").cast("string")).alias("series"),
                         "ts_code", "delist_date", "close", "oi")


def series_panel(ranked: DataFrame) -> DataFrame:
    """Dense date-by-series panel of price and contract id, forward-filled.

    The grid of a product is its labelled dates crossed with the labels it
    uses at least once (at most ``n`` of them). ``px`` and ``ts_code`` are
    each carried down from the last earlier non-NULL value without limit;
    leading gaps stay NULL and a NULL close is filled like a missing row.
    """
    cell = F.struct("series", F.struct("ts_code", F.col("close").alias("_close")))
    days = ranked.groupBy("fut_code", "trade_date").agg(F.map_from_entries(F.collect_list(cell)).alias("_cells"))
    used = F.collect_set(F.map_keys("_cells")).over(Window.partitionBy("fut_code"))
    grid = days.withColumn("_labels", F.array_distinct(F.flatten(used))).select(
        "fut_code", "trade_date", "_cells", F.explode("_labels").alias("series"))
    cells = grid.withColumn("_cell", F.try_element_at("_cells", F.col("series"))).select(
        "fut_code", "trade_date", "series", "_cell.ts_code", "_cell._close")
    down = (Window.partitionBy(*SERIES_KEYS).orderBy("trade_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return cells.select("fut_code", "trade_date", "series",
                        F.last("ts_code", ignorenulls=True).over(down).alias("ts_code"),
                        F.last("_close", ignorenulls=True).over(down).alias("px"))


def series_panel_wide(series: DataFrame, labels: Sequence[str] = ("c1", "c2", "c3")) -> DataFrame:
    """One row per product and date with a price and a contract column per label.

    Written as conditional aggregation over the known labels, which is what a
    pivot with fixed values plans to, with the ``_code`` columns alongside.
    """
    prices = [F.max(F.when(F.col("series") == s, F.col("px"))).alias(s) for s in labels]
    codes = [F.max(F.when(F.col("series") == s, F.col("ts_code"))).alias(f"{s}_code")
             for s in labels]
    return series.groupBy("fut_code", "trade_date").agg(*prices, *codes)


def roll_calendar(series: DataFrame) -> DataFrame:
    """Flags roll days and the day before each roll.

    ``is_roll`` is true when the contract differs from the previous row's or
    either is NULL, so the first row of a series is always a roll; since ids
    are forward-filled a gap is not a roll. ``is_pre_roll`` is the next row's
    ``is_roll``, false on the last row.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("trade_date")
    changed = F.coalesce(F.col("ts_code") != F.lag("ts_code").over(w), F.lit(True))
    flagged = series.withColumn("is_roll", changed)
    return flagged.withColumn("is_pre_roll", F.lead("is_roll", 1, False).over(w)).select(
        "fut_code", "trade_date", "series", "ts_code", "px", "is_roll", "is_pre_roll")


def back_adjust(rolls: DataFrame) -> DataFrame:
    """Back-adjusted prices: each price times the product of later pre-roll ratios.

    On a pre-roll day the ratio is ``px(t) / px(t-1)``, the outgoing
    contract's own last daily return (not the gap between the two contracts);
    it is NULL when either price is NULL or the previous one is 0. ``factor``
    multiplies the non-NULL ratios at this and all later rows, 1 if none, and
    is computed as a running product over the series in descending date order.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("trade_date")
    prev = F.lag("px").over(w)
    ratio = F.when(F.col("is_pre_roll") & F.col("px").isNotNull() & F.col("_prev").isNotNull()
                   & (F.col("_prev") != 0), F.col("px") / F.col("_prev"))
    later = (Window.partitionBy(*SERIES_KEYS).orderBy(F.col("trade_date").desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    factor = F.coalesce(F.product("ratio").over(later), F.lit(1.0))
    return (rolls.withColumn("_prev", prev).withColumn("ratio", ratio)
            .withColumn("factor", factor)
            .withColumn("px_adj", F.col("px") * F.col("factor"))
            .select("fut_code", "trade_date", "series", "ts_code", "px", "is_roll", "ratio",
                    "factor", "px_adj"))


def continuous(ranked: DataFrame) -> DataFrame:
    """Series panel, roll flags and back adjustment of a labelled panel."""
    return back_adjust(roll_calendar(series_panel(ranked))).select(*CONTINUOUS_COLUMNS)


def continuous_by_expiry(panel: DataFrame, n: int = 3, max_z: float | None = 1.5) -> DataFrame:
    """Continuous nearest-expiry series ``c1``..``cn`` of every product."""
    return continuous(rank_by_expiry(panel, n, max_z))


def continuous_by_activity(panel: DataFrame, n: int = 3) -> DataFrame:
    """Continuous most-active series ``v1``..``vn`` of every product."""
    return continuous(rank_by_open_interest(panel, n))


def with_method(by_expiry: DataFrame, by_activity: DataFrame) -> DataFrame:
    """Both series kinds in one frame, tagged ``expiry`` and ``activity``."""
    return (by_expiry.select(F.lit("expiry").alias("method"), "*")
            .unionByName(by_activity.select(F.lit("activity").alias("method"), "*")))


def calendar_spread(by_expiry: DataFrame) -> DataFrame:
    """Daily ``c2 - c1`` price spread where both series have a price."""
    c1, c2 = (F.col("series") == "c1"), (F.col("series") == "c2")
    wide = by_expiry.groupBy("fut_code", "trade_date").agg(
        F.max(F.when(c1, F.col("ts_code"))).alias("c1_code"),
        F.max(F.when(c2, F.col("ts_code"))).alias("c2_code"),
        F.max(F.when(c1, F.col("px"))).alias("c1_px"),
        F.max(F.when(c2, F.col("px"))).alias("c2_px"))
    return (wide.where(F.col("c1_px").isNotNull() & F.col("c2_px").isNotNull())
            .withColumn("spread", F.col("c2_px") - F.col("c1_px")))


def roll_yield(by_expiry: DataFrame, panel: DataFrame) -> DataFrame:
    """Annualised carry between the first two nearest-expiry series.

    ``ln(c1_px / c2_px) * 365 / days`` where ``days`` is the number of days
    between the two contracts' expiries, on days where both prices are
    positive and the second contract expires later. Prices are the
    forward-filled series prices, as in :func:`calendar_spread`.
    """
    expiries = panel.select("ts_code", "delist_date").distinct()
    spread = calendar_spread(by_expiry)
    dated = (spread
             .join(expiries.select(F.col("ts_code").alias("c1_code"), F.col("delist_date").alias("_d1")),
                   "c1_code", "left")
             .join(expiries.select(F.col("ts_code").alias("c2_code"), F.col("delist_date").alias("_d2")),
                   "c2_code", "left")
             .withColumn("days_between", F.datediff("_d2", "_d1")))
    valid = (F.col("c1_px") > 0) & (F.col("c2_px") > 0) & (F.col("days_between") > 0)
    return (dated.where(valid)
            .select("fut_code", "trade_date", "c1_code", "c2_code", "days_between",
                    (F.log(F.col("c1_px") / F.col("c2_px")) * F.lit(365.0) / F.col("days_between"))
                    .alias("roll_yield")))


def adjusted_returns(both: DataFrame) -> DataFrame:
    """Daily simple returns of the adjusted and of the raw continuous prices."""
    w = Window.partitionBy("method", *SERIES_KEYS).orderBy("trade_date")
    return both.select("method", "fut_code", "series", "trade_date", "px_adj",
                       simple_return(F.col("px_adj"), F.lag("px_adj").over(w)).alias("ret"),
                       simple_return(F.col("px"), F.lag("px").over(w)).alias("raw_ret"))


def roll_schedule(both: DataFrame) -> DataFrame:
    """Real contract changes: date, outgoing and incoming contract and prices."""
    w = Window.partitionBy("method", *SERIES_KEYS).orderBy("trade_date")
    steps = both.select("method", "fut_code", "series", "trade_date", "is_roll",
                        F.lag("ts_code").over(w).alias("from_code"),
                        F.col("ts_code").alias("to_code"),
                        F.lag("px").over(w).alias("from_px"), F.col("px").alias("to_px"))
    real = (F.col("is_roll") & F.col("from_code").isNotNull()
            & F.coalesce(F.col("from_code") != F.col("to_code"), F.lit(True)))
    return steps.where(real).drop("is_roll")


def open_interest_share(panel: DataFrame) -> DataFrame:
    """Per product and date, the most active contract's share of total open interest."""
    top = F.min(F.when(F.col("oi").isNotNull(),
                       F.struct((-F.col("oi")).alias("_neg_oi"), "delist_date", "ts_code", "oi")))
    day = panel.groupBy("fut_code", "trade_date").agg(
        F.count(F.lit(1)).alias("n_contracts"), F.sum("oi").alias("total_oi"), top.alias("_top"))
    return day.select("fut_code", "trade_date", "n_contracts", "total_oi",
                      F.col("_top.ts_code").alias("top_code"), F.col("_top.oi").alias("top_oi"),
                      safe_ratio(F.col("_top.oi").cast("double"), F.col("total_oi").cast("double"))
                      .alias("share"))


def contract_activity_summary(panel: DataFrame) -> DataFrame:
    """Per contract: first and last date, days traded, peak open interest, total volume.

    The panel holds one row per contract and date, so counting dates counts
    distinct dates without a second aggregation.
    """
    return panel.groupBy("ts_code").agg(
        F.any_value("fut_code").alias("fut_code"),
        F.any_value("delist_date").alias("delist_date"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count("trade_date").alias("n_days"),
        F.max("oi").alias("max_oi"),
        F.sum("vol").alias("total_vol"))


def panel_unmatched_prices(contracts: DataFrame, prices: DataFrame) -> DataFrame:
    """Price rows whose contract is missing from the reference table, per contract id."""
    missing = prices.join(contracts.select("ts_code"), "ts_code", "left_anti")
    day = yyyymmdd_date(F.col("trade_date"))
    return missing.groupBy("ts_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("trade_date").alias("n_dates"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"))


def rolling_pnl(both: DataFrame, panel: DataFrame, contracts: DataFrame) -> DataFrame:
    """Profit of holding one contract of each series and rolling it at the close.

    The contract of a series' previous row is held until this row's date, so both
    prices of a day's profit are its own and the gap to the next contract never
    counts. A price is the last non-NULL close at or before its date. ``cum_pnl``
    counts days without a profit as 0.
    """
    series = ["method", *SERIES_KEYS]
    w = Window.partitionBy(*series).orderBy("trade_date")
    held = both.select(*series, "trade_date", F.lag("ts_code").over(w).alias("held_code"),
                       F.lag("trade_date").over(w).alias("_before"))
    asked = held.where(F.col("held_code").isNotNull()).select(
        *series, "trade_date", F.col("held_code").alias("ts_code"),
        F.explode(F.array("_before", "trade_date")).alias("_date"), F.lit(None).cast("double").alias("_close"))
    closes = panel.select("ts_code", F.col("trade_date").alias("_date"), F.col("close").alias("_close"))
    so_far = Window.partitionBy("ts_code").orderBy("_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    priced = (asked.unionByName(closes, allowMissingColumns=True)
              .withColumn("_px", F.last("_close", ignorenulls=True).over(so_far)).where(F.col("method").isNotNull()))
    now = F.col("_date") == F.col("trade_date")
    prices = priced.groupBy(*series, "trade_date").agg(F.max(F.when(~now, F.col("_px"))).alias("prev_px"),
                                                       F.max(F.when(now, F.col("_px"))).alias("px"))
    multiplier = contracts.select(F.col("ts_code").alias("held_code"), "multiplier")
    daily = (held.drop("_before").join(prices, [*series, "trade_date"], "left").join(multiplier, "held_code", "left")
             .withColumn("pnl", (F.col("px") - F.col("prev_px")) * F.col("multiplier")))
    total = F.sum(F.coalesce("pnl", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(*series, "trade_date", "held_code", "prev_px", "px", "pnl", total.alias("cum_pnl"))
