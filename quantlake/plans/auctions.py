"""Auction jobs over landed feed responses (``auction_payloads``).

The stored tables are append-only Parquet folders partitioned by the date of
``version``. A run is written only after its validation gate passes, and a
``(version, type)`` already stored is skipped, so replaying or rerunning a
run adds nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType, TimestampType

from quantlake.operators import auctions as auc
from quantlake.operators import backtests
from quantlake.session import run_table, work_dir
from quantlake.sources.schemas import AUCTIONED_TABLE, UPCOMING_TABLE
from quantlake.sources.tables import read_auction_closes, read_auction_payloads, read_wi_quotes, table_path

PARTITION = "version_date"
STORE_LOG = StructType([
    StructField("version", TimestampType()), StructField("accepted", BooleanType()),
    StructField("n_auctioned", LongType()), StructField("n_upcoming", LongType()),
    StructField("total_auctioned", LongType()), StructField("total_upcoming", LongType())])


def payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_auction_payloads(spark, table_path(folder, "auction_payloads"))


def read_stored(spark: SparkSession, path: str, schema, dates: tuple | None = None) -> DataFrame | None:
    """A stored table, or ``None`` if nothing has been written to ``path`` yet.

    ``dates``, the first and last run date wanted, leaves all other partitions unread. For a
    single date the others are not even listed.
    """
    one_day = dates and dates[0] == dates[1]
    columns = StructType([*schema.fields, StructField(PARTITION, DateType())])
    try:
        stored = spark.read.schema(columns).parquet(f"{path}/{PARTITION}={dates[0]}" if one_day else path)
        if dates and not one_day:
            stored = stored.where(F.col(PARTITION).between(*dates))
        return stored.select(*schema.names)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def stored_or_empty(spark: SparkSession, path: str, schema, dates: tuple | None = None) -> DataFrame:
    stored = read_stored(spark, path, schema, dates)
    return stored if stored is not None else spark.createDataFrame([], schema)


def append_snapshot(spark: SparkSession, snapshot: DataFrame, path: str, schema, dates: tuple | None = None) -> None:
    """Appends the rows of every ``(version, type)`` not yet stored at ``path``.

    The first append creates the table; stored rows are never changed. ``dates``, the
    first and last run date in ``snapshot``, spares reading the rest of the history.
    """
    rows = auc.new_rows(snapshot, read_stored(spark, path, schema, dates))
    (rows.select(*schema.names).withColumn(PARTITION, F.to_date("version"))
     .write.mode("append").partitionBy(PARTITION).parquet(path))


def append_auction_tables(spark: SparkSession, landed: DataFrame, auctioned_path: str,
                          upcoming_path: str) -> None:
    """Validates every run in ``landed`` and appends the accepted ones to both tables.

    Acceptance is decided per version over both feeds before either table is
    written, and rows of rejected versions are never written. Because each
    version is judged on its own and already stored ``(version, type)`` pairs
    are skipped, offering several runs at once stores the same rows as
    offering them one by one in version order.
    """
    run_date = F.to_date("version")
    dates = tuple(landed.agg(F.min(run_date), F.max(run_date)).first())
    if dates[0] is None:
        return
    auctioned, upcoming = auc.stored_rows(landed)
    append_snapshot(spark, auctioned, auctioned_path, AUCTIONED_TABLE, dates)
    append_snapshot(spark, upcoming, upcoming_path, UPCOMING_TABLE, dates)


def quarantine_rejects(spark: SparkSession, landed: DataFrame, path: str) -> DataFrame:
    """Appends responses that are not JSON arrays to a quarantine table and returns it.

    The table keeps the body for inspection; a payload already quarantined is
    not added twice.
    """
    rejects = auc.payload_rejects(landed).join(
        auc.distinct_payloads(landed).select(*auc.PAYLOAD_KEY, "body"), auc.PAYLOAD_KEY)
    try:
        stored = spark.read.parquet(path)
        rejects = rejects.join(stored.select(*auc.PAYLOAD_KEY), auc.PAYLOAD_KEY, "left_anti")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    rejects.write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*auc.PAYLOAD_KEY, "reason", "n_chars")


def build_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Runs the append job over every landed run into fresh tables and reads them back."""
    out = work_dir(spark, "auction_tables")
    append_auction_tables(spark, payloads(spark, folder), f"{out}/auctioned", f"{out}/upcoming")
    return (stored_or_empty(spark, f"{out}/auctioned", AUCTIONED_TABLE),
            stored_or_empty(spark, f"{out}/upcoming", UPCOMING_TABLE))


def judged_runs(landed: DataFrame) -> list[Row]:
    """Each landed run in order: ``version`` in microseconds, its ``day`` and whether it is ``accepted``."""
    return sorted(auc.validation_gate(landed).select(
        F.unix_micros("version").alias("version"), F.to_date("version").alias("day"), "accepted").collect())


def responses_of(landed: DataFrame, runs: list[Row]) -> DataFrame:
    """The responses of the given runs."""
    return landed.where(F.unix_micros("version").isin([r.version for r in runs]))


def _append_runs(spark: SparkSession, landed: DataFrame, runs: list[Row], store: str) -> dict[tuple[str, int], int]:
    """Appends the accepted ``runs`` to both tables at the same time; returns their stored rows by table and version."""
    if not runs:
        return {}
    days = min(r.day for r in runs), max(r.day for r in runs)
    records = auc.parse_auctions(responses_of(landed, runs))
    rows = {"auctioned": auc.auctioned_snapshot(records), "upcoming": auc.upcoming_snapshot(records)}
    with ThreadPoolExecutor(len(rows)) as pool:
        list(pool.map(lambda n: append_snapshot(spark, rows[n], f"{store}/{n}", auc.STORED_SCHEMAS[n], days), rows))
    held = [stored_or_empty(spark, f"{store}/{n}", auc.STORED_SCHEMAS[n], days).select(F.lit(n).alias("name"), "version") for n in rows]
    counts = held[0].unionByName(held[1]).groupBy("name", F.unix_micros("version").alias("version")).count()
    return {(r["name"], r["version"]): r["count"] for r in counts.collect()}


def run_auction_store(spark: SparkSession, payloads_path: str, store: str, log: str) -> DataFrame:
    """Offer newly landed responses to a lasting store and log every run; returns the log.

    Each run is judged on the responses it has. ``store`` receives the tables
    ``auctioned`` and ``upcoming``, ``log`` one row per run with the rows it added and
    the rows the tables then held. A run already in the log changes nothing.

    Of the stored tables only the days of the new runs are read, so an execution takes
    no longer on a store with a long history.
    """
    landed = read_auction_payloads(spark, payloads_path)
    runs = judged_runs(landed)
    names = list(auc.STORED_SCHEMAS)
    version = F.unix_micros("version")
    logged = stored_or_empty(spark, log, STORE_LOG).agg(
        F.collect_set(F.when(version.isin([r.version for r in runs]), version)), *(F.sum(f"n_{n}") for n in names)).first()
    runs = [r for r in runs if r.version not in logged[0]]
    added = _append_runs(spark, landed, [r for r in runs if r.accepted], store)
    total, rows = [n or 0 for n in logged[1:]], []
    for run in runs:
        new = [added.get((n, run.version), 0) if run.accepted else 0 for n in names]
        total = [t + n for t, n in zip(total, new, strict=True)]
        rows.append((run.version, run.accepted, *new, *total))
    if rows:
        run_table(spark, rows, STORE_LOG.names).write.mode("append").parquet(log)
    return stored_or_empty(spark, log, STORE_LOG)


def parse_auctions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per auction record of every JSON-array response."""
    return auc.parse_auctions(payloads(spark, folder))


def validate_auctions(spark: SparkSession, folder: str) -> DataFrame:
    """Records breaking the term or CUSIP format rules."""
    return auc.validate_auctions(auc.parse_auctions(payloads(spark, folder)))


def auction_validation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per run version, whether the run may be written."""
    return auc.validation_gate(payloads(spark, folder))


def auctioned_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Results table rows of every parsed results record, valid or not."""
    return auc.auctioned_snapshot(auc.parse_auctions(payloads(spark, folder)))


def upcoming_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar table rows of every parsed calendar record, valid or not."""
    return auc.upcoming_snapshot(auc.parse_auctions(payloads(spark, folder)))


def auction_payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined responses that are not JSON arrays, with the reason."""
    return quarantine_rejects(spark, payloads(spark, folder),
                              f"{work_dir(spark, 'auction_quarantine')}/rejects")


def append_auctioned_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Stored results table after every landed run has been offered."""
    return build_tables(spark, folder)[0]


def append_upcoming_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Stored calendar table after every landed run has been offered."""
    return build_tables(spark, folder)[1]


def snapshot_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Repeats of (version, type, cusip) in the stored tables."""
    return auc.snapshot_key_violations(*auc.stored_rows(payloads(spark, folder)))


def latest_auction_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each auction as the latest stored version shows it."""
    return auc.latest_auction_results(auc.stored_rows(payloads(spark, folder))[0])


def auction_results_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each auction as of the midpoint between the first and last stored version."""
    return auc.auction_results_as_of(auc.stored_rows(payloads(spark, folder))[0])


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Auctions gained, lost and kept between consecutive stored versions."""
    return auc.snapshot_changes(auc.stored_rows(payloads(spark, folder))[0])


def yield_history(spark: SparkSession, folder: str) -> DataFrame:
    """High yield history per type and term."""
    return auc.yield_history(auc.latest_auction_results(auc.stored_rows(payloads(spark, folder))[0]))


def reopening_history(spark: SparkSession, folder: str) -> DataFrame:
    """Issues and reopenings per CUSIP."""
    return auc.reopening_history(auc.latest_auction_results(auc.stored_rows(payloads(spark, folder))[0]))


def upcoming_to_auctioned_match(spark: SparkSession, folder: str) -> DataFrame:
    """Announced auctions followed to their first stored results."""
    auctioned, upcoming = auc.stored_rows(payloads(spark, folder))
    return auc.upcoming_to_auctioned_match(upcoming, auctioned,
                                           auc.latest_auction_results(auctioned))


def current_upcoming_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Pending auctions of the newest stored calendar snapshot."""
    return auc.current_upcoming_calendar(auc.stored_rows(payloads(spark, folder))[1])


def auction_record_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each auction's stored record appeared, changed or vanished."""
    return auc.record_history(auc.stored_rows(payloads(spark, folder))[0])


def debt_outstanding(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly issuance, redemptions and outstanding amount per security type."""
    return auc.debt_outstanding(auc.stored_rows(payloads(spark, folder))[0])


def auction_tail(spark: SparkSession, folder: str) -> DataFrame:
    """High yield of each auction against the when-issued market at its close."""
    return auc.auction_tail(latest_auction_results(spark, folder), read_auction_closes(spark, table_path(folder, "auction_closes")),
                            read_wi_quotes(spark, table_path(folder, "wi_quotes")))


def auction_concession_study(spark: SparkSession, folder: str) -> DataFrame:
    """How when-issued yields move in the three days around an auction's close, per security type."""
    return backtests.auction_concession(auction_tail(spark, folder), read_wi_quotes(spark, table_path(folder, "wi_quotes")))
