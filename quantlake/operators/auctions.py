"""Treasury-style auction feeds: parsing, validation and versioned snapshots.

A run fetches one response per feed (``auctioned`` results and ``upcoming``
calendar) and security type, all stamped with the run's ``version``. A
response body is normally a JSON array of objects whose values are strings.
Each element becomes one record; the element's own JSON text is kept as
``blob`` so the less important fields stay available.

Runs are validated as a whole before anything is written: one body that is
not a JSON array, or one record whose term or CUSIP breaks the format rules,
rejects both feeds of the run. Stored tables are append-only and keyed for
replays by ``(version, type)``; history is never rewritten.

Parsing is narrow (``from_json`` and ``posexplode`` per payload), so the only
shuffle of raw bodies is the removal of landed duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlake.functions.safe import text_or_null, utc_timestamp
from quantlake.functions.validation import cusip_ok, term_ok
from quantlake.sources.schemas import AUCTION_RECORD_FIELDS, AUCTIONED_TABLE, UPCOMING_TABLE

PAYLOAD_KEY = ["feed", "requested_type", "version"]
AUCTION_KEY = ["type", "cusip", "issueDate"]
RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in AUCTION_RECORD_FIELDS])
_CHECKED = T.StructType([T.StructField("term", T.StringType()), T.StructField("cusip", T.StringType())])
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """Landed responses with replayed copies removed (one per feed, type and version)."""
    return payloads.dropDuplicates(PAYLOAD_KEY)


def _only_value(body, kind: str):
    """Array of the JSON values in ``body``, read as ``kind``, if there is exactly one; else NULL.

    Inside brackets of its own a body must be valid to its end: trailing text and a
    second value show, which a parser that stops after the first value misses.
    """
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{kind}>", _STRICT)
    return F.when(F.array_size(values) == 1, values)


def _elements(body):
    """The body's array elements as JSON texts; NULL when the body is not a JSON array."""
    return F.get(_only_value(body, "array<string>"), 0)


def parse_auctions(payloads: DataFrame, blob: str = "record") -> DataFrame:
    """One row per element of every JSON-array body, all fields as text.

    ``pos`` is the element's 1-based place in its array. Bodies that are not
    JSON arrays yield no rows (see :func:`payload_rejects`). ``blob`` is the
    element's own JSON; ``blob="payload"`` keeps the whole response body on
    every row instead.
    """
    if blob not in ("record", "payload"):
        raise ValueError("blob must be 'record' or 'payload'")
    exploded = distinct_payloads(payloads).select(
        *PAYLOAD_KEY, "body", F.posexplode(_elements(F.col("body"))).alias("_pos", "_element"))
    record = F.from_json(F.col("_element"), RECORD_SCHEMA)
    kept = F.col("_element") if blob == "record" else F.col("body")
    return exploded.select(*PAYLOAD_KEY, (F.col("_pos") + 1).cast("int").alias("pos"),
                           record.alias("_r"), kept.alias("blob")).select(
        *PAYLOAD_KEY, "pos", *[F.col(f"_r.{c}").alias(c) for c in AUCTION_RECORD_FIELDS], "blob")


def validate_auctions(records: DataFrame, on_error: str = "report") -> DataFrame:
    """Records whose term or CUSIP breaks the format rules, with both verdicts.

    ``on_error="fail"`` instead raises ``ValueError`` naming a few offending
    values when any record is invalid (an action), and otherwise returns the
    empty report.
    """
    if on_error not in ("report", "fail"):
        raise ValueError("on_error must be 'report' or 'fail'")
    checked = records.select(*PAYLOAD_KEY, "pos", "term", "cusip",
                             term_ok(F.col("term")).alias("term_ok"),
                             cusip_ok(F.col("cusip")).alias("cusip_ok"))
    report = checked.where(~(F.col("term_ok") & F.col("cusip_ok")))
    if on_error == "fail":
        require_valid(records)
    return report


def require_valid(records: DataFrame, samples: int = 5) -> None:
    """Raises ``ValueError`` naming a few offending values if any record is invalid."""
    bad = validate_auctions(records).limit(samples).collect()
    if bad:
        shown = ", ".join(f"{r['feed']}/{r['requested_type']} term={r['term']!r} cusip={r['cusip']!r}"
                          for r in bad)
        raise ValueError(f"auction records break the format rules: {shown}")


def _count(values):
    """Length of an array, 0 for NULL under any session setting."""
    return F.coalesce(F.array_size(values), F.lit(0)).cast("long")


def validation_gate(payloads: DataFrame) -> DataFrame:
    """Per run version: payload, record and failure counts and whether it may be written.

    Counting happens per payload with array functions over the parsed
    elements, so records are never exploded for this check.
    """
    elements = _elements(F.col("body"))
    checked = F.transform(F.col("_elements"), lambda e: F.from_json(e, _CHECKED))
    per_payload = distinct_payloads(payloads).select("version", elements.alias("_elements")).select(
        "version",
        F.col("_elements").isNull().cast("long").alias("_bad_payload"),
        _count(F.col("_elements")).alias("_records"),
        _count(F.filter(checked, lambda r: ~term_ok(r["term"]))).alias("_bad_term"),
        _count(F.filter(checked, lambda r: ~cusip_ok(r["cusip"]))).alias("_bad_cusip"))
    gate = per_payload.groupBy("version").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        F.sum("_bad_payload").alias("n_bad_payloads"),
        F.sum("_records").alias("n_records"),
        F.sum("_bad_term").alias("n_bad_term"),
        F.sum("_bad_cusip").alias("n_bad_cusip"))
    accepted = ((F.col("n_bad_payloads") == 0) & (F.col("n_bad_term") == 0)
                & (F.col("n_bad_cusip") == 0))
    return gate.withColumn("accepted", accepted)


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Responses whose body is not a JSON array: ``not_json`` or ``not_array``."""
    rejected = distinct_payloads(payloads).where(_elements(F.col("body")).isNull())
    reason = F.when(_only_value(F.col("body"), "string").isNull(), F.lit("not_json")) \
        .otherwise(F.lit("not_array"))
    return rejected.select(*PAYLOAD_KEY, reason.alias("reason"),
                           F.length("body").cast("int").alias("n_chars"))


def _stamp(version):
    return F.col("version") if version is None else F.lit(version).cast("timestamp")


def auctioned_snapshot(records: DataFrame, version=None) -> DataFrame:
    """The eleven-column results table rows of every ``auctioned`` record.

    Text fields read the empty string as missing, dates are UTC timestamps
    and numbers are doubles; a value that does not parse becomes NULL.
    ``version`` defaults to each record's own run version.
    """
    r = records.where(F.col("feed") == "auctioned")
    return r.select(
        _stamp(version).alias("version"),
        *[text_or_null(F.col(c)).alias(c) for c in ("type", "term", "reopening", "cusip")],
        utc_timestamp(F.col("issueDate")).alias("issueDate"),
        *[F.col(c).try_cast("double").alias(c)
          for c in ("highYield", "highDiscountMargin", "interestRate", "highPrice")],
        "blob")


def upcoming_snapshot(records: DataFrame, version=None) -> DataFrame:
    """The ten-column calendar table rows of every ``upcoming`` record."""
    r = records.where(F.col("feed") == "upcoming")
    return r.select(
        _stamp(version).alias("version"),
        *[text_or_null(F.col(c)).alias(c)
          for c in ("type", "term", "reopening", "cusip", "offeringAmount")],
        *[utc_timestamp(F.col(c)).alias(c) for c in ("announcementDate", "auctionDate", "issueDate")],
        "blob")


def accepted_records(payloads: DataFrame) -> DataFrame:
    """Parsed records of the runs that pass :func:`validation_gate`."""
    accepted = validation_gate(payloads).where(F.col("accepted")).select("version")
    return parse_auctions(payloads).join(accepted, "version", "left_semi")


def stored_rows(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The results and calendar rows that the stored tables hold once every run was offered."""
    records = accepted_records(payloads)
    return auctioned_snapshot(records), upcoming_snapshot(records)


def new_rows(snapshot: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Snapshot rows whose ``(version, type)`` is not stored yet (NULL types compare equal)."""
    if stored is None:
        return snapshot
    keys = stored.select(F.col("version").alias("_v"), F.col("type").alias("_t")).distinct()
    match = F.col("version").eqNullSafe(F.col("_v")) & F.col("type").eqNullSafe(F.col("_t"))
    return snapshot.join(keys, match, "left_anti")


def snapshot_key_violations(auctioned: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Repeats of ``(version, type, cusip)`` in either stored table; nothing is removed."""
    rows = (auctioned.select(F.lit("auctioned").alias("table"), "version", "type", "cusip")
            .unionByName(upcoming.select(F.lit("upcoming").alias("table"), "version", "type", "cusip")))
    return (rows.groupBy("table", "version", "type", "cusip").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def _keyed(table: DataFrame) -> DataFrame:
    return table.where(F.col("type").isNotNull() & F.col("cusip").isNotNull()
                       & F.col("issueDate").isNotNull())


def latest_auction_results(auctioned: DataFrame) -> DataFrame:
    """Each auction's row from the latest stored version holding it.

    The auction key is ``(type, cusip, issueDate)``; a reopening shares its
    CUSIP but not its issue date. Within the latest version the row with the
    smallest ``highPrice``, then ``highYield``, wins, NULLs last.
    """
    rank = F.struct("version", (-F.col("highPrice")).alias("_p"), (-F.col("highYield")).alias("_y"),
                    (-F.col("interestRate")).alias("_r"), (-F.col("highDiscountMargin")).alias("_m"),
                    "term", "reopening")
    row = F.struct("version", "term", "reopening", "highYield", "highDiscountMargin",
                   "interestRate", "highPrice")
    latest = _keyed(auctioned).groupBy(*AUCTION_KEY).agg(
        F.max_by(row, rank).alias("_row"), F.count_distinct("version").alias("n_versions"))
    return latest.select(*AUCTION_KEY, "_row.version", "_row.term", "_row.reopening",
                         "_row.highYield", "_row.highDiscountMargin", "_row.interestRate",
                         "_row.highPrice", "n_versions")


def midpoint_version(table: DataFrame):
    """Scalar subquery: the instant halfway between the earliest and latest stored version."""
    mid = (F.unix_micros(F.min("version")) + F.unix_micros(F.max("version"))) / F.lit(2)
    return table.agg(F.timestamp_micros(F.floor(mid).cast("long"))).scalar()


def auction_results_as_of(auctioned: DataFrame, as_of=None) -> DataFrame:
    """:func:`latest_auction_results` over the versions stored at or before ``as_of``.

    ``as_of`` defaults to the midpoint between the earliest and latest
    stored version, evaluated as a scalar subquery.
    """
    bound = midpoint_version(auctioned) if as_of is None else F.lit(as_of).cast("timestamp")
    return latest_auction_results(auctioned.where(F.col("version") <= bound))


def snapshot_changes(auctioned: DataFrame) -> DataFrame:
    """Auctions gained, lost and kept per type between consecutive stored versions.

    Every stored key row is sent to two comparisons: as "current" to the pair
    (its version, the previous version) and as "previous" to the pair (the
    next version, its version). One aggregate per pair then counts keys seen
    on one side or both. The version list is small, one row per run.
    """
    versions = auctioned.select("version").distinct()
    order = Window.orderBy("version")
    pairs = versions.select("version", F.lag("version").over(order).alias("_prev"),
                            F.lead("version").over(order).alias("_next"))
    keys = _keyed(auctioned).select("version", *AUCTION_KEY).distinct().join(pairs, "version")
    current = keys.where(F.col("_prev").isNotNull()).select(
        F.col("version").alias("_pair"), F.col("_prev").alias("prev_version"), *AUCTION_KEY,
        F.lit(1).alias("_cur"), F.lit(0).alias("_old"))
    previous = keys.where(F.col("_next").isNotNull()).select(
        F.col("_next").alias("_pair"), F.col("version").alias("prev_version"), *AUCTION_KEY,
        F.lit(0).alias("_cur"), F.lit(1).alias("_old"))
    seen = (current.unionByName(previous)
            .groupBy("_pair", "prev_version", *AUCTION_KEY)
            .agg(F.max("_cur").alias("_cur"), F.max("_old").alias("_old")))
    return seen.groupBy("_pair", "prev_version", "type").agg(
        F.sum(((F.col("_cur") == 1) & (F.col("_old") == 0)).cast("long")).alias("n_added"),
        F.sum(((F.col("_cur") == 0) & (F.col("_old") == 1)).cast("long")).alias("n_removed"),
        F.sum(((F.col("_cur") == 1) & (F.col("_old") == 1)).cast("long")).alias("n_kept"),
    ).select(F.col("_pair").alias("version"), "prev_version", "type", "n_added", "n_removed",
             "n_kept")


def yield_history(latest: DataFrame) -> DataFrame:
    """High yield per auction with the change from the previous auction of the same term."""
    w = Window.partitionBy("type", "term").orderBy("issueDate", "cusip")
    priced = latest.where(F.col("highYield").isNotNull())
    return (priced.select("type", "term", "issueDate", "cusip", "highYield",
                          F.lag("highYield").over(w).alias("prev_yield"))
            .withColumn("change", F.col("highYield") - F.col("prev_yield")))


def reopening_history(latest: DataFrame) -> DataFrame:
    """Per CUSIP: issues, reopenings, first and last issue date and the first term.

    The latest-results view holds one row per ``(type, cusip, issueDate)``,
    so counting rows counts distinct issue dates.
    """
    return latest.groupBy("type", "cusip").agg(
        F.count("issueDate").alias("n_issues"),
        F.count(F.when(F.col("reopening") == "Yes", F.lit(1))).alias("n_reopenings"),
        F.min("issueDate").alias("first_issue_date"),
        F.max("issueDate").alias("last_issue_date"),
        F.min(F.struct("issueDate", "term"))["term"].alias("first_term"))


def upcoming_to_auctioned_match(upcoming: DataFrame, auctioned: DataFrame,
                                latest: DataFrame) -> DataFrame:
    """Each announced auction with its first appearance among stored results."""
    last_offer = F.min(F.struct((-F.unix_micros("version")).alias("_v"),
                                F.col("offeringAmount").isNull().alias("_n"), "offeringAmount"))
    announced = _keyed(upcoming).groupBy(*AUCTION_KEY).agg(
        F.min("version").alias("first_upcoming_version"),
        F.max("version").alias("last_upcoming_version"),
        last_offer["offeringAmount"].alias("offeringAmount"))
    held = _keyed(auctioned).groupBy(*AUCTION_KEY).agg(F.min("version").alias("first_auctioned_version"))
    results = latest.select(*AUCTION_KEY, F.col("highPrice").alias("high_price"),
                            F.col("highYield").alias("high_yield"))
    return announced.join(held, AUCTION_KEY, "left").join(results, AUCTION_KEY, "left").select(
        *AUCTION_KEY, "first_upcoming_version", "last_upcoming_version", "offeringAmount",
        "first_auctioned_version", "high_price", "high_yield")


def current_upcoming_calendar(upcoming: DataFrame) -> DataFrame:
    """Announced auctions of the most recent stored calendar snapshot.

    NULL key parts group as values; if the snapshot holds a key twice the row
    with the smallest ``offeringAmount`` text is shown.
    """
    newest = upcoming.agg(F.max("version")).scalar()
    pick = F.min(F.struct(F.col("offeringAmount").isNull().alias("_n"), "offeringAmount", "term",
                          "reopening", "announcementDate", "auctionDate", "version"))
    return (upcoming.where(F.col("version") == newest)
            .groupBy(*AUCTION_KEY).agg(pick.alias("_row"))
            .select("_row.version", *AUCTION_KEY, "_row.term", "_row.reopening",
                    "_row.offeringAmount", "_row.announcementDate", "_row.auctionDate"))


def _nulls_last(*columns: str):
    """Sort key by several columns in ascending order, missing values behind all others."""
    return F.struct(*[part for c in columns for part in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))])


def record_history(auctioned: DataFrame) -> DataFrame:
    """Periods of stored versions over which an auction's record stayed the same.

    ``valid_to`` is the next stored version after the period, NULL if there is none.
    The version list is small, one row per run; a period is a run of versions whose
    number minus the row's own number stays constant.
    """
    measures = ["term", "reopening", "highYield", "highDiscountMargin", "interestRate", "highPrice"]
    in_time = Window.orderBy("version")
    versions = auctioned.select("version").distinct().select(
        "version", F.row_number().over(in_time).alias("_n"), F.lead("version").over(in_time).alias("_next"))
    order = _nulls_last("highPrice", "highYield", "term", "reopening", "highDiscountMargin", "interestRate")
    rows = _keyed(auctioned).groupBy("version", *AUCTION_KEY).agg(F.min(order).alias("_row")).select(
        "version", *AUCTION_KEY, *[F.col(f"_row.{m}").alias(m) for m in measures]).join(versions, "version")
    same = Window.partitionBy(*AUCTION_KEY, *measures).orderBy("version")
    return rows.withColumn("_run", F.col("_n") - F.row_number().over(same)).groupBy(
        *AUCTION_KEY, *measures, "_run").agg(
        F.min("version").alias("valid_from"), F.max_by("_next", "version").alias("valid_to"),
        F.count(F.lit(1)).alias("n_versions")).select(*AUCTION_KEY, "valid_from", "valid_to", "n_versions", *measures)


def debt_outstanding(auctioned: DataFrame) -> DataFrame:
    """Amounts issued, matured and outstanding per type and month, from each auction's latest record.

    Maturity and amount are in the record's own JSON; auctions without a valid one are left out.
    """
    def field(name: str):
        return F.get_json_object("blob", f"$.{name}")

    amount = F.when(field("offeringAmount").rlike("^[0-9]+$"), field("offeringAmount").try_cast("bigint"))
    maturity = F.when(field("maturityDate").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$"), utc_timestamp(field("maturityDate")))
    rows = _keyed(auctioned).withColumns({"_age": -F.unix_micros("version"), "_amount": amount, "_matures": maturity})
    latest = rows.groupBy(*AUCTION_KEY).agg(
        F.min(_nulls_last("_age", "highPrice", "highYield", "_amount", "_matures")).alias("_row")) \
        .select("type", "issueDate", "_row._amount", "_row._matures").dropna(subset=["_amount", "_matures"])
    flows = latest.select("type", F.inline(F.array(
        F.struct(F.trunc("issueDate", "month").alias("month"), F.col("_amount").alias("issued"), F.lit(0).cast("long").alias("matured")),
        F.struct(F.trunc("_matures", "month").alias("month"), F.lit(0).cast("long").alias("issued"), F.col("_amount").alias("matured")))))
    months = flows.groupBy("type", "month").agg(F.sum("issued").alias("issued"), F.sum("matured").alias("matured"))
    so_far = Window.partitionBy("type").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("outstanding", F.sum(F.col("issued") - F.col("matured")).over(so_far))


def auction_tail(latest: DataFrame, closes: DataFrame, quotes: DataFrame) -> DataFrame:
    """High yield minus the last when-issued yield quoted by the close of bidding.

    ``latest`` is :func:`latest_auction_results`. Quotes are reduced to one per auction
    before they meet the results.
    """
    key = ["cusip", "issue_date"]
    closed = closes.groupBy(*key).agg(F.max("close_time").alias("close_time"))
    valid = quotes.where(F.col("wi_yield").isNotNull() & ~F.isnan("wi_yield"))
    last = valid.join(closed, key).where(F.col("quote_time") <= F.col("close_time")).groupBy(*key).agg(
        F.max_by("wi_yield", F.struct("quote_time", "quote_id")).alias("wi_yield"))
    rows = latest.select("type", "cusip", "issueDate", "term", "highYield", F.to_date("issueDate").alias("issue_date"))
    return rows.join(closed, key, "left").join(last, key, "left").select(
        "type", "cusip", "issueDate", "term", "highYield", "close_time", "wi_yield",
        (F.col("highYield") - F.col("wi_yield")).alias("tail"))


STORED_SCHEMAS = {"auctioned": AUCTIONED_TABLE, "upcoming": UPCOMING_TABLE}
