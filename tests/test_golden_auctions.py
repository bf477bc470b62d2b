"""Hand-worked auction cases: format rules, bad bodies, replays and the stored-table views."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from quantlake.operators import auctions as auc
from quantlake.plans.auctions import append_auction_tables, quarantine_rejects, stored_or_empty
from quantlake.sources.schemas import AUCTION_PAYLOADS, AUCTIONED_TABLE, UPCOMING_TABLE

V1, V2, V3 = dt.datetime(2024, 5, 1, 6), dt.datetime(2024, 5, 2, 6), dt.datetime(2024, 5, 3, 6)
TYPES = ["Bill", "Note", "Bond", "TIPS", "FRN"]


def record(cusip, term="13-Week", kind="Bill", issue="2024-05-09T00:00:00", price="99.5", yld="5.1",
           reopening="No"):
    # Made-up auction record with the fields the feed carries.
    return {"cusip": cusip, "type": kind, "term": term, "reopening": reopening, "issueDate": issue,
            "announcementDate": "2024-05-02T00:00:00", "auctionDate": "2024-05-06T00:00:00",
            "offeringAmount": "1000", "highYield": yld, "highDiscountMargin": "", "interestRate": "",
            "highPrice": price}


def run(version, auctioned=None, upcoming=None, raw=None):
    """All ten payloads of one run; ``raw`` overrides a (feed, type) body with literal text."""
    rows = []
    for feed, recs in (("auctioned", auctioned or {}), ("upcoming", upcoming or {})):
        for t in TYPES:
            body = json.dumps(recs.get(t, []), indent=2 if t == "Note" else None)
            rows.append((feed, t, version, (raw or {}).get((feed, t), body)))
    return rows


@pytest.mark.parametrize("term,ok", [("13-Week", True), ("42-Day", True), ("9-Year 10-Month", True),
                                     (None, True), ("6-Month", False), ("-Week", False),
                                     ("13-week", False), ("", False)])
def test_term_rule(spark, term, ok):
    from quantlake.functions.validation import term_ok
    got = spark.createDataFrame([(term,)], "t string").select(term_ok(__import__("pyspark.sql.functions",
                                                                                  fromlist=["col"]).col("t"))).first()[0]
    assert got is ok


@pytest.mark.parametrize("cusip,ok", [("912828AB1", True), ("012345678", True), ("912828ab1", True),
                                      (None, True), ("912828AB", False), ("912828AB12", False),
                                      ("912828-B1", False), ("912828AB1\n", False)])
def test_cusip_rule(spark, cusip, ok):
    from pyspark.sql import functions as F

    from quantlake.functions.validation import cusip_ok
    assert spark.createDataFrame([(cusip,)], "c string").select(cusip_ok(F.col("c"))).first()[0] is ok


def test_parse_keeps_each_record_and_its_own_json(spark):
    recs = [record("912828AB1"), record("912828AB2", term="26-Week")]
    payloads = spark.createDataFrame(run(V1, {"Bill": recs}) + run(V1, {"Bill": recs})[:1], AUCTION_PAYLOADS)
    parsed = auc.parse_auctions(payloads).orderBy("pos").collect()
    assert [(r["pos"], r["cusip"], r["term"]) for r in parsed] == [(1, "912828AB1", "13-Week"),
                                                                   (2, "912828AB2", "26-Week")]
    assert json.loads(parsed[1]["blob"]) == recs[1]


def test_bad_bodies_are_quarantined_with_a_reason(spark, scratch):
    # Deliberately broken response bodies, made up for the test.
    raw = {("auctioned", "Bond"): "<html>busy</html>", ("auctioned", "TIPS"): '{"error": "x"}',
           ("upcoming", "FRN"): "", ("upcoming", "Bill"): '[{"cusip": "912828AB1"'}
    payloads = spark.createDataFrame(run(V1, raw=raw), AUCTION_PAYLOADS)
    got = {(r["feed"], r["requested_type"]): (r["reason"], r["n_chars"])
           for r in quarantine_rejects(spark, payloads, f"{scratch}/q").collect()}
    reasons = {("auctioned", "Bond"): "not_json", ("auctioned", "TIPS"): "not_array",
               ("upcoming", "FRN"): "not_json", ("upcoming", "Bill"): "not_json"}
    assert got == {k: (reason, len(raw[k])) for k, reason in reasons.items()}
    again = quarantine_rejects(spark, payloads, f"{scratch}/q")
    assert again.count() == 4


def test_gate_rejects_the_whole_run(spark):
    good = run(V1, {"Bill": [record("912828AB1")]}, {"Note": [record("912828AB2", kind="Note")]})
    bad_record = run(V2, {"Bill": [record("912828AB1")]}, {"Note": [record("912828-B2", kind="Note")]})
    bad_body = run(V3, {"Bill": [record("912828AB1")]}, raw={("upcoming", "FRN"): "oops"})
    gate = {r["version"]: r for r in auc.validation_gate(
        spark.createDataFrame(good + bad_record + bad_body, AUCTION_PAYLOADS)).collect()}
    assert gate[V1]["accepted"] and gate[V1]["n_payloads"] == 10 and gate[V1]["n_records"] == 2
    assert not gate[V2]["accepted"] and gate[V2]["n_bad_cusip"] == 1
    assert not gate[V3]["accepted"] and gate[V3]["n_bad_payloads"] == 1


def test_append_only_validated_runs_and_replays_add_nothing(spark, scratch):
    a, u = f"{scratch}/auctioned", f"{scratch}/upcoming"
    good = run(V1, {"Bill": [record("912828AB1"), record("912828AB1")]},
               {"Note": [record("912828AB2", kind="Note")]})
    bad = run(V2, {"Bill": [record("912828AB1", term="6-Month")]})
    append_auction_tables(spark, spark.createDataFrame(good + bad, AUCTION_PAYLOADS), a, u)
    append_auction_tables(spark, spark.createDataFrame(good + bad, AUCTION_PAYLOADS), a, u)
    auctioned = stored_or_empty(spark, a, AUCTIONED_TABLE)
    upcoming = stored_or_empty(spark, u, UPCOMING_TABLE)
    assert auctioned.count() == 2 and upcoming.count() == 1
    assert {r["version"] for r in auctioned.collect()} == {V1}
    violations = auc.snapshot_key_violations(auctioned, upcoming).collect()
    assert [(r["table"], r["cusip"], r["n_rows"]) for r in violations] == [("auctioned", "912828AB1", 2)]


def test_empty_runs_store_nothing(spark, scratch):
    append_auction_tables(spark, spark.createDataFrame(run(V1), AUCTION_PAYLOADS),
                          f"{scratch}/a", f"{scratch}/u")
    assert stored_or_empty(spark, f"{scratch}/a", AUCTIONED_TABLE).count() == 0


def test_snapshot_types_and_empty_text(spark):
    rec = record("912828AB1", price="", yld="4.25")
    rows = auc.auctioned_snapshot(auc.parse_auctions(
        spark.createDataFrame(run(V1, {"Bill": [rec]}), AUCTION_PAYLOADS))).collect()
    assert rows[0]["highPrice"] is None and rows[0]["highYield"] == 4.25
    assert rows[0]["issueDate"] == dt.datetime(2024, 5, 9) and rows[0]["highDiscountMargin"] is None


def stored_table(spark, rows):
    return spark.createDataFrame(
        [(v, t, "13-Week", "No", c, i, y, None, None, p, "{}") for v, t, c, i, y, p in rows], AUCTIONED_TABLE)


def test_latest_and_as_of_views(spark):
    i1, i2 = dt.datetime(2024, 5, 9), dt.datetime(2024, 6, 9)
    table = stored_table(spark, [(V1, "Bill", "AAA", i1, 5.0, 99.0), (V2, "Bill", "AAA", i1, 5.2, 98.0),
                                 (V2, "Bill", "AAA", i1, 5.3, 97.5), (V1, "Bill", "AAA", i2, 5.1, 99.1),
                                 (V3, "Bill", None, i1, 1.0, 1.0)])
    latest = {r["issueDate"]: r for r in auc.latest_auction_results(table).collect()}
    assert latest[i1]["version"] == V2 and latest[i1]["highPrice"] == 97.5 and latest[i1]["n_versions"] == 2
    assert latest[i2]["n_versions"] == 1
    early = {r["issueDate"]: r for r in auc.auction_results_as_of(table, V1).collect()}
    assert early[i1]["version"] == V1
    assert auc.auction_results_as_of(table, V3).collect() == auc.latest_auction_results(table).collect()


def test_snapshot_changes_counts_keys(spark):
    i1, i2, i3 = (dt.datetime(2024, m, 9) for m in (5, 6, 7))
    table = stored_table(spark, [(V1, "Bill", "AAA", i1, 1.0, 1.0), (V1, "Bill", "BBB", i2, 1.0, 1.0),
                                 (V2, "Bill", "BBB", i2, 1.0, 1.0), (V2, "Bill", "CCC", i3, 1.0, 1.0),
                                 (V2, "Note", "DDD", i3, 1.0, 1.0)])
    got = {(r["version"], r["type"]): (r["prev_version"], r["n_added"], r["n_removed"], r["n_kept"])
           for r in auc.snapshot_changes(table).collect()}
    assert got == {(V2, "Bill"): (V1, 1, 1, 1), (V2, "Note"): (V1, 1, 0, 0)}


# Made up for the test: response bodies that are and are not one JSON array.
BODIES = {
    "[]": None, ' [{"cusip": "912797AB1"}] \n': None, '[{"a": [1, {"b": "]"}]}]': None,
    '[{"a": "1"}]<html>': "not_json", '[{"a": "1"}][{"a": "2"}]': "not_json", "[{'a': '1'}]": "not_json",
    "[NaN]": "not_json", '[{"a": "1"}': "not_json", "": "not_json", "null": "not_array", '{"a": "1"}': "not_array",
    '"text"': "not_array", "12": "not_array", '[{"a": "1"}], [{"a": "2"}]': "not_json",
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_only_one_whole_json_array_is_accepted(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        made = [("auctioned", f"t{i:02}", dt.datetime(2024, 1, 1 + i), body) for i, body in enumerate(BODIES)]
        bad_term = '[{"term": "13 Week", "cusip": "912797AB1"}, {"term": "13-Week", "cusip": "912797AB1"}]'
        made.append(("auctioned", "bad", dt.datetime(2024, 3, 1), bad_term))
        table = spark.createDataFrame(made, AUCTION_PAYLOADS)
        rejects = {r.requested_type: r.reason for r in auc.payload_rejects(table).collect()}
        assert rejects == {f"t{i:02}": why for i, why in enumerate(BODIES.values()) if why}
        gate = {r.version: r for r in auc.validation_gate(table).collect()}
        assert [gate[m[2]].n_bad_payloads for m in made[:-1]] == [int(bool(why)) for why in BODIES.values()]
        last = gate[dt.datetime(2024, 3, 1)]
        assert (last.n_records, last.n_bad_term, last.n_bad_cusip, last.accepted) == (2, 1, 0, False)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
