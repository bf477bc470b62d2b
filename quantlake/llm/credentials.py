"""Credentials in every historical version of every file, scanned once per content.

Versions are addressed by the SHA-256 of their content. A ledger holds one row
per (content, rule version) already scanned; a run scans only the contents that
the ledger lacks and joins the findings back to all paths that hold them.
Everything is built-in SQL functions.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Matches of ``pattern`` whose group ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 8),
    # A run is matched whole or not at all, so the shortest length can stand in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

#: Appending copies an array, so findings are collected in runs of this many matches.
RUN = 500
FINDING = "struct<start:int,rule:int,end:int>"
LEDGER = f"blob string, rule_version string, findings array<{FINDING}>"


def rules_version(rules: tuple[Rule, ...] = RULES) -> str:
    """Changes whenever a rule does, so that changed rules scan old contents again."""
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def address(content: Column) -> Column:
    return F.sha2(F.coalesce(content, F.lit("")), 256)


def _spans(content: Column, number: int, rule: Rule) -> Column:
    """Leftmost non-overlapping matches, as positions in code points.

    Spark returns matches without positions; these follow from the lengths of the
    matches and of the pieces between them.
    """
    none = F.array().cast(f"array<{FINDING}>")
    matches = [F.regexp_extract_all(content, F.lit(rule.pattern), F.lit(g)) for g in sorted({0, rule.group})]
    parts = F.arrays_zip(F.split(content, rule.pattern, -1), *matches)

    def step(done: Column, part: Column) -> Column:
        """``part`` holds a gap, the match after it and the tested group; the last gap has no match."""
        start = done["at"] + F.length(part["0"])
        end = start + F.coalesce(F.length(part["1"]), F.lit(0))
        finding = F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"))
        long_enough = F.length(part[str(len(matches))]) >= rule.shortest
        found = F.when(long_enough, F.array_append(done["found"], finding)).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def run(parts: Column, first: Column) -> Column:
        """Findings of ``RUN`` parts, counted from the start of the run."""
        return F.aggregate(F.slice(parts, first, RUN), F.struct(F.lit(0).alias("at"), none.alias("found")), step)

    def follow(done: Column, run: Column) -> Column:
        moved = F.transform(run["found"], lambda f: F.struct((f["start"] + done["at"]).alias("start"), f["rule"].alias("rule"),
                                                             (f["end"] + done["at"]).alias("end")))
        return F.struct((done["at"] + run["at"]).alias("at"), F.array_append(done["found"], moved).alias("found"))

    def all_runs(parts: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(RUN)), lambda first: run(parts, first))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{FINDING}>>").alias("found"))
        return F.aggregate(runs, start, follow, lambda done: F.flatten(done["found"]))

    # The one-element array gives the parts a name, so that they are matched once for all runs.
    found = F.get(F.transform(F.array(parts), all_runs), 0)
    return F.when(content.rlike(rule.pattern), found).otherwise(none)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows (blob, rule_version, findings) for contents not scanned under these rules.

    ``versions`` needs a column ``content``; other columns are ignored and a NULL
    content counts as empty. Copies are reduced to one before the shuffle, so a
    content that a third of all versions share is scanned once. ``findings`` holds
    (start, rule, end) in order; ``rule`` indexes ``rules`` and ``end`` is exclusive.
    """
    blobs = versions.select(address(F.col("content")).alias("blob"),
                            F.coalesce("content", F.lit("")).alias("content"))
    version = rules_version(rules)
    if ledger is not None:
        seen = ledger.where(F.col("rule_version") == version).select("blob")
        blobs = blobs.join(seen, "blob", "left_anti")
    blobs = blobs.groupBy("blob").agg(F.first("content").alias("content"))
    found = F.concat(*(_spans(F.col("content"), i, rule) for i, rule in enumerate(rules)))
    return blobs.select("blob", F.lit(version).alias("rule_version"), F.array_sort(found).alias("findings"))


def update_ledger(versions: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scans the contents that the ledger stored at ``path`` lacks, adds them there and returns it whole.

    The first run creates the ledger. Runs on one ledger must follow each other.
    """
    reader = versions.sparkSession.read.schema(LEDGER)
    try:
        ledger = reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        ledger = None
    scan_unseen(versions, ledger, rules).write.mode("append").parquet(path)
    return reader.parquet(path)


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every version with its findings: the columns of ``versions`` but ``content``, then
    ``blob`` and ``findings``. Versions that the ledger does not cover have NULL findings."""
    known = ledger.where(F.col("rule_version") == rules_version(rules)).select("blob", "findings")
    return (versions.withColumn("blob", address(F.col("content"))).drop("content")
            .join(known, "blob", "left"))


def span_text(findings: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(
        ":", F.element_at(kinds, f["rule"] + 1), f["start"].cast("string"), f["end"].cast("string"))), ",")
