"""Filter interactions against sets, and merges of sorted lists."""

from __future__ import annotations

import random
from itertools import permutations

from hypothesis import given
from hypothesis import strategies as st

from quantlake.llm import filter_audit
from tests.llm.rows import SCHEMA, documents

SORTED = st.lists(st.integers(0, 60), unique=True).map(sorted)


@given(st.lists(SORTED, max_size=6), SORTED)
def test_merges_equal_sets(lists, ids):
    merged = filter_audit.union(lists)
    assert merged == sorted({i for of in lists for i in of})
    assert filter_audit.difference(ids, merged) == [i for i in ids if i not in set(merged)]


def fails(row: tuple, rows: list[tuple]) -> str:
    text = row[1] or ""
    words = [w for w in text.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    return "".join(name for name, failed in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in text for c in "#$%&*|"),
        "E": row[0] is not None and any(r[0] is not None and r[0] < row[0] and (r[1] or "") == text for r in rows),
    }.items() if failed)


def test_equals_sets(spark):
    rng = random.Random(4)
    rows = [(i, t, rng.choice(["en", "de", None, ""]), s, n) for i, t, _, s, n in documents()]
    rows += [(1000 + i, rng.choice(["HELLO you", "a # b", "x " * 300, f"word{i} " * 3, " ".join(map(str, range(250)))]),
              rng.choice(["en", "de"]), None, 0) for i in range(80)]
    rows += [(None, "a # b", "en", None, 0), (None, None, "fr", None, 0), rows[80], (2**60 + 1, "a # b", "en", None, 0)]
    labels = [(r[0], rng.choice([0, 1, None]), rng.choice([0, 1])) for r in rows[::2]]
    good, toxic = ({r[0] for r in labels if r[0] is not None and r[n] == 1} for n in (1, 2))
    failed = [fails(r, rows) for r in rows]
    expected = []
    for part in {r[2] or "" for r in rows}:
        docs = [(f, r[0]) for f, r in zip(failed, rows, strict=True) if (r[2] or "") == part]
        steps, total = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                total[name] += len(gone)
                steps.append((part, "".join(order), step, len(left), len(gone), sum(name in f for f, _ in docs) - len(gone),
                              sum(f == name for f, _ in docs), sum(i in good for _, i in gone), sum(i in toxic for _, i in gone)))
        expected += [(*s, total[s[1][s[2] - 1]]) for s in steps]
    table = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("source", "fails").repartition(3)
    marks = spark.createDataFrame([*labels, labels[0]], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_text_filters(table, marks)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                             "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_text_filters(spark.createDataFrame([], SCHEMA), labels).count() == 0
    assert filter_audit.audit_text_filters(spark.createDataFrame(documents(10), SCHEMA), labels).count() == 600
