"""Planted benchmark passages, edited and not, against edit distances computed in full."""

from __future__ import annotations

import random
import time

import pytest

from quantlake.llm import contamination
from tests.llm.rows import SCHEMA, documents, sentence


def edit(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at:at + 1] = rng.choice([[], ["#"], [chars[at], "#"]])
    return "".join(chars)


def closest(item, text):
    """Smallest edit distance of ``item`` to any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_regions_within_the_budget_are_found():
    rng = random.Random(9)
    items = [(i, sentence(rng, rng.randint(8, 40))) for i in range(12)]
    index = contamination.Benchmark(items)
    for turn in range(120):
        name, item = items[turn % len(items)]
        edits = rng.randint(0, int(0.09 * len(item)))
        text = f"{sentence(rng, rng.randint(0, 30))} {edit(rng, item, edits)} {sentence(rng, rng.randint(0, 30))}"
        least = closest(item, text)
        hits = [h for h in index.find(text) if h[0] == name]
        assert bool(hits) == (least <= int(0.05 * len(item)))
        if hits:
            assert hits[0][3] == least
            assert closest(item, text[hits[0][1]:hits[0][2]]) == least


def test_code_with_common_indentation():
    """Made-up source code: indentation is everywhere in the benchmark and in the text."""
    rng = random.Random(6)

    def code(lines):
        return "\n".join(" " * 4 * rng.randint(1, 6) + rng.choice(["return ", "if ", "x = ", ""]) + sentence(rng, 2) for _ in range(lines))

    items = [(i, code(rng.randint(6, 20))) for i in range(400)] + [(400, "-" * 300)]
    index = contamination.Benchmark(items)
    assert (index.need < index.bound).any()
    parts = [code(300) for _ in range(8)]
    planted = rng.sample(range(400), 7)
    text = parts[0] + "".join("\n" + edit(rng, items[i][1], int(0.03 * len(items[i][1]))) + "\n" + p
                              for i, p in zip(planted, parts[1:], strict=True)) + "=" * 50_000 + " " * 50_000
    started = time.process_time()
    assert [h[0] for h in index.find(text)] == planted
    assert index.find("-" * 285 + "+" * 15)[0][0] == 400
    assert time.process_time() - started < 20


def test_positions_ends_and_several_hits():
    item = "The quick brown fox jumps over the lazy dog by the river."
    index = contamination.Benchmark([(1, item), (2, None), (3, "short"), (4, "")])
    text = f"{item} ünd 🙂 {item.upper()}"
    assert index.find(text) == [(1, 0, len(item), 0), (1, len(text) - len(item), len(text), 0)]
    assert index.find(item[2:]) == [(1, 0, len(item) - 2, 2)]
    assert index.find(None) == index.find("") == index.find("fox") == []


def test_short_items_are_found_as_whole_words(monkeypatch):
    index = contamination.Benchmark([(1, "Paris"), (2, " is it 42? "), (3, "  "), (4, "東京"), (5, "paris"), (6, "a" * 19)])
    assert index.find("PARIS") == [(1, 0, 5, 0), (5, 0, 5, 0)]
    assert index.find("comparison, parisian, is it 421?, " + "a" * 20) == []
    text = "So is it 42? 私は東京に住む (paris) " + "a" * 19
    whole = index.find(text)
    assert [(h[0], text[h[1]:h[2]]) for h in whole] == [
        (2, "is it 42?"), (4, "東京"), (1, "paris"), (5, "paris"), (6, "a" * 19)]
    for chunk in range(1, 12):
        monkeypatch.setattr(contamination, "CHUNK", chunk)
        assert index.find(text) == whole and index.find("comparison parisian") == []


@pytest.mark.parametrize("block", [4 << 20, 300])
def test_tables(spark, block):
    rows = documents()
    items = [(i, sentence(random.Random(i), 30)) for i in range(5)] + [(None, None), (2, "")]
    rows += [(400 + i, f"x {items[i % 5][1]} y", None, None, None) for i in range(7)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("source", "item_id")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_leaks(docs, benchmark, block).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(400 + i, i % 5) for i in range(7)]
    clean = contamination.drop_leaks(docs, benchmark, block)
    assert clean.columns == docs.columns and clean.count() == len(rows) - 7
    assert contamination.find_leaks(docs.limit(0), benchmark.limit(0)).count() == 0
