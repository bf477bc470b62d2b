"""Counts against the ``tokenizers`` library on whole texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from quantlake.llm import tokens
from tests.llm.rows import SCHEMA, documents, sentence


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def definition(path):
    with open(path, encoding="utf-8") as file:
        return file.read()


def test_table_matches_library(spark, path, definition):
    rows = documents()
    plain = Tokenizer.from_file(path)
    found = tokens.count_tokens(spark.createDataFrame(rows, SCHEMA), definition).collect()
    want = sorted((r[0], len((r[1] or "").encode()), len(plain.encode(r[1] or "", add_special_tokens=False))) for r in rows)
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == want
    assert all(r.over_limit == (r.n_tokens > 1024) for r in found)


def test_spliced_chunks_equal_whole_texts(path, definition):
    plain, encoder, rng = Tokenizer.from_file(path), tokens.Encoder(definition), random.Random(4)
    texts = [sentence(rng, 900), "x" * 5000, "漢字かな" * 700, "a  \n\n b\t" * 600, "!? ..." * 500, "I'll we've\r\n" * 300,
             ("one<|endoftext|> two <|endoftext|>" * 200), " " * 3000 + "end", "  word " * 500,
             "".join(rng.choice("ab1 '\n.é<|>🙂") for _ in range(6000))]
    for text in texts:
        want = len(plain.encode(text, add_special_tokens=False))
        for chunk, overlap in ((97, 20), (500, 60), (2000, 300)):
            assert encoder.count(text, chunk, overlap) == want


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file, \
            pytest.raises(ValueError, match="byte-level"):
        tokens.Encoder(file.read())


def test_very_long_white_space(path, definition):
    plain, encoder = Tokenizer.from_file(path), tokens.Encoder(definition)
    runs = [" " * 1_500_000, "\n" * 1_500_000, "\t" * 30_001, " \n\u2003" * 9_000, " " * 10_000, "\n" * 9_999 + " "]
    for run in runs:
        for text in (run, f"a{run}", f"{run}b", f"one two{run}three.{run}\x1c{run}"):
            assert encoder.count(text) == len(plain.encode(text, add_special_tokens=False))


def test_large_ids_beside_a_missing_one(spark, definition):
    rows = [(2**53 + 1, "a"), (None, "b"), (2**53 + 3, "c")]
    found = tokens.count_tokens(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), definition)
    assert {r.doc_id for r in found.collect()} == {2**53 + 1, None, 2**53 + 3}
