"""Quality selection by importance resampling.

Two generative models of n-grams, one of the target text and one of the raw corpus, give each document the weight p_target / p_raw. Documents are then drawn
without replacement in proportion to their weights: Gumbel noise is added to the log
weights and the largest keys stay.

The n-grams are words, the first characters of longer words, and the fact that words
repeat at once. Each counts once per document, as a text that repeats its own words
does not make them common elsewhere.

The raw corpus contains the target kind of text, so an n-gram that only target text
uses is more frequent there by one constant factor. Weights are relative to that
factor: an n-gram of ordinary target text weighs nothing, and one that target text
avoids pulls a document down, however long the document is.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlake.llm.corpus import hide_own_names, keep, show_own_names

#: Leading hash bits that all n-grams of a word share, and how many n-grams are sent to a scoring task at a time.
SHARED_BITS = 12
PART_GRAMS = 1 << 22
TOKEN = re.compile(r"\w+|[^\w\s]+")
PREFIXES = (6, 8)
REPEATS = "\0repeats"
#: Up to so many target ids are sent to every executor; with more, the texts are moved to their ids.
SENT_IDS = 2_000_000
#: Pseudo-count of the target model at the corpus rate.
PRIOR = 0.5
#: An n-gram counts if its deviation is this many standard deviations, and this much in log terms.
SIGNIFICANT, LEAST = 3.5, 1.2
#: Scale of the noise: below 1, documents near in weight still change places, clearly worse ones rarely win.
TEMPERATURE = 0.2
#: Texts are hashed together up to about this many characters.
BATCH_CHARS = 1 << 22


def _distinct(text: str) -> set[str]:
    """The distinct words and signs of a text, and a mark if many follow themselves."""
    tokens = TOKEN.findall(text)
    again = sum(map(eq, tokens, tokens[1:])) + sum(map(eq, tokens, tokens[2:]))
    return {*tokens, REPEATS} if again > len(tokens) / 4 else set(tokens)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the word of each distinct word per text, and the n-grams of each word as 64-bit hashes.

    A word has a row for itself and for each prefix; words shorter than a prefix stand
    there themselves. The leading bits come from the shortest prefix, so that all
    n-grams of a word are in the same part of a model.
    """
    words = [_distinct(t) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    codes, distinct = pd.factorize(np.array([w for of in words for w in of], object))
    grams = [distinct, *(np.array([w[:n] + "-" if len(w) >= n else w for w in distinct], object) for n in PREFIXES)]
    hashes = np.stack([pd.util.hash_array(g, categorize=False) for g in grams]) if len(distinct) \
        else np.empty((len(grams), 0), np.uint64)
    own = np.uint64((1 << 64 - SHARED_BITS) - 1)
    return owner, codes, (hashes & own | hashes[1] & ~own).view(np.int64)


def _count(texts: list[str], chosen: np.ndarray) -> pd.DataFrame:
    """Texts, and chosen texts, that hold each n-gram."""
    owner, codes, grams = _grams(texts)
    raw, target = (np.bincount(c, minlength=grams.shape[1]) for c in (codes, codes[chosen[owner]]))
    new = np.stack([np.full(grams.shape[1], True), *(grams[1:] != grams[0])])
    return pd.DataFrame({"gram": grams[new], "raw": np.broadcast_to(raw, grams.shape)[new],
                         "target": np.broadcast_to(target, grams.shape)[new]})


def _score(texts: list[str], known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log weight of each text: the sum over its distinct words. Of a word's n-grams the most telling one counts."""
    owner, codes, grams = _grams(texts)
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return np.bincount(owner, np.where(known[at] == grams, weights[at], 0).min(axis=0)[codes], len(texts))


def _pieces(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in runs of bounded length; NULL counts as empty."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size > BATCH_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


def fit_weights(documents: DataFrame, target_ids: DataFrame) -> list[Broadcast]:
    """The n-grams that target text avoids, sorted, with their log weights, in parts of about ``PART_GRAMS``.

    The raw model counts all documents, the target model those whose ``doc_id`` is in
    ``target_ids``.
    """
    chosen = target_ids.select("doc_id").dropna().distinct().withColumn("chosen", F.lit(True))
    marked = documents.select("doc_id", "text") \
        .join(F.broadcast(chosen) if chosen.count() <= SENT_IDS else chosen, "doc_id", "left") \
        .select("text", F.coalesce("chosen", F.lit(False)).alias("chosen"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at, flags = 0, batch["chosen"].to_numpy(bool)
            for piece in _pieces(batch["text"]):
                yield _count(piece, flags[at:at + len(piece)])
                at += len(piece)

    # An n-gram is expected in at most as many target texts as texts, so rarer ones can never be clear.
    counts = keep(marked.mapInPandas(count, "gram long, raw long, target long").groupBy("gram")
                  .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).where(F.col("raw") > SIGNIFICANT**2))
    clear = _log_weights(counts)
    parts = math.ceil(clear.count() / PART_GRAMS)
    return [_send(clear.where(F.shiftrightunsigned("gram", 64 - SHARED_BITS) % parts == part)) for part in range(parts)]


def _log_weights(counts: DataFrame) -> DataFrame:
    """Log of p_target / p_raw, relative to its usual value in target text, where it is low and not by chance."""
    ratios = counts.where("target > 0").groupBy(F.round(F.log(F.col("target") / F.col("raw")), 3).alias("ratio")) \
        .agg(F.sum("target").alias("target")).toPandas().sort_values("ratio")
    half = np.searchsorted(ratios["target"].cumsum(), ratios["target"].sum() / 2)
    usual = math.exp(ratios["ratio"].iloc[half]) if len(ratios) else 0.0
    expected = F.col("raw") * usual
    weight = F.log((F.col("target") + PRIOR) / (expected + PRIOR))
    return counts.where((expected - F.col("target") > SIGNIFICANT * F.sqrt(expected)) & (weight < -LEAST)) \
        .select("gram", weight.alias("weight"))


def _send(part: DataFrame) -> Broadcast:
    table = part.toArrow().sort_by("gram")
    return part.sparkSession.sparkContext.broadcast((table["gram"].to_numpy(), table["weight"].to_numpy()))


def _weigh(documents: DataFrame, model: list[Broadcast]) -> DataFrame:
    """The documents with ``_weight``, their log importance weight; 0 for NULL or empty texts.

    Each further part of the model is one more pass, so that a task holds one part at a time.
    """
    weighed = documents.withColumn("_weight", F.lit(0.0))
    for number, part in enumerate(model):
        weighed = (keep(weighed) if number else weighed).withColumn(
            "_weight", F.col("_weight") + log_weight(part, F.col("text")))
    return weighed


def log_weight(part: Broadcast, text: Column) -> Column:
    """What one part of a model adds to the log importance weight of a text."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([np.empty(0), *(_score(piece, *part.value) for piece in _pieces(texts))]))

    return score(text)


def _noise(seed: int) -> Column:
    """Scaled Gumbel noise that depends on ``doc_id`` and the seed alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / 2.0**53
    return -TEMPERATURE * F.log(-F.log(uniform))


def _kth_largest(keys: DataFrame, k: int, few: int = 10_000) -> float:
    """The ``k``-th largest ``key``, by narrowing a range until it holds few rows."""
    low, high, above = float("-inf"), float("inf"), 0
    while True:
        inside = keys.where((F.col("key") >= low) & (F.col("key") <= high))
        n = inside.count()
        if n <= few:
            return sorted((r[0] for r in inside.select("key").collect()), reverse=True)[k - above - 1]
        place = 1 - (k - above) / n
        new_low, new_high = inside.agg(F.percentile_approx(
            "key", [max(0.0, place - 0.001), min(1.0, place + 0.001)], 20_000)).first()[0]
        if place < 0.001:
            new_low = low
        if place > 0.999:
            new_high = high
        if (new_low, new_high) == (low, high):  # one key repeats
            return new_low
        low, high = new_low, new_high
        above = keys.where(F.col("key") > high).count()


def resample(documents: DataFrame, target_ids: DataFrame, k: int | None = None,
             seed: int = 17) -> tuple[DataFrame, list[Broadcast], float]:
    """Draw ``k`` documents by importance weight, raised to 1 / ``TEMPERATURE``.

    Returns the drawn ``doc_id`` with ``log_weight`` and ``key``, the fitted model and
    the smallest key drawn. By default ``k`` is the number of documents that the corpus
    holds of the target kind: the sum of all weights, each at most 1. Documents with
    equal keys (repeated rows) are drawn together. NULL and empty texts have log
    weight 0. Without any target document all weights are equal and all are drawn.
    """
    model = fit_weights(documents, target_ids)
    scored = keep(_weigh(documents.select("doc_id", "text"), model).select("doc_id", F.col("_weight").alias("log_weight"))
                  .withColumn("key", F.col("log_weight") + _noise(seed)))
    if k is None:
        k = round(scored.agg(F.sum(F.exp(F.least("log_weight", F.lit(0.0))))).first()[0] or 0)
    least = _kth_largest(scored, k) if k else float("inf")
    return scored.where(F.col("key") >= least), model, least


def select_documents(documents: DataFrame, target_ids: DataFrame, k: int | None = None,
                     seed: int = 17) -> DataFrame:
    """The drawn documents with all their columns. Decides as ``resample`` does, without moving the texts."""
    _, model, least = resample(documents, target_ids, k, seed)
    weighed = _weigh(hide_own_names(documents), model)
    return show_own_names(weighed.where(F.col("_weight") + _noise(seed) >= least).drop("_weight"))
