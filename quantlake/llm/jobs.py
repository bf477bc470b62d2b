"""Entry points ``(spark, folder) -> DataFrame`` that run the operators over whole tables.

``folder`` holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``
as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.llm import (contamination, credentials, filter_audit, inner_products, mixing, neighbours, pages, passages,
                           quality, resampling, sharding, simhash, tokens)
from quantlake.session import work_dir

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_findings(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Credentials per document: counts by kind, and their positions as text and as a digest.

    ``ledger`` is where contents already scanned are kept from run to run; by default
    the run has a ledger of its own.
    """
    versions = _table(spark, folder, "documents").select("doc_id", F.col("text").alias("content"))
    found = credentials.findings_by_path(versions, credentials.update_ledger(
        versions, ledger or work_dir(spark, "credential_ledger")))

    def count(rule: int):
        return F.size(F.filter("findings", lambda f: f["rule"] == rule)).cast("long")

    spans = credentials.span_text(F.col("findings"))
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because an earlier one holds the same 50-word passage."""
    found = passages.repeated_passages(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.draw_mix(_table(spark, folder, "documents")).select(
        "doc_id", F.col("size").cast("long").alias("size"), "source_size", "target", "taken")


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that mark target text: good quality and not toxic."""
    return _table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn as target-like text, with their log importance weights."""
    return quality.resample(_table(spark, folder, "documents"), good_documents(spark, folder))[0]


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold benchmark items, exactly or with small edits."""
    return contamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens per document. ``tokenizer`` is a JSON file, by default one in ``TOKENIZER_DIR``."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return tokens.count_tokens(_table(spark, folder, "documents"), file.read())


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest id among its near copies."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, none above 8 MiB of text."""
    # Sizes are taken first, so that the texts themselves need not be moved.
    sized = _table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sharding.assign_shards(sized).select("doc_id", "n_bytes", "shard", "shard_bytes")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    found = pages.extract_main_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest whole-number inner product with every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return inner_products.largest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def benchmark_like_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their wording is like the benchmark's."""
    return resampling.draw_like(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each language, for every order of applying them."""
    return filter_audit.audit_text_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
