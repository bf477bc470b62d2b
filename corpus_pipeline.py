"""From raw documents to shards of training text.

Each stage takes the documents that the one before kept and returns documents with
the same columns; the last one adds the shard. Run it with ``run(spark, folder)``,
where ``folder`` holds ``documents``, ``labels`` and ``benchmark`` as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.llm import contamination, jobs, mixing, quality, sharding, simhash
from quantlake.session import work_dir


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents drawn as text of the labelled target kind."""
    return quality.select_documents(docs, jobs.good_documents(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out each source to its target share of words."""
    return mixing.draw_mix(docs, cut_text=True).withColumn("n_chars", F.length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard that each document is to be written to."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality classifier", select_quality),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
