"""From raw documents to sharded training data, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightledger.llm.decontamination import drop_leaking
from nightledger.llm.frames import stage
from nightledger.llm.mixing import mix_documents
from nightledger.llm.quality_rules import clean_documents
from nightledger.llm.sharding import assign_shards
from nightledger.llm.simhash import drop_near_duplicates


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failed lines, then the documents that fail or lose too much."""
    return clean_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return drop_leaking(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by their source's weight, in training order."""
    return mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each row its shard and its slot in it. The slots keep the training order."""
    return assign_shards(docs, as_written=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``. Each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), "pipeline")
    return docs
