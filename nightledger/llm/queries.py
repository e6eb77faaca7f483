"""The operators applied to whole tables of a folder, one function per job."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm import decontamination, quality_model, quality_rules, repeated_text, secret_scan, sharding, simhash, token_files, url_rules, warc
from nightledger.session import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    return simhash.fingerprint_groups(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it stays."""
    return quality_rules.judge_documents(_table(spark, folder, "documents")).select("doc_id", *quality_rules.MEASURES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot, and its shard once there is one more."""
    docs = sharding.assign_shards(_table(spark, folder, "documents"))
    columns = ["doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"]
    return docs.select(*columns)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record as read back from the web archives that hold them."""
    return warc.archive_pages(_table(spark, folder, "pages")).drop("payload")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and which site rule decided."""
    return url_rules.judge_urls(_table(spark, folder, "pages").select("page_id", "url")).drop("url")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being a good one, learned from the labels that are not held out."""
    return quality_model.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def token_files_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, as read from the written files."""
    path = fresh_dir(spark, "token-ids")
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer, end_id=2)

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        bounds, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4")
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.int64())

    rows = token_files.read_token_files(spark.read.parquet(path))
    return rows.select("doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left without it."""
    docs = repeated_text.remove_repeats(_table(spark, folder, "documents"), keep_first=False)
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds a secret, how many of each form, and a digest of those found by their form."""
    rows = secret_scan.scan_secrets(_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    formed = F.filter("spans", lambda s: s.kind != secret_scan.NOVEL)
    return rows.select("doc_id", *map(number, secret_scan.KINDS), F.sha2(listed(formed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
