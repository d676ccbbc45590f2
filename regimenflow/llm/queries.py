"""The text operators over a folder of tables, one function of (session, folder) each.

Findings that are lists (spans, token ids, decoded bytes) come out as counts
and digests, so that two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from regimenflow.llm import (bpe, decontamination, html_text, licenses, line_dedup, quality, secrets, sharding,
                             simhash, token_counts, toxicity)
from regimenflow.llm.storage import read_table

#: A quarter of all documents, by id, never teaches the toxicity model.
HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"
TOXIC_FROM = 0.3
SHARDS = 16


def tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule figures, likeness to trusted text and verdict of each document."""
    scored = quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select(*(c for c in scored.columns if c != "likeness"), "likeness")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and how much of it fits into 1,024 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"),
                                     os.path.join(tokenizer_folder(), "byte_bpe_50k.json"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and evidence of each document; the held-out quarter teaches nothing."""
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents"),
                                     read_table(spark, folder, "labels").where(f"not ({HELD_OUT})"))
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and tags of each document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    ranks = bpe.token_ranks(tokenizer_folder())
    decoded = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of the secrets in each document."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(number(kind) for kind, *_ in secrets.PATTERNS), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return (html_text.extract_text(read_table(spark, folder, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without lines that repeat an earlier one."""
    return line_dedup.dedup_lines(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of each document when all are cut into 16 shards of nearly equal size, in order of their ids."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", sharding.text_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
