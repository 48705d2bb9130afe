"""One job for each operator over whole tables: functions of (spark, folder), where the folder
holds ``documents.parquet``, ``labels.parquet``, ``pages.parquet`` and ``embeddings.parquet``.

Tokenizer files are looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
Rows are set aside for measuring by the CRC-32 of their id, so every run sets aside the same ones.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsync.functions.storage import checkpoint_root
from catalogsync.llm import (context_tree, inner_products, packing, quality_rules, sharding, shingle_join, simhash_dedup,
                             source_mixing, token_counts, toxic_segments, warc_zstd)

FOLDS = 5
TOXIC_FOLD, MODEL_FOLD = 0, 1
TOKEN_LIMIT = 512


def _fold(name: str = "doc_id") -> Column:
    return F.crc32(F.col(name).cast("string")) % FOLDS


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality_rules.build_ledger(documents(spark, folder))
    ledger = quality_rules.apply_policy(ledger, quality_rules.POLICIES["v1"])
    return ledger.withColumn("base_failed", ~quality_rules.passes(quality_rules.POLICIES["base"]))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = simhash_dedup.near_duplicates(documents(spark, folder), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document whose sets of four-word shingles are equal by 85 per cent."""
    return shingle_join.similar_documents(documents(spark, folder), width=4, percent=85)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic, learned without the documents set aside."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = toxic_segments.fit(docs, labels, use=_fold() != TOXIC_FOLD)
    return toxic_segments.score(docs, model).select(
        "doc_id", (F.coalesce(_fold(), F.lit(-1)) == TOXIC_FOLD).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is read back from compressed archives, written to a new shared folder."""
    target = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    warc_zstd.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return warc_zstd.read_archives(spark, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under the byte model and under word counts, both learned
    without the documents set aside."""
    docs = documents(spark, folder)
    model = context_tree.fit(docs, train=_fold() != MODEL_FOLD)
    return context_tree.score(docs, model, known=True).select(
        "doc_id", (F.coalesce(_fold(), F.lit(-1)) == MODEL_FOLD).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score", "n_bytes")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, near each source's target."""
    checkpoint_root(spark)
    docs = documents(spark, folder).select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("size")).checkpoint()
    goal = source_mixing.source_targets(docs).withColumnRenamed("source", "_source")
    mixed = source_mixing.mix(docs, size=F.col("size"))
    return mixed.join(F.broadcast(goal), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("mix_copies")).alias("taken"))


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return inner_products.largest_products(vectors, is_query=F.col("vec_id") % 50 == 0, k=5)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens go in sequences of 2048."""
    return packing.pack(packing.pieces(documents(spark, folder), tokenizer_path()))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, 24 shards of nearly equal bytes."""
    return sharding.shard(documents(spark, folder), 24).select(
        "doc_id", F.col("shard_size").alias("size"), F.crc32("text").alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    counted = token_counts.count_tokens(documents(spark, folder), tokenizer_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
