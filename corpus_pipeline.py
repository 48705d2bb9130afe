"""From raw documents to packed training sequences, in stages that are written and read again.

Each stage takes (spark, docs, folder), where the folder holds the tables the documents come from,
works on all documents its predecessor kept, and returns them with the same columns; the last one
returns where each document's tokens go.

    from corpus_pipeline import run
    sequences = run(spark, "hdfs:///corpora/2026-09")
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsync.functions.storage import checkpoint_root
from catalogsync.llm import packing, quality_rules, simhash_dedup, source_mixing, toxic_segments
from catalogsync.llm.jobs import tokenizer_path


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules. A null or empty text fails them; repeated rows stand
    or fall together; null ids and other columns don't matter; no documents give none."""
    ledger = quality_rules.build_ledger(docs, keep=True)
    return ledger.where(quality_rules.passes(quality_rules.POLICIES["v1"])).select("document.*")


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, judged by their texts alone, however long.
    A null or empty text has no toxic passage; a document without an id or label is judged like any other.
    Without labels all documents stay; with labels of one kind, all share its verdict."""
    model = toxic_segments.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxic_segments.score(docs, model, keep=True).where("score <= 0.5").select("document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id. Documents that share
    an id are told apart by their texts; one without an id stays only if no other of its group has one."""
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text")).alias("key")
    groups = simhash_dedup.near_duplicates(docs.select(key, "text"), shingle=3, distance=2, id_col="key")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    # With keys of one type, documents dealt out for the join needn't move again to drop repeated rows.
    rows = docs.select(key.cast(first.schema["key"].dataType).alias("key"), F.struct("*").alias("document"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def source_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents, some of them repeatedly, so that sources reach their target weights. Documents without
    a source count as one more source; repeated rows are documents of their own; no documents give none."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("document"))
    mixed = source_mixing.mix(rows, size=source_mixing.word_count(F.col("document.text"))).where("mix_copies > 0")
    copies = mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))
    return copies.select("document.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences. Only texts longer than a sequence are cut; a null or empty
    text is its closing token alone; repeated rows and null ids are packed like others."""
    return packing.pack(packing.pieces(docs, tokenizer_path()))


STAGES = [
    ("quality rules", quality),
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("source weights", source_weights),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each result is a table in the checkpoint folder,
    so a stage that fails can be repeated from the one before."""
    target = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{i}")
        docs = spark.read.parquet(f"{target}/{i}")
    return docs
