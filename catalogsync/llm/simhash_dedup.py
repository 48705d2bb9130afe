"""Near-duplicate documents by SimHash fingerprints, found through deletion-variant signatures.

A fingerprint of 64 bits is cut into two halves. If two fingerprints differ in at most three
bits, one of the halves differs in at most one. Each half is therefore indexed once for each of
its 32 positions with that bit left out: two halves that differ in at most one bit share such a
variant. An equality join on the variants finds the candidates, and the number of differing bits
decides.

Defined cases: a null or empty text has fingerprint zero and is linked like any other; repeated
rows and texts share a fingerprint, which is indexed once; a null id never names a component
unless all ids in it are null; extra columns are ignored; very long texts are used whole; an empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsync.functions.storage import checkpoint_root
from catalogsync.llm.components import connected_components

SEED = 42
#: Fingerprints under one variant up to which they are compared pair by pair.
PAIRED = 16
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The fingerprint of one lower-cased text: the majority of each bit over the hashes of its
    shingles, worked through in blocks so that a long text needs no more memory than a short one."""
    words = text.split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[shingle - 1:] or ends.tolist()[-1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(ends), BLOCK):
        h = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i:i + BLOCK], ends[i:i + BLOCK])], "<u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint's bits as a long."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(1).cast(pa.binary())
            fps = np.fromiter((fingerprint((t.as_py() or b"").lower(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        rows, f"doc_id {kind}, fp long")


def _variants(fps: DataFrame) -> DataFrame:
    """``fp`` under its 64 keys: the half and position left out, above the half without that bit."""
    return fps.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("i")).selectExpr("fp", """
        shiftleft(cast(i AS bigint), 32)
        | (if(i < 32, fp & 4294967295L, shiftrightunsigned(fp, 32)) & ~shiftleft(1L, i % 32)) AS key""")


def _close(distance: int):
    return F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= distance


def _crowd_links(fps: DataFrame) -> DataFrame:
    """Links of fingerprints at two or fewer differing bits, without comparing pairs: these are
    the ones that share a value at one or no bit from either, so each is listed under itself and
    its 64 neighbours, and everything under a value is joined to the smallest there."""
    near = F.expr("concat(array(0L), transform(sequence(0, 63), i -> shiftleft(1L, i)))")
    at = fps.select("fp", F.explode(near).alias("bit")).select("fp", F.col("fp").bitwiseXOR(F.col("bit")).alias("at"))
    least = at.groupBy("at").agg(F.min("fp").alias("v"), F.max("fp").alias("top")).where("v < top").select("at", "v")
    return at.join(least, "at").select(F.col("fp").alias("u"), "v").where("u <> v")


def links(fps: DataFrame, distance: int = 2) -> DataFrame:
    """Edges ``u``, ``v`` between distinct fingerprints (``fp``) that connect exactly those
    within ``distance`` (at most 2) differing bits of each other, directly or through others.

    Variants with up to ``PAIRED`` fingerprints are joined with themselves. What lies under
    more crowded ones, as large groups of near copies do, is linked in linear time instead."""
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2")
    keyed = _variants(fps)
    shared = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("fp").alias("u"), F.max("fp").alias("v"))
              .where("n > 1").checkpoint())
    twos = shared.where("n = 2").select("u", "v")
    more = keyed.join(shared.where("n > 2").select("key", "n"), "key").checkpoint()
    few = more.where(F.col("n") <= PAIRED)
    pairs = (few.select("key", F.col("fp").alias("u")).join(few.select("key", F.col("fp").alias("v")), "key")
             .where("u < v").select("u", "v"))
    found = twos.union(pairs).where(_close(distance))
    crowd = more.where(F.col("n") > PAIRED).select("fp").distinct()
    return found.union(_crowd_links(crowd) if distance == 2 else _exact_crowd(crowd, distance)).distinct()


def _exact_crowd(fps: DataFrame, distance: int) -> DataFrame:
    """Links at one differing bit: each fingerprint with its neighbour that has one bit more."""
    if distance == 0:
        return fps.select(F.col("fp").alias("u"), F.col("fp").alias("v")).where("false")
    up = fps.select(F.col("fp").alias("u"), F.explode(F.sequence(F.lit(0), F.lit(63))).alias("i")).selectExpr(
        "u", "u | shiftleft(1L, i) AS v").where("u <> v")
    return up.join(fps.select(F.col("fp").alias("v")), "v").select("u", "v")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fp`` and ``component_id``, the smallest id reachable
    through links of at most ``distance`` differing bits."""
    checkpoint_root(docs.sparkSession)
    by_doc = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    fps = by_doc.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    parts = connected_components(links(fps.select("fp"), distance))
    grouped = fps.join(parts.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(named, "component").select("fp", "component_id")
    return by_doc.join(classes, "fp").select("doc_id", "fp", "component_id")
