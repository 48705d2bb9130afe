"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsync.functions.storage import checkpoint_root


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (u, v: long).

    Alternates two steps until nothing changes: each node hangs its larger neighbours on its
    smallest one, then its smaller neighbours and itself. Both are a minimum for each node,
    combined before the shuffle, and a join on the node; the number of steps grows with the
    logarithm of the graph's diameter. Each step is written to the checkpoint folder, so lost
    executors cost no more than the current step. No edges give no rows.
    """
    checkpoint_root(edges.sparkSession)
    edges = (edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .distinct().checkpoint())
    before, after = None, _state(edges)
    while after != before:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        edges = edges.checkpoint()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", "m")).where("u <> v").distinct().checkpoint())
        before, after = after, _state(edges)
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
