"""Cheap estimates for sizing and dashboards over very large exports.

Distinct counts use HyperLogLog++ and quantiles use Greenwald-Khanna sketches; both are
merged map-side, so a busy catalog or level is never one large group in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsync.operators.reports import entity_objects

# Relative standard deviation of the distinct-count sketch (the error bound is several times it).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Share of all entries above which a classification is reported.
TOP_SHARE = 0.01


def approx_distinct_columns_per_catalog(columns: DataFrame) -> DataFrame:
    """Estimated distinct (schema, table, column) names per catalog; ``columns`` holds
    catalog_name, schema_name, table_name and column_name."""
    triple = F.struct("schema_name", "table_name", "column_name")
    return columns.groupBy("catalog_name").agg(
        F.approx_count_distinct(triple, DISTINCT_RSD).cast("double").alias("approx_columns"))


def approx_description_length_quantiles(table: DataFrame) -> DataFrame:
    objs = entity_objects(table, planned_only=True)
    q = F.percentile_approx(F.char_length("description"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return objs.groupBy("level").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "level", "n", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"))


def approx_top_classifications(table: DataFrame, share: float = TOP_SHARE) -> DataFrame:
    """Classifications assigned to columns at least ``share`` of the time.

    Counts are exact: one hash aggregation over (name) with map-side combining costs no more
    than a sketch here, since the distinct names are few; the share uses one total computed
    as a scalar subquery."""
    cols = entity_objects(table, planned_only=True).where(F.col("level") == "column")
    entries = cols.select(F.explode(F.filter("items", lambda x: ~x["is_endorsement"])).alias("x")).select(
        F.col("x.type_name").alias("type_name"))
    counts = entries.groupBy("type_name").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select(
        "type_name", F.col("n").cast("double").alias("approx_count"))
