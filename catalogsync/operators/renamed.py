"""Target tables that the migration no longer names, matched by their columns with those it adds.

Two tables match if they share at least four fifths of all their column names. Names are put in order
from the rarest to the most frequent. Tables that match then share a name among the first few of both,
so only tables that do are compared, and each pair is compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE = ["catalog_name", "schema_name", "table_name"]


def unmatched_tables(objects: DataFrame, target_objects: DataFrame) -> DataFrame:
    """Tables that only the target (``old``) or only the migration has, with the distinct names of their
    columns in lower case. Tables without columns are left out."""
    def rows(df: DataFrame, old: bool) -> DataFrame:
        named = df.where(F.col("level").isin("table", "column")).dropna(subset=TABLE)
        return named.select(*TABLE, F.lit(old).alias("old"), (F.col("level") == "table").alias("is_table"),
                            F.when(F.col("level") == "column", F.lower("column_name")).alias("name"))

    def side(old: bool) -> Column:
        mine = F.col("old") == old
        return F.struct(F.max(mine & F.col("is_table")).alias("there"), F.collect_set(F.when(mine, F.col("name"))).alias("columns"))

    tables = rows(target_objects, True).unionByName(rows(objects, False)).groupBy(*TABLE).agg(
        side(True).alias("target"), side(False).alias("source"))
    one_sided = tables.where(F.col("target.there") != F.col("source.there"))
    columns = F.when(F.col("target.there"), F.col("target.columns")).otherwise(F.col("source.columns"))
    return one_sided.select(*TABLE, F.col("target.there").alias("old"), columns.alias("columns")).where(F.size("columns") > 0)


def renamed_tables(objects: DataFrame, target_objects: DataFrame) -> DataFrame:
    """Every old and new table that match, with the number of shared names and their share of all names."""
    tables = unmatched_tables(objects, target_objects).checkpoint()
    names = tables.select(*TABLE, "old", F.explode("columns").alias("name"))
    ranked = names.join(names.groupBy("name").agg(F.count(F.lit(1)).alias("n")), "name")
    columns = F.transform(F.array_sort(F.collect_list(F.struct("n", "name"))), lambda c: c["name"])
    tables = ranked.groupBy(*TABLE, "old").agg(columns.alias("columns")).withColumn("size", F.size("columns"))
    # A match shares at least four fifths of either table's names, so it can't miss all of these.
    first = F.slice("columns", F.lit(1), F.col("size") - F.ceil(F.col("size") * 4 / F.lit(5)).cast("int") + 1)
    tables = tables.withColumn("first", first).select("*", F.explode("first").alias("name"))

    def side(old: bool, prefix: str) -> DataFrame:
        return tables.where(F.col("old") == old).select("name", *[F.col(c).alias(f"{prefix}_{c}") for c in (*TABLE, "columns", "size", "first")])

    once = F.get(F.array_intersect("old_first", "new_first"), 0) == F.col("name")
    alike = (F.col("old_size") * 5 >= F.col("new_size") * 4) & (F.col("new_size") * 5 >= F.col("old_size") * 4)
    pairs = side(True, "old").join(side(False, "new"), "name").where(alike & once)
    shared = F.size(F.array_intersect("old_columns", "new_columns")).cast("long")
    compared = pairs.withColumn("n_shared", shared).withColumn("n_all", F.col("old_size") + F.col("new_size") - F.col("n_shared"))
    return compared.where(F.col("n_shared") * 5 >= F.col("n_all") * 4).select(
        *[f"old_{c}" for c in TABLE], *[f"new_{c}" for c in TABLE], "n_shared", (F.col("n_shared") / F.col("n_all")).alias("similarity"))
