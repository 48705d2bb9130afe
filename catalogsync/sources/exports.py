"""Readers for the catalog exports, always under a declared schema.

Each reader takes a path to a Parquet table (a file or a folder of part files) or, with
``fmt="json"``, to JSON lines with the same fields. Declaring the schema avoids an inference
pass over the data and keeps a renamed or retyped export from silently changing the plan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogsync import config, schemas
from catalogsync.functions.sqltext import sql_beside

# DuckDB statement of the classification-definition reader.
READ_TYPEDEFS_SQL = sql_beside(__file__, "read_typedefs")


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.json(path, mode="PERMISSIVE")
    raise ValueError(f"unsupported export format: {fmt}")


def read_all_typedefs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every type definition row (all categories)."""
    return read_table(spark, path, schemas.TYPEDEFS, fmt)


def classification_defs(typedefs: DataFrame) -> DataFrame:
    """Classification definitions in document order; repeated names are kept."""
    return (typedefs.where(F.col("category") == config.CLASSIFICATION_CATEGORY)
            .select("def_pos", "name", "options", "description"))


def read_typedefs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Classification definitions: def_pos, name, options, description."""
    return classification_defs(read_all_typedefs(spark, path, fmt))


def read_typedef_document(spark: SparkSession, path: str) -> DataFrame:
    """Classification definitions from a raw typedef document ``{"classificationDefs": [...]}``,
    with def_pos the position in the document's list."""
    doc = spark.read.schema(schemas.TYPEDEF_DOCUMENT).json(path, multiLine=True)
    return (doc.select(F.posexplode("classificationDefs").alias("def_pos", "d"))
            .select(F.col("def_pos").cast("long").alias("def_pos"), "d.name", "d.options", "d.description"))


def read_hits(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Search hits with their result positions; hit_pos is carried, never re-derived."""
    return read_table(spark, path, schemas.HITS, fmt)


def read_dumps(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Fetched entity documents as JSON text: id, body, fetched_at."""
    return read_table(spark, path, schemas.DUMPS, fmt)


def read_entity_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.ENTITY_EVENTS, fmt)


def read_target_tags(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.TARGET_TAGS, fmt)


def read_target_comments(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.TARGET_COMMENTS, fmt)


def read_target_objects(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.TARGET_OBJECTS, fmt)


@dataclass(frozen=True)
class ExportFolder:
    """A folder holding the exports as ``<name>.parquet``, read lazily by name."""

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def typedefs(self) -> DataFrame:
        return read_typedefs(self.spark, self._path("typedefs"))

    def all_typedefs(self) -> DataFrame:
        return read_all_typedefs(self.spark, self._path("typedefs"))

    def hits(self) -> DataFrame:
        return read_hits(self.spark, self._path("hits"))

    def dumps(self) -> DataFrame:
        return read_dumps(self.spark, self._path("dumps"))

    def entity_events(self) -> DataFrame:
        return read_entity_events(self.spark, self._path("entity_events"))

    def target_tags(self) -> DataFrame:
        return read_target_tags(self.spark, self._path("target_tags"))

    def target_comments(self) -> DataFrame:
        return read_target_comments(self.spark, self._path("target_comments"))

    def target_objects(self) -> DataFrame:
        return read_target_objects(self.spark, self._path("target_objects"))

    def path(self, name: str) -> str:
        return self._path(name)
