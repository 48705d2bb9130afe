"""Reports over the plan and the extracted objects, for reviewing a migration before it runs.

Per-object reports read the per-entity table (one row per document and level), not the
per-hit rows, so a document returned many times by the search is counted once without a
de-duplication shuffle over the hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsync.functions import text
from catalogsync.functions.arrays import inline_rows
from catalogsync.operators import render
from catalogsync.operators.dictionary import classification_dictionary


def entity_objects(table: DataFrame, planned_only: bool) -> DataFrame:
    """Objects of the per-entity table, one row per (level, guid): entity objects come once
    per document; a column guid referenced from several documents keeps one of its rows."""
    objs = F.when(F.col("planned"), F.col("objects")) if planned_only else F.col("objects")
    return inline_rows(table, objs, "level").dropDuplicates(["level", "guid"])


def classification_usage(table: DataFrame, typedefs: DataFrame) -> DataFrame:
    """Assignments of every classification name per level, endorsements and undefined names
    included, with its definition status and display name."""
    objs = entity_objects(table, planned_only=False)
    entries = objs.select("level", "guid", F.explode("items").alias("x")).select(
        "level", "guid", F.col("x.type_name").alias("type_name"))
    usage = entries.groupBy("type_name", "level").agg(
        F.count(F.lit(1)).alias("n_assignments"), F.count_distinct("guid").alias("n_objects"))
    d = classification_dictionary(typedefs).select("name", "display_name", F.lit(True).alias("_def"))
    return usage.join(d, usage["type_name"] == d["name"], "left").select(
        "type_name", "level", "n_assignments", "n_objects",
        F.coalesce("_def", F.lit(False)).alias("defined"), "display_name")


def unused_classifications(table: DataFrame, typedefs: DataFrame) -> DataFrame:
    """Definitions that no extracted object uses."""
    objs = inline_rows(table, "objects", "level")
    used = objs.select(F.explode("items").alias("x")).select(F.col("x.type_name").alias("name")).distinct()
    return classification_dictionary(typedefs).join(used, "name", "left_anti").select(
        "name", "def_pos", "display_name")


def endorsement_summary(actions: DataFrame) -> DataFrame:
    e = actions.where(render.is_form(render.ENDORSEMENT_FORMS))
    return e.groupBy("level", F.get("tag_keys", 0).alias("endorsement")).agg(
        F.count(F.lit(1)).alias("n_actions"), F.count_distinct("guid").alias("n_objects"))


def label_frequency(table: DataFrame) -> DataFrame:
    """Per exact label text: objects carrying it and list entries."""
    first = F.slice(F.when(F.col("planned"), F.col("objects")), 1, 1)
    objs = inline_rows(table, first, "level").select("guid", "labels").dropDuplicates(["guid"])
    entries = objs.select("guid", F.explode("labels").alias("label"))
    return entries.groupBy("label").agg(F.count_distinct("guid").alias("n_objects"),
                                        F.count(F.lit(1)).alias("n_occurrences"))


def catalog_coverage(table: DataFrame) -> DataFrame:
    objs = entity_objects(table, planned_only=True)
    lv = F.col("level")
    described = F.col("description") != ""
    classified = F.exists("items", lambda x: ~x["is_endorsement"])

    def n(cond):
        return F.count_if(cond & F.col("guid").isNotNull())

    return objs.groupBy("catalog_name").agg(
        n(lv == "schema").alias("n_schemas"), n(lv == "table").alias("n_tables"),
        n(lv == "column").alias("n_columns"), n((lv == "table") & described).alias("n_tables_described"),
        n((lv == "column") & described).alias("n_columns_described"),
        n((lv == "column") & classified).alias("n_columns_classified"))


def column_type_census(columns: DataFrame) -> DataFrame:
    """Per source column type: distinct column guids and the type it maps to."""
    return columns.groupBy("data_type").agg(F.count_distinct("guid").alias("n_columns")).select(
        "data_type", text.map_column_type("data_type").alias("mapped_type"), "n_columns")


def description_quality(table: DataFrame) -> DataFrame:
    objs = entity_objects(table, planned_only=True)
    raw = F.col("user_description")

    def n(cond):
        return F.count_if(F.coalesce(cond, F.lit(False)))

    return objs.groupBy("level").agg(
        F.count(F.lit(1)).alias("n"), n(raw.isNull()).alias("n_null"),
        n(raw.isNotNull() & (text.strip_html(raw) == "")).alias("n_empty"),
        n(text.has_markup(raw)).alias("n_markup"),
        n(F.char_length(raw) >= 2000).alias("n_long"),
        n(raw.contains("\n") | raw.contains("\r")).alias("n_multiline"))


def name_collisions(actions: DataFrame) -> DataFrame:
    """Catalog, schema and table names that more than one source entity writes to."""
    keys = ["level", "catalog_name", "schema_name", "table_name"]
    writers = actions.where(F.col("level") != "column").select(*keys, "guid").distinct()
    return (writers.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_guids"), F.sort_array(F.collect_list("guid")).alias("guids"))
            .where(F.col("n_guids") > 1))


def statement_counts_by_form(actions: DataFrame) -> DataFrame:
    return actions.groupBy("form").agg(F.count(F.lit(1)).alias("n"))


def _folded_labels(table: DataFrame) -> DataFrame:
    """Every label of every catalog, schema and table, with ``normalized``, its form in lower case and
    without surrounding white space."""
    first = F.slice(F.when(F.col("planned"), F.col("objects")), 1, 1)
    objs = inline_rows(table, first, "level").select("guid", "labels").dropDuplicates(["guid"])
    entries = objs.select("guid", F.explode("labels").alias("label")).where(F.col("label").isNotNull())
    space = f"[{text.SPACE_CLASS}]+"
    return entries.withColumn("normalized", F.lower(F.regexp_replace("label", f"^{space}|{space}$", "")))


def label_variants(table: DataFrame) -> DataFrame:
    """Labels that differ only in case or surrounding white space: per normalised form
    (lower-cased, trimmed), the distinct spellings in use and the objects carrying each form.
    Each spelling would become a separate target tag."""
    return (_folded_labels(table).groupBy("normalized")
            .agg(F.sort_array(F.collect_set("label")).alias("spellings"),
                 F.count_distinct("guid").alias("n_objects"))
            .where(F.size("spellings") > 1)
            .select("normalized", F.size("spellings").alias("n_spellings"), "spellings", "n_objects"))


def label_objects(table: DataFrame) -> DataFrame:
    """The number of objects that carry each label, whatever its case and surrounding white space."""
    return _folded_labels(table).groupBy(F.col("normalized").alias("label")).agg(F.count_distinct("guid").alias("n_objects"))
