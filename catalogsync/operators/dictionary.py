"""The classification dictionary: technical name to the display name used in tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsync import config
from catalogsync.functions import text
from catalogsync.functions.sqltext import sql_beside

# DuckDB statements of the dictionary jobs.
CLASSIFICATION_DICTIONARY_SQL = sql_beside(__file__, "classification_dictionary")
ESCAPE_LITERALS_SQL = sql_beside(__file__, "escape_literals")
SLUGIFY_NAMES_SQL = sql_beside(__file__, "slugify_names")


def classification_dictionary(typedefs: DataFrame) -> DataFrame:
    """One row per classification name: the latest definition (largest def_pos) wins.

    display_name is options['displayName'] when options is not NULL, else description; an
    options map without a displayName (or mapping it to NULL) gives NULL, a missing display
    name rather than a fallback. Accepts all typedefs or classification rows only.

    The dictionary is bounded by the number of definitions, not by the catalog; joins
    against it are left to Spark's size-checked broadcast, with a shuffle join beyond it."""
    if "category" in typedefs.columns:
        typedefs = typedefs.where(F.col("category") == config.CLASSIFICATION_CATEGORY)
    display = (F.when(F.col("options").isNotNull(), F.try_element_at("options", F.lit("displayName")))
               .otherwise(F.col("description")))
    latest = F.max_by(F.struct(F.col("def_pos"), display.alias("display_name")), F.col("def_pos"))
    return (typedefs.groupBy("name").agg(latest.alias("d"))
            .select("name", "d.def_pos", "d.display_name"))


def slugify_names(typedefs: DataFrame) -> DataFrame:
    """Tag-safe identifiers for every display name."""
    d = classification_dictionary(typedefs).where(F.col("display_name").isNotNull())
    return d.select("name", "display_name", text.slugify("display_name").alias("slug"))


def escape_literals(typedefs: DataFrame) -> DataFrame:
    """Display names escaped for SQL literals: the compat way and the safe way."""
    d = classification_dictionary(typedefs).where(F.col("display_name").isNotNull())
    return d.select("name", "display_name",
                    text.escape_compat("display_name").alias("compat"),
                    text.escape_safe("display_name").alias("safe"))
