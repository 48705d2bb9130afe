"""Suggest a classification for unclassified columns from columns already classified.

Features of a column are its lower-cased name with digits and separators removed, and each word
of the name. Training counts (feature, classification) pairs over classified columns; for each
feature the most frequent classification and its share of the feature's columns form a
one-row-per-feature model. A column takes the suggestion of its most reliable feature (share
shrunk towards zero for rarely seen features); a column with no known feature gets the most
frequent classification, scored by its share of all labels.

Everything is a Spark aggregation or an equi-join on the feature; a feature shared by a large
share of all columns (say, ``id``) is a hot join key on the column side, which adaptive
execution splits, while the model side has one row per feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsync.functions.storage import checkpoint_root
from catalogsync.operators.reports import entity_objects

# Pseudo-count that shrinks the share of rarely seen features.
SHRINK = 2.0


def column_features(name: Column) -> Column:
    """Features of a column name: the whole name without digits or separators, and its words."""
    lowered = F.lower(F.coalesce(name, F.lit("")))
    words = F.filter(F.split(F.regexp_replace(lowered, r"[^\p{L}]+", " "), " "), lambda w: F.length(w) > 0)
    whole = F.array_join(words, "_")
    return F.array_distinct(F.concat(F.array(F.concat(F.lit("name:"), whole)),
                                     F.transform(words, lambda w: F.concat(F.lit("word:"), w))))


def labelled_columns(table: DataFrame) -> DataFrame:
    """Columns (one row per guid) with their ordinary classifications that have a display
    name, and a flag telling whether they carry any ordinary classification at all."""
    cols = entity_objects(table, planned_only=False).where(F.col("level") == "column")
    ordinary = F.filter("items", lambda x: ~x["is_endorsement"])
    labels = F.array_distinct(F.transform(F.filter(ordinary, lambda x: x["display_name"].isNotNull()),
                                          lambda x: x["type_name"]))
    return cols.select("guid", "column_name", labels.alias("labels"),
                       (F.size(ordinary) > 0).alias("classified"),
                       column_features(F.col("column_name")).alias("features"))


def train(labelled: DataFrame) -> DataFrame:
    """One row per feature: its best classification, the share of the feature's columns that
    carry it, and the number of such columns."""
    pairs = labelled.where(F.size("labels") > 0).select(
        "guid", F.explode("features").alias("feature"), "labels")
    per_feature = pairs.groupBy("feature").agg(F.count(F.lit(1)).alias("n_feature"))
    per_label = (pairs.select("feature", F.explode("labels").alias("label"))
                 .groupBy("feature", "label").agg(F.count(F.lit(1)).alias("n")))
    best = per_label.groupBy("feature").agg(F.max_by(F.struct("n", "label"), F.struct("n", "label")).alias("b"))
    return best.join(per_feature, "feature").select(
        "feature", F.col("b.label").alias("label"), "n_feature",
        (F.col("b.n") / (F.col("n_feature") + F.lit(SHRINK))).alias("score"))


def most_frequent_label(labelled: DataFrame) -> DataFrame:
    """The single most frequent classification and its share of all labels (one row)."""
    counts = labelled.select(F.explode("labels").alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.max_by("label", F.struct("n", "label")).alias("label"),
                      (F.max("n") / F.sum("n")).alias("score"))


def predict(model: DataFrame, columns: DataFrame, fallback: DataFrame) -> DataFrame:
    """Top suggestion per column of ``columns`` (guid, column_name, features)."""
    feats = columns.select("guid", F.explode_outer("features").alias("feature"))
    scored = feats.join(model, "feature", "left")
    best = scored.groupBy("guid").agg(
        F.max_by(F.struct("label", "score"), F.struct(F.coalesce("score", F.lit(-1.0)), "label")).alias("b"))
    fb = fallback.select(F.struct("label", "score").alias("fb")).scalar()
    fb_label, fb_score = fb["label"], fb["score"]
    return columns.select("guid", "column_name").join(best, "guid").select(
        "guid", "column_name",
        F.coalesce(F.col("b.label"), fb_label).alias("suggested"),
        F.coalesce(F.col("b.score"), fb_score).cast("double").alias("score"))


def suggest_column_classifications(table: DataFrame) -> DataFrame:
    """A suggestion for every column without an ordinary classification."""
    # Training, prediction and the fallback all read the columns: materialise them once in the
    # session's checkpoint folder (reliable storage, no cached blocks left behind).
    checkpoint_root(table.sparkSession)
    cols = labelled_columns(table).checkpoint(eager=True)
    model = train(cols)
    return predict(model, cols.where(~F.col("classified")), most_frequent_label(cols))
