"""Labels that are one typing slip apart.

Two labels differ by one slip exactly if leaving out one character makes them meet in one of three
ways, so an equality join on what is left finds all such pairs and no others:

- one label without a character is the other label (a character too many or too few);
- both are equal without the character at the same place (a wrong character);
- both are equal without the same character at neighbouring places (two characters swapped).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY = "array<struct<rest:string,place:int,character:string>>"


def _key(rest: Column, place: Column | None = None, character: Column | None = None) -> Column:
    return F.struct(rest.alias("rest"), (F.lit(-1) if place is None else place).cast("int").alias("place"),
                    (F.lit("") if character is None else character).alias("character"))


def _without(shift: int, whole: bool) -> Column:
    """The keys under which a label looks for others, or with other arguments is found by them."""
    label = F.col("label")
    places = F.when(F.char_length(label) > 0, F.sequence(F.lit(1), F.char_length(label))).otherwise(F.array().cast("array<int>"))

    def keys(i: Column) -> Column:
        rest = F.concat(F.substring(label, F.lit(1), i - 1), F.substring(label, i + 1, F.char_length(label)))
        both = [_key(rest, i), _key(rest, i + shift, F.substring(label, i, F.lit(1)))]
        return F.array(*both) if whole else F.array(*both, _key(rest))
    found = F.flatten(F.transform(places, keys)).cast(_KEY)
    return F.array_distinct(F.concat(found, F.array(_key(label)).cast(_KEY)) if whole else found)


def label_typos(labels: DataFrame) -> DataFrame:
    """Pairs of labels (``label``, ``n_objects``; each label once) that are one slip apart. The one with
    fewer objects is the likely slip, at equal numbers the greater one."""
    left = labels.select(F.struct("n_objects", "label").alias("a"), F.explode(_without(0, whole=True)).alias("key"))
    right = labels.select(F.struct("n_objects", "label").alias("b"), F.explode(_without(-1, whole=False)).alias("key"))
    pairs = left.join(right, "key").where(F.col("a.label") != F.col("b.label"))
    slip = (F.col("a.n_objects") < F.col("b.n_objects")) | (
        (F.col("a.n_objects") == F.col("b.n_objects")) & (F.col("a.label") > F.col("b.label")))
    ordered = pairs.select(F.when(slip, F.col("a")).otherwise(F.col("b")).alias("slip"),
                           F.when(slip, F.col("b")).otherwise(F.col("a")).alias("right")).distinct()
    return ordered.select("slip.label", F.col("right.label").alias("suggestion"), "slip.n_objects",
                          F.col("right.n_objects").alias("n_suggested"))
