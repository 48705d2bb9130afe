"""Running totals within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, value: Column, group: Sequence[str], parts: Sequence[str],
                  order: Sequence[Column | str], name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the rows of the same ``group`` that come before.

    Rows are ordered by ``parts``, then by ``order``. Only rows equal in ``group`` and ``parts``
    meet in one task, so ``parts`` must split large groups; the totals of whole parts, one row
    each, are added up separately. ``df`` is read twice. These columns must not be null."""
    keys = [*group, *parts]
    before = Window.partitionBy(*group).orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    totals = df.groupBy(*keys).agg(F.sum(value).cast("long").alias("_total"))
    totals = totals.select(*keys, F.coalesce(F.sum("_total").over(before), zero).alias("_before"))
    local = df.withColumn("_local", F.coalesce(F.sum(value).over(earlier), zero).cast("long"))
    return local.join(totals, keys).withColumn(name, F.col("_before") + F.col("_local")).drop("_before", "_local")
