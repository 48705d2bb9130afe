"""Dense row numbers in a total order, computed without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogsync.functions.storage import checkpoint_root


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "line_no",
                within: str | None = None) -> DataFrame:
    """Add a 1-based position of each row in the total order ``order`` (an empty ``order``
    keeps the DataFrame's own partition order, as for the lines of one file).

    The rows are range-partitioned and sorted in parallel, materialised with a reliable
    checkpoint (so every use sees the same partitions), counted per partition, and each row
    gets its partition's offset plus its index inside the partition. Only the per-partition
    counts, one row per partition, are combined in a single place.

    With ``within``, positions restart at 1 for each value of that column (NULL is a group),
    still in the global order.
    """
    checkpoint_root(df.sparkSession)
    tmp_p, tmp_i = "_number_part", "_number_idx"
    ordered = ((df.orderBy(*order) if order else df)
               .withColumn(tmp_p, F.spark_partition_id())
               .withColumn(tmp_i, F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    ordered = ordered.checkpoint(eager=True)
    keys = [tmp_p] if within is None else [within, tmp_p]
    before = Window.partitionBy(*keys[:-1]).orderBy(tmp_p).rowsBetween(Window.unboundedPreceding, -1)
    counts = ordered.groupBy(*keys).agg(F.count(F.lit(1)).alias("_number_n"))
    offsets = counts.select(*keys, F.coalesce(F.sum("_number_n").over(before), F.lit(0)).alias("_number_off"))
    if within is None:
        local = F.col(tmp_i)
        joined = ordered.join(F.broadcast(offsets), tmp_p)
    else:
        # Index among the group's rows inside one range partition: a window over one range
        # partition at most, never over a whole group.
        local = F.row_number().over(Window.partitionBy(tmp_p, within).orderBy(tmp_i)) - 1
        joined = ordered.join(offsets, [ordered[tmp_p] == offsets[tmp_p],
                                        ordered[within].eqNullSafe(offsets[within])])
        joined = joined.drop(offsets[tmp_p]).drop(offsets[within])
    return (joined.withColumn(name, (F.col("_number_off") + local + 1).cast("long"))
            .drop(tmp_p, tmp_i, "_number_off"))
