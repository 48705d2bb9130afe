"""Keyed streaming aggregations written as an idempotent upsert log.

A streaming aggregation in update mode emits, per micro-batch, the full current value of every
key the batch changed. ``foreachBatch`` writes those rows to a folder owned by the batch
(``changes/batch_id=N``); a batch replayed after a failure rewrites its own folder, so nothing is
lost or counted twice. Every ``COMPACT_EVERY`` batches the log so far is resolved to one row per key
in ``base/batch_id=N``. ``read_latest`` reads the newest base and the batches after it, so its work
depends on the number of keys, not on the stream's age. Older folders aren't read any more and are
left for the storage's own retention rules to delete.
Aggregation state lives in the stream's checkpoint, so a restart continues the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalogsync.functions.storage import newest

BATCH = "batch_id"
COMPACT_EVERY = 100


def batch_path(out: str, batch_id: int) -> str:
    return f"{out}/{BATCH}={batch_id}"


def upsert_log_writer(out: str, keys: Sequence[str],
                      compact_every: int = COMPACT_EVERY, order: str = BATCH) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function appending a batch's changed keys to the log at ``out``. The latest row
    of a key is the greatest by ``order``, by default that of the latest batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(f"{out}/changes", batch_id))
        if batch_id % compact_every == compact_every - 1:
            # A replayed batch must not start from the base that it wrote before.
            latest = _latest(batch.sparkSession, out, keys, upto=batch_id, order=order)
            latest.write.mode("overwrite").parquet(batch_path(f"{out}/base", batch_id))
    return write


def start_keyed_aggregation(stream: DataFrame, keys: Sequence[Column | str], aggs: Sequence[Column],
                            out: str, checkpoint: str, available_now: bool = True,
                            dedupe_on: Sequence[str] | None = None,
                            compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start ``stream`` [de-duplicated on ``dedupe_on``] grouped by ``keys`` with ``aggs``,
    writing changed keys to the upsert log at ``out``."""
    if dedupe_on:
        stream = stream.dropDuplicates(list(dedupe_on))
    agg = stream.groupBy(*keys).agg(*aggs)
    names = agg.columns[:len(keys)]
    writer = (agg.writeStream.outputMode("update").foreachBatch(upsert_log_writer(out, names, compact_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest(spark: SparkSession, out: str, keys: Sequence[str], order: str = BATCH) -> DataFrame:
    """The upsert log resolved to one row per key: the row written by the latest batch, or the
    greatest by ``order``."""
    return _latest(spark, out, keys, order=order)


def _latest(spark: SparkSession, out: str, keys: Sequence[str], upto: int | None = None,
            order: str = BATCH) -> DataFrame:
    log = spark.read.parquet(f"{out}/changes")
    base = newest(spark, f"{out}/base", BATCH, below=upto)
    if base is not None:
        compacted = spark.read.parquet(batch_path(f"{out}/base", base)).withColumn(BATCH, F.lit(base))
        log = log.where(F.col(BATCH) > base).unionByName(compacted)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = F.max_by(F.struct(*values), F.col(order))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")
