"""Where jobs keep checkpoints and outputs.

The session's checkpoint directory (``spark.checkpoint.dir``) is used when set; it should be a
shared folder of the cluster. Only when it is unset, a folder below the session's warehouse
directory (``spark.sql.warehouse.dir``, shared storage on a cluster) is registered instead.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

FALLBACK_NAME = "catalogsync-checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint directory of the session, registering the fallback when none is set."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(f"{warehouse}/{FALLBACK_NAME}")
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _numbers(spark: SparkSession, path: str, column: str, inside: str = "") -> list[int]:
    """Every N of the folders ``path/column=N`` [that hold ``inside``]."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{column}=*{inside}")
    fs = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [s.getPath().getParent() if inside else s.getPath() for s in fs.globStatus(found) or ()]
    return [int(f.getName().partition("=")[2]) for f in folders]


def newest(spark: SparkSession, path: str, column: str, below: int | None = None) -> int | None:
    """The largest N [under ``below``] of the completely written folders ``path/column=N``; None if
    there are none."""
    numbers = _numbers(spark, path, column, "/_SUCCESS")
    return max((n for n in numbers if below is None or n < below), default=None)


def next_version(spark: SparkSession, path: str) -> str:
    """A new folder ``path/version=N`` above all there are, so earlier outputs are never deleted."""
    return f"{path}/version={max(_numbers(spark, path, 'version'), default=-1) + 1}"
