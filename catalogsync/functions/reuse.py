"""Reuse of column expressions within one Spark application.

The large expressions of the migration depend only on column names, not on data. Building
them costs thousands of calls into the JVM, so they are built once per SparkContext and
reused by every DataFrame of that application.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")


def per_application(fn: Callable[..., T]) -> Callable[..., T]:
    """Memoise ``fn`` (with hashable arguments) for the active SparkContext."""
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        key = (sc.applicationId if sc is not None else None, args)
        if key not in cache:
            cache[key] = fn(*args)
        return cache[key]

    return wrapper
