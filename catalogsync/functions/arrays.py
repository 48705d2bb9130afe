"""Expanding arrays of computed structs into rows.

``inline`` on a computed array makes Spark infer a filter ``size(array) > 0`` in front of the
generator; that filter is pushed below the projection computing the array, which is then
evaluated twice. ``inline_outer`` infers nothing, and rows from NULL or empty arrays are
dropped afterwards by a filter on a field that is never NULL in a real element; a filter on
the generator's output cannot be pushed below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def inline_rows(df: DataFrame, array: Column | str, marker: str, *keep: Column | str) -> DataFrame:
    """One row per element of ``array`` with its fields as columns, plus ``keep``."""
    arr = F.col(array) if isinstance(array, str) else array
    return df.select(*keep, F.inline_outer(arr)).where(F.col(marker).isNotNull())
