"""Keeping one row per key.

Spark's ``dropDuplicates`` keeps whichever row a task meets first, so the
surviving copy of a conflicting key changes with partitioning. Curation must
give the same answer on every run, so the survivor is chosen by value: the row
whose columns, compared in order with NULLs last, are smallest. Spark plans this
as one shuffle on the key with a per-key group limit on both sides of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``key``: the smallest by ``order`` (default: every other column).

    NULL keys form a group of their own, like any other value; callers drop
    them first when a key is required.
    """
    key = list(key)
    if order is None:
        order = [c for c in df.columns if c not in key]
    order = order or key  # rows with nothing beyond their key are all alike
    ranking = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    rn = "__row_in_key"
    return df.withColumn(rn, F.row_number().over(ranking)).filter(F.col(rn) == 1).drop(rn)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed; NULLs compare equal."""
    return df.dropDuplicates()
