"""Exact global positions without funnelling all rows through one task.

``row_number()`` over an unpartitioned window moves every row to a single
partition. Here rows are range-partitioned and sorted in parallel; each row's
position is its index inside its sorted partition plus the number of rows in
all earlier partitions. The per-partition counts form a table with one row per
partition, so its size is bounded by the partition count and it is broadcast.
The sorted rows are checkpointed to the session's shared checkpoint folder, so
the counts and the positions read the same sort and lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.sources.lake import shared_root

_LOW_BITS = (1 << 33) - 1


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique column) for the
    positions to be repeatable.
    """
    shared_root(df.sparkSession)  # the checkpoint below needs the shared folder registered
    sorted_rows = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.withColumn("__part", F.shiftright("__mid", 33)).checkpoint(eager=True)
    counts = sorted_rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    positioned = sorted_rows.join(F.broadcast(offsets), "__part", "inner")
    local = F.col("__mid").bitwiseAND(F.lit(_LOW_BITS))
    return positioned.withColumn(name, F.col("__offset") + local + 1).drop("__mid", "__part", "__offset")
