"""Candidate cells shared by the near-duplicate operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most members of a cell on either side; keys with more members are split into pairs of blocks.
CELL = 2048


def cells(keys: DataFrame, *carried: str, most: int = CELL) -> DataFrame:
    """Bring together the ids that share a key, in cells of bounded size.

    ``keys`` has ``id`` and ``key``. A key of one id makes no cell. The ids of a key with more than
    ``most`` are dealt into blocks, and each pair of blocks is a cell of its own: every two ids of a
    key meet in exactly one cell, and no task holds a whole large key. Returns ``cell``, ``id``,
    ``side`` (0 or 1), ``cross`` (whether only ids on different sides are to be compared) and the
    columns to be ``carried``.
    """
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / F.lit(most)).cast("int")
    members = keys.join(shared, "key").withColumn("blocks", blocks)
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return members.select(
        F.xxhash64("key", low, high).alias("cell"),
        "id",
        F.when(F.col("block") == low, 0).otherwise(1).alias("side"),
        (F.col("block") != F.col("other")).alias("cross"),
        *carried,
    )


def by_cell(df: DataFrame, *order: str) -> DataFrame:
    """Rows of a cell side by side in one partition."""
    return df.repartition("cell").sortWithinPartitions("cell", *order)


def each_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """One table per run of equal ``cell`` values, across batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cell = batch.column("cell").to_numpy()
        at = 0
        for to in [*(np.flatnonzero(cell[1:] != cell[:-1]) + 1), len(cell)]:
            if to == at:
                continue
            if held and held[-1].column("cell")[0].as_py() != cell[at]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(at, to - at))
            at = to
    if held:
        yield pa.Table.from_batches(held)
