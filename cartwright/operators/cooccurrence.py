"""Exact pair counts of items that occur together in groups (products in baskets).

Pairs from a group of m items number m (m - 1) / 2, so pairing rows inside
a group is only safe while groups are small. Groups are split by size:

* small groups (at most ``small_limit`` items) are paired by a self-join on
  the group, emitting at most ``small_limit`` squared rows per group;
* large groups never emit their pairs as rows. Items are numbered densely and
  cut into blocks of ``block`` items; each item row is sent to every block
  pair its block belongs to, and one task per block pair adds the group's
  outer product into a dense ``block`` x ``block`` count matrix with NumPy.
  A group holding a third of all rows is thereby spread over all block-pair
  tasks, each holding at most two blocks of it at a time.

Items are numbered (for block indexing) only when some group is large. The
counts of both paths are summed per pair. Every count is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.operators.ranking import with_global_position

PAIR_SCHEMA = "ia long, ib long, together long"


def _block_pair_counts(block: int):
    """mapInPandas body: rows sorted by (bi, bj, grp) -> non-zero pair counts per block pair."""

    def emit(bi: int, bj: int, counts: np.ndarray) -> pd.DataFrame:
        rows, cols = np.nonzero(counts)
        return pd.DataFrame({
            "ia": rows.astype("int64") + bi * block,
            "ib": cols.astype("int64") + bj * block,
            "together": counts[rows, cols].astype("int64"),
        })

    def add_group(counts: np.ndarray, bi: int, bj: int, items: np.ndarray) -> None:
        left = np.unique(items[items // block == bi]) - bi * block
        if bi == bj:
            if len(left) > 1:
                p, q = np.triu_indices(len(left), 1)
                counts[left[p], left[q]] += 1
            return
        right = np.unique(items[items // block == bj]) - bj * block
        if len(left) and len(right):
            counts[np.ix_(left, right)] += 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None  # (bi, bj)
        counts = None
        carry = None
        for batch in batches:
            if carry is not None:
                batch = pd.concat([carry, batch], ignore_index=True)
            if batch.empty:
                continue
            # The last group may continue in the next batch; keep it back.
            last = batch.iloc[-1]
            tail = (batch["bi"] == last["bi"]) & (batch["bj"] == last["bj"]) & (batch["grp"] == last["grp"])
            carry, batch = batch[tail], batch[~tail]
            for (bi, bj, _), rows in batch.groupby(["bi", "bj", "grp"], sort=False):
                if current != (bi, bj):
                    if current is not None:
                        yield emit(*current, counts)
                    current, counts = (bi, bj), np.zeros((block, block), dtype=np.int32)
                add_group(counts, bi, bj, rows["idx"].to_numpy())
        if carry is not None and not carry.empty:
            for (bi, bj, _), rows in carry.groupby(["bi", "bj", "grp"], sort=False):
                if current != (bi, bj):
                    if current is not None:
                        yield emit(*current, counts)
                    current, counts = (bi, bj), np.zeros((block, block), dtype=np.int32)
                add_group(counts, bi, bj, rows["idx"].to_numpy())
        if current is not None:
            yield emit(*current, counts)

    return run


def _large_group_pairs(large: DataFrame, block: int) -> DataFrame:
    """Pair counts of large groups, block by block; ``large`` has columns grp, item."""
    numbered = with_global_position(large.select("item").distinct(), [F.col("item")], "idx")
    numbered = numbered.withColumn("idx", F.col("idx") - 1)
    rows = large.join(numbered, "item", "inner").select("grp", "idx")
    last_block = F.floor(numbered.agg(F.max("idx")).scalar() / F.lit(block)).cast("int")
    own = F.floor(F.col("idx") / block).cast("int")
    # Each row joins the block pairs (own, j) for j >= own and (i, own) for i < own.
    spread = rows.select("grp", "idx", own.alias("own"), F.explode(F.sequence(F.lit(0), last_block)).alias("other"))
    spread = spread.select(
        "grp", "idx", F.least("own", "other").alias("bi"), F.greatest("own", "other").alias("bj")
    )
    counted = (
        spread.repartition("bi", "bj")
        .sortWithinPartitions("bi", "bj", "grp")
        .mapInPandas(_block_pair_counts(block), PAIR_SCHEMA)
    )
    names_a = numbered.select(F.col("idx").alias("ia"), F.col("item").alias("item_a"))
    names_b = numbered.select(F.col("idx").alias("ib"), F.col("item").alias("item_b"))
    return counted.join(names_a, "ia", "inner").join(names_b, "ib", "inner").select("item_a", "item_b", "together")


def pair_counts(
    memberships: DataFrame,
    group: str,
    item: str,
    small_limit: int = 64,
    block: int = 2048,
) -> DataFrame:
    """Per unordered pair of distinct items (``item_a < item_b`` as text), the groups holding both.

    ``memberships`` holds one row per (group, item); repeated rows are
    ignored. Returns columns ``item_a``, ``item_b``, ``together``. The
    block-wise path runs only when some group has more than ``small_limit``
    items (checked with one small job).
    """
    rows = memberships.select(F.col(group).alias("grp"), F.col(item).alias("item")).distinct()
    sizes = rows.groupBy("grp").agg(F.count(F.lit(1)).alias("size"))
    sized = rows.join(sizes, "grp", "inner")

    small = sized.filter(F.col("size") <= small_limit).select("grp", "item")
    a = small.select("grp", F.col("item").alias("item_a"))
    b = small.select("grp", F.col("item").alias("item_b"))
    counted = (
        a.join(b, "grp", "inner").filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together"))
    )
    large = sized.filter(F.col("size") > small_limit).select("grp", "item")
    if large.limit(1).count():
        counted = counted.unionByName(_large_group_pairs(large, block)).groupBy("item_a", "item_b").agg(
            F.sum("together").cast("bigint").alias("together")
        )
    return counted
