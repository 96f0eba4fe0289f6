"""Keeping tables current: keyed upserts and a type-2 customer history.

Both are set operations keyed on the business key, so each is one shuffle on
that key whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators.load import fit_to_schema
from cartwright.plans.curation import checked_rows
from cartwright.schemas import RAW_COLUMNS, TABLE_SCHEMAS
from cartwright.sources.lake import Lake
from cartwright.sources.releases import read_whole, replace_whole
from cartwright.sources.tables import write_parquet_overwrite


def newest_per_key(changes: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The newest row per key, newest meaning greatest ``order``; the ``order`` columns are dropped."""
    values = [c for c in changes.columns if c not in key and c not in order]
    newest = changes.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order])).alias("__row")
    )
    return newest.select(*key, "__row.*")


def upsert(current: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose key is absent from ``changes``, plus every row of ``changes``.

    ``changes`` holds one row per key (see ``newest_per_key``). New keys are
    inserted and changed ones replaced; nothing is deleted.
    """
    kept = current.join(changes.select(*key), list(key), "left_anti")
    return kept.unionByName(changes.select(*current.columns))


def order_versions(raw_orders: DataFrame, position: Sequence[str]) -> DataFrame:
    """Every raw order row passing curation, typed as fact_orders, with its arrival ``position`` columns.

    Rows holding a value the table cannot store are left out, as a load would.
    """
    typed = checked_rows(raw_orders.select(*RAW_COLUMNS["orders"], *position), "orders")
    return fit_to_schema(typed, TABLE_SCHEMAS["fact_orders"], tuple(position)).rows


def upsert_order_versions(current: DataFrame, versions: DataFrame, position: Sequence[str]) -> DataFrame:
    """Merge order versions into fact_orders rows: per order_id the version with the greatest position wins."""
    return upsert(current, newest_per_key(versions, ["order_id"], position), ["order_id"])


def merge_order_versions(spark: SparkSession, lake: Lake, versions: DataFrame, position: Sequence[str]) -> DataFrame:
    """Update the lake's fact_orders with ``versions`` (see ``upsert_order_versions``) and return the table.

    The merged rows are stored beside the table first, since a table can't be overwritten while it is read.
    """
    table, merged = lake.table("fact_orders"), lake.output("fact_orders_merged")
    write_parquet_overwrite(upsert_order_versions(spark.table(table), versions, position), merged)
    spark.read.parquet(merged).write.insertInto(table, overwrite=True)
    return spark.table(table)


# --- type-2 history -------------------------------------------------------------

HISTORY_COLUMNS = ("customer_id", "email", "country", "valid_from", "valid_to", "is_current", "version")


def _version(values: list[Column], valid_from: Column, valid_to: Column, current: Column, version: Column) -> Column:
    return F.struct(
        *values, valid_from.alias("valid_from"), valid_to.alias("valid_to"), current.alias("is_current"),
        version.alias("version"),
    )


def apply_customer_snapshot(
    history: DataFrame | None,
    snapshot: DataFrame,
    as_of: date | Column,
    tracked: Sequence[str] = ("email", "country"),
) -> DataFrame:
    """Apply one snapshot of customers (one row per customer_id) to a type-2 history.

    A customer new to the history opens version 1 on ``as_of``. When a tracked
    column changed, the open version closes on ``as_of`` and the next version
    opens. Customers missing from the snapshot keep their open version, and
    closed versions never change. The history has the columns
    ``HISTORY_COLUMNS`` (with ``tracked`` in place of email and country).
    """
    day = (as_of if isinstance(as_of, Column) else F.lit(as_of)).cast("date")
    tracked = list(tracked)
    snap = snapshot.select("customer_id", *tracked).filter(F.col("customer_id").isNotNull())
    if history is None:
        return snap.select(
            "customer_id", *tracked, day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
            F.lit(True).alias("is_current"), F.lit(1).alias("version"),
        )
    closed = history.filter(~F.col("is_current"))
    open_rows = history.filter(F.col("is_current")).withColumn("__in_history", F.lit(True))
    incoming = snap.select(
        "customer_id", *[F.col(c).alias(f"__new_{c}") for c in tracked], F.lit(True).alias("__in_snapshot")
    )
    joined = open_rows.join(incoming, "customer_id", "full_outer")
    in_history = F.coalesce(F.col("__in_history"), F.lit(False))
    in_snapshot = F.coalesce(F.col("__in_snapshot"), F.lit(False))
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"__new_{c}"))
    old_values = [F.col(c).alias(c) for c in tracked]
    new_values = [F.col(f"__new_{c}").alias(c) for c in tracked]
    unchanged = _version(old_values, F.col("valid_from"), F.col("valid_to"), F.lit(True), F.col("version"))
    closing = _version(old_values, F.col("valid_from"), day, F.lit(False), F.col("version"))
    opening = _version(new_values, day, F.lit(None).cast("date"), F.lit(True), F.coalesce(F.col("version") + 1, F.lit(1)))
    versions = (
        F.when(in_history & in_snapshot & ~same, F.array(closing, opening))
        .when(~in_history, F.array(opening))
        .otherwise(F.array(unchanged))
    )
    updated = joined.select("customer_id", F.explode(versions).alias("v")).select("customer_id", "v.*")
    return closed.select("customer_id", *tracked, "valid_from", "valid_to", "is_current", "version").unionByName(
        updated
    )


def record_customer_snapshot(spark: SparkSession, lake: Lake, snapshot: DataFrame, as_of: date | Column) -> DataFrame:
    """Apply ``snapshot`` to the history stored in the lake, store the result and return it.

    The first snapshot starts the history. The new history is stored beside the old one, which stays
    readable until the new one is complete. See ``apply_customer_snapshot`` for the rules.
    """
    stored = lake.output("customer_history")
    return replace_whole(spark, stored, apply_customer_snapshot(read_whole(spark, stored), snapshot, as_of))
