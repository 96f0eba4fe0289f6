"""Data-quality checks over loaded tables and curated rows.

Checks return DataFrames of offending rows (or a count) and never raise, so a
refresh reports them and carries on. Money comparisons run on exact decimals:
``abs(100.01 - 100.00) > 0.01`` is false in decimals and true in doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ONE_CENT = Decimal("0.01")


def check_null_key(table: DataFrame, key: str = "customer_id", name: str = "null_customers_pk") -> DataFrame:
    """One row counting the rows whose ``key`` is NULL; 0 is healthy, also for an empty table."""
    return table.agg(F.count(F.when(F.col(key).isNull(), 1)).alias(name))


def check_order_totals(orders: DataFrame, items: DataFrame, tolerance: Decimal = ONE_CENT) -> DataFrame:
    """Orders whose total_usd differs from the sum of their line totals by more than ``tolerance``.

    Orders without lines and lines without an order drop out. total_usd is
    net of discount, so correctly discounted orders are listed too.
    """
    return _over_tolerance(orders, items, "total_usd", tolerance)


def check_subtotals(orders: DataFrame, items: DataFrame, tolerance: Decimal = ONE_CENT) -> DataFrame:
    """Orders whose subtotal_usd differs from the sum of their line totals by more than ``tolerance``."""
    return _over_tolerance(orders, items, "subtotal_usd", tolerance)


def _over_tolerance(orders: DataFrame, items: DataFrame, amount: str, tolerance: Decimal) -> DataFrame:
    # Lines are summed per order before the join, with partial sums computed
    # map-side, so the join sees one row per order instead of every line. The
    # join and the final grouping reuse the same partitioning on order_id.
    # Grouping again by (order_id, amount) keeps the meaning of a join followed
    # by a group-by when a table holds an order row twice.
    totals = items.groupBy("order_id").agg(F.sum("line_total_usd").alias("items_total"))
    joined = orders.select("order_id", amount).join(totals, "order_id", "inner")
    grouped = joined.groupBy("order_id", amount).agg(F.sum("items_total").alias("items_total"))
    return grouped.filter(F.abs(F.col(amount) - F.col("items_total")) > F.lit(tolerance)).select(
        "order_id", amount, F.col("items_total").cast("decimal(20,2)").alias("items_total")
    )
