"""Referential and arithmetic integrity of curated rows and loaded tables.

The star schema's keys are logical: nothing stops an order from naming an
unknown customer or a line from disagreeing with its own arithmetic. These
reports list such rows. Orphan tests are anti-joins on exact key text; where a
fact is counted per parent, it is aggregated before the join so that a hot
parent (a crawler session on a tenth of all events) is folded map-side.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ONE_CENT = Decimal("0.01")


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Curated orders whose order_id appears on no curated line."""
    # Distinct line order ids are folded map-side before the shuffle.
    return orders.join(items.select("order_id").distinct(), "order_id", "left_anti").select(
        "order_id", "customer_id", "total_usd"
    )


def orphan_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Curated lines whose order is not a curated order (including orders the rules rejected)."""
    return items.join(orders.select("order_id"), "order_id", "left_anti").select(
        "order_id", "product_id", "line_total_usd"
    )


def orphan_orders_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Curated orders whose customer_id text matches no curated customer."""
    return orders.join(customers.select("customer_id"), "customer_id", "left_anti").select(
        "order_id", "customer_id"
    )


def orphan_events_session(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Events per session_id that is not a curated session."""
    per_session = events.groupBy("session_id").agg(F.count(F.lit(1)).alias("event_count"))
    return per_session.join(sessions.select("session_id"), "session_id", "left_anti")


def orphan_reviews(reviews: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Curated reviews matching no curated line, with whether their order exists at all."""
    unmatched = reviews.select("review_id", "order_id", "product_id").join(
        items.select("order_id", "product_id"), ["order_id", "product_id"], "left_anti"
    )
    known = orders.select("order_id").distinct().withColumn("has_order", F.lit(True))
    return unmatched.join(known, "order_id", "left").select(
        "review_id",
        "order_id",
        "product_id",
        F.when(F.col("has_order"), F.lit("not_on_order")).otherwise(F.lit("no_order")).alias("reason"),
    )


def reviews_before_order(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Reviews dated strictly before their order's time."""
    return (
        reviews.select("review_id", "order_id", "review_time")
        .filter(F.col("review_time").isNotNull())
        .join(orders.select("order_id", "order_time"), "order_id", "inner")
        .filter(F.col("review_time") < F.col("order_time"))
        .select("review_id", "order_id", "review_time", "order_time")
    )


def discount_consistency_check(orders: DataFrame, tolerance: Decimal = ONE_CENT) -> DataFrame:
    """Loaded orders whose total is not subtotal less discount (rounded half up to cents) within a cent."""
    expected = F.round(
        F.col("subtotal_usd") * (F.lit(100) - F.col("discount_pct")) / F.lit(100), 2
    ).cast("decimal(12,2)")
    return (
        orders.select("order_id", "subtotal_usd", "discount_pct", "total_usd", expected.alias("expected_total"))
        .filter(F.abs(F.col("total_usd") - F.col("expected_total")) > F.lit(tolerance))
    )


def margin_consistency_check(products: DataFrame) -> DataFrame:
    """Loaded products whose stated margin is not exactly price minus cost."""
    expected = (F.col("price_usd") - F.col("cost_usd")).cast("decimal(11,2)")
    return products.select(
        "product_id", "price_usd", "cost_usd", "margin_usd", expected.alias("expected_margin")
    ).filter(~F.col("margin_usd").eqNullSafe(F.col("expected_margin")))


def line_total_consistency_check(items: DataFrame, tolerance: Decimal = ONE_CENT) -> DataFrame:
    """Loaded lines whose line total is not unit price times quantity within a cent."""
    expected = (F.col("unit_price_usd") * F.col("quantity")).cast("decimal(21,2)")
    return items.select(
        "order_id", "product_id", "unit_price_usd", "quantity", "line_total_usd", expected.alias("expected_total")
    ).filter(F.abs(F.col("line_total_usd") - F.col("expected_total")) > F.lit(tolerance))


def item_price_vs_catalog(items: DataFrame, products: DataFrame) -> DataFrame:
    """Loaded lines sold at a unit price other than the product's catalogue price."""
    return (
        items.select("order_id", "product_id", "unit_price_usd")
        .join(products.select("product_id", "price_usd"), "product_id", "inner")
        .filter(F.col("unit_price_usd") != F.col("price_usd"))
        .select(
            "order_id",
            "product_id",
            "unit_price_usd",
            "price_usd",
            (F.col("unit_price_usd") - F.col("price_usd")).cast("decimal(11,2)").alias("diff"),
        )
    )


# DuckDB statements over views named like the curated entities
# (curated_orders, ...) and the loaded tables (fact_orders, ...).
ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, customer_id, total_usd FROM curated_orders o
WHERE NOT EXISTS (SELECT 1 FROM curated_order_items i WHERE i.order_id = o.order_id)
"""

ORPHAN_ORDER_ITEMS_SQL = """
SELECT order_id, product_id, line_total_usd FROM curated_order_items i
WHERE NOT EXISTS (SELECT 1 FROM curated_orders o WHERE o.order_id = i.order_id)
"""

ORPHAN_ORDERS_CUSTOMER_SQL = """
SELECT order_id, customer_id FROM curated_orders o
WHERE NOT EXISTS (SELECT 1 FROM curated_customers c WHERE c.customer_id = o.customer_id)
"""

ORPHAN_EVENTS_SESSION_SQL = """
SELECT session_id, COUNT(*) AS event_count FROM curated_events e
WHERE NOT EXISTS (SELECT 1 FROM curated_sessions s WHERE s.session_id = e.session_id)
GROUP BY session_id
"""

ORPHAN_REVIEWS_SQL = """
SELECT review_id, order_id, product_id,
       CASE WHEN EXISTS (SELECT 1 FROM curated_orders o WHERE o.order_id = r.order_id)
            THEN 'not_on_order' ELSE 'no_order' END AS reason
FROM curated_reviews r
WHERE NOT EXISTS (SELECT 1 FROM curated_order_items i
                  WHERE i.order_id = r.order_id AND i.product_id = r.product_id)
"""

REVIEWS_BEFORE_ORDER_SQL = """
SELECT r.review_id, r.order_id, r.review_time, o.order_time
FROM curated_reviews r JOIN curated_orders o ON r.order_id = o.order_id
WHERE r.review_time IS NOT NULL AND r.review_time < o.order_time
"""

DISCOUNT_CONSISTENCY_CHECK_SQL = """
SELECT * FROM (
  SELECT order_id, subtotal_usd, discount_pct, total_usd,
         CAST(round(subtotal_usd * (100 - discount_pct) * 0.01, 2) AS DECIMAL(12,2)) AS expected_total
  FROM fact_orders)
WHERE abs(total_usd - expected_total) > 0.01
"""

MARGIN_CONSISTENCY_CHECK_SQL = """
SELECT product_id, price_usd, cost_usd, margin_usd, price_usd - cost_usd AS expected_margin
FROM dim_products WHERE margin_usd IS DISTINCT FROM price_usd - cost_usd
"""

LINE_TOTAL_CONSISTENCY_CHECK_SQL = """
SELECT order_id, product_id, unit_price_usd, quantity, line_total_usd, unit_price_usd * quantity AS expected_total
FROM fact_order_items WHERE abs(line_total_usd - unit_price_usd * quantity) > 0.01
"""

ITEM_PRICE_VS_CATALOG_SQL = """
SELECT i.order_id, i.product_id, i.unit_price_usd, p.price_usd, i.unit_price_usd - p.price_usd AS diff
FROM fact_order_items i JOIN dim_products p ON i.product_id = p.product_id
WHERE i.unit_price_usd <> p.price_usd
"""

CHECK_NULL_CUSTOMER_KEY_SQL = "SELECT COUNT(*) AS null_customers_pk FROM dim_customers WHERE customer_id IS NULL"
