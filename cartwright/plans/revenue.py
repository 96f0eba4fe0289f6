"""Revenue views and reports over the loaded order tables.

All sums run on exact decimals. Facts are aggregated before they meet a
dimension, so a join sees one row per product or order instead of every line,
and a hot key (a product on a tenth of all lines) is folded by map-side
partial aggregation before any shuffle. No join is forced to broadcast: Spark
broadcasts a side only when its measured size is under the session threshold
(adaptive execution re-plans with the real shuffle sizes) and sort-merges
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.convert import calendar_month

REVENUE = "decimal(20,2)"


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Sum of total_usd per calendar day of order_time; days without orders have no row."""
    return orders.groupBy(F.col("order_time").cast("date").alias("order_date")).agg(
        F.sum("total_usd").alias("revenue")
    )


def top_products_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Sum of line totals for every sold product present in the product dimension; unordered, unlimited."""
    sold = items.groupBy("product_id").agg(F.sum("line_total_usd").alias("revenue"))
    joined = sold.join(products.select("product_id", "name"), "product_id", "inner")
    # Grouping by (product_id, name) after the join keeps a join-then-group's
    # meaning even if the dimension holds a product row twice.
    return joined.groupBy("product_id", "name").agg(F.sum("revenue").cast(REVENUE).alias("revenue"))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per calendar month of order_time."""
    return orders.groupBy(calendar_month("order_time").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_usd").alias("revenue")
    )


def revenue_by_country_day(orders: DataFrame) -> DataFrame:
    """Orders and revenue per day and order country (NULL country is a group)."""
    return orders.groupBy(F.col("order_time").cast("date").alias("order_date"), "country").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_usd").alias("revenue")
    )


def _with_average(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_order_value", (F.col("revenue") / F.col("orders")).cast("double"))


def revenue_by_payment_method(orders: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per payment method."""
    grouped = orders.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_usd").alias("revenue")
    )
    return _with_average(grouped)


def revenue_by_channel(orders: DataFrame) -> DataFrame:
    """Orders, revenue and revenue share per (device, source)."""
    grouped = orders.groupBy("device", "source").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_usd").alias("revenue")
    )
    # The grand total is a scalar subquery over the grouped rows: computed once,
    # no join and no single-partition window.
    total = grouped.agg(F.sum("revenue")).scalar()
    return grouped.withColumn("share", (F.col("revenue").cast("double") / total.cast("double")))


def average_order_value_by_country(orders: DataFrame) -> DataFrame:
    """Orders, distinct customers, revenue and average order value per order country."""
    grouped = orders.groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("total_usd").alias("revenue"),
    )
    return _with_average(grouped).select("country", "orders", "customers", "revenue", "avg_order_value")


def discount_band_revenue(orders: DataFrame) -> DataFrame:
    """Gross (subtotal) and net (total) order value per discount level."""
    grouped = orders.groupBy("discount_pct").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("subtotal_usd").alias("gross"),
        F.sum("total_usd").alias("net"),
    )
    return grouped.withColumn("discount_given", (F.col("gross") - F.col("net")).cast("decimal(21,2)"))


def category_revenue_margin(items: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, cost and gross margin per product category (case kept)."""
    per_product = items.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_total_usd").alias("revenue")
    )
    joined = per_product.join(products.select("product_id", "category", "cost_usd"), "product_id", "inner")
    # Cost is per product, so quantity * cost summed over lines equals
    # units * cost per product.
    grouped = joined.groupBy("category").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.sum(F.col("units").cast("decimal(20,0)") * F.col("cost_usd")).cast("decimal(22,2)").alias("cost"),
    )
    return grouped.withColumn("gross_margin", (F.col("revenue") - F.col("cost")).cast("decimal(23,2)"))


def ranked(df: DataFrame, k: int, order: list, columns: list[str]) -> DataFrame:
    """The first ``k`` rows by ``order``, numbered ``rank_no`` from 1.

    Spark plans ``orderBy().limit()`` as a per-partition top-k merged once, so
    only k rows per partition move; numbering then runs on at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), *columns)


def top_products_by_revenue(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue; ties by product_id ascending."""
    return ranked(
        top_products_revenue(items, products),
        k,
        [F.col("revenue").desc(), F.col("product_id").asc()],
        ["product_id", "name", "revenue"],
    )


def running_revenue_total(orders: DataFrame) -> DataFrame:
    """Daily revenue with the cumulative revenue up to and including each day.

    The running sum walks the daily rows in date order. Their number is bounded
    by the calendar (one row per day of history), not by the data volume.
    """
    days = daily_revenue(orders)
    upto = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("cumulative_revenue", F.sum("revenue").over(upto).cast("decimal(30,2)"))


def revenue_moving_average_7d(orders: DataFrame) -> DataFrame:
    """Seven-calendar-day trailing average of daily revenue; missing days count as zero."""
    days = daily_revenue(orders)
    day_no = F.unix_date(F.col("order_date"))
    week = Window.orderBy(day_no).rangeBetween(-6, 0)
    return days.withColumn("avg_7d", (F.sum("revenue").over(week) / F.lit(7)).cast("double"))


def basket_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per number of distinct products on an order: orders, revenue and average order value.

    Lines are counted per order first; orders without lines form size 0.
    """
    sizes = items.groupBy("order_id").agg(F.countDistinct("product_id").alias("basket_size"))
    return _with_average(
        orders.select("order_id", "total_usd")
        .join(sizes, "order_id", "left")
        .groupBy(F.coalesce("basket_size", F.lit(0)).cast("int").alias("basket_size"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_usd").alias("revenue"))
    )


# DuckDB statements for the same reports, over views named like the loaded
# tables (fact_orders, fact_order_items, dim_products).
BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT CAST(coalesce(n, 0) AS INTEGER) AS basket_size, COUNT(*) AS orders, SUM(total_usd) AS revenue,
       CAST(SUM(total_usd) AS DOUBLE) / COUNT(*) AS avg_order_value
FROM fact_orders o LEFT JOIN (SELECT order_id, COUNT(DISTINCT product_id) AS n FROM fact_order_items GROUP BY 1) i
  ON o.order_id = i.order_id
GROUP BY 1
"""

DAILY_REVENUE_SQL = """
SELECT CAST(order_time AS DATE) AS order_date, SUM(total_usd) AS revenue
FROM fact_orders GROUP BY 1
"""

TOP_PRODUCTS_REVENUE_SQL = """
WITH sold AS (SELECT product_id, SUM(line_total_usd) AS revenue FROM fact_order_items GROUP BY product_id)
SELECT product_id, name, revenue FROM sold JOIN dim_products USING (product_id)
"""

MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', order_time) AS DATE) AS order_month, COUNT(*) AS orders, SUM(total_usd) AS revenue
FROM fact_orders GROUP BY 1
"""

REVENUE_BY_COUNTRY_DAY_SQL = """
SELECT CAST(order_time AS DATE) AS order_date, country, COUNT(*) AS orders, SUM(total_usd) AS revenue
FROM fact_orders GROUP BY 1, 2
"""

REVENUE_BY_PAYMENT_METHOD_SQL = """
SELECT payment_method, COUNT(*) AS orders, SUM(total_usd) AS revenue,
       CAST(SUM(total_usd) AS DOUBLE) / COUNT(*) AS avg_order_value
FROM fact_orders GROUP BY 1
"""

REVENUE_BY_CHANNEL_SQL = """
SELECT device, source, COUNT(*) AS orders, SUM(total_usd) AS revenue,
       CAST(SUM(total_usd) AS DOUBLE) / CAST((SELECT SUM(total_usd) FROM fact_orders) AS DOUBLE) AS share
FROM fact_orders GROUP BY 1, 2
"""

AVERAGE_ORDER_VALUE_BY_COUNTRY_SQL = """
SELECT country, COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS customers, SUM(total_usd) AS revenue,
       CAST(SUM(total_usd) AS DOUBLE) / COUNT(*) AS avg_order_value
FROM fact_orders GROUP BY 1
"""

DISCOUNT_BAND_REVENUE_SQL = """
SELECT discount_pct, COUNT(*) AS orders, SUM(subtotal_usd) AS gross, SUM(total_usd) AS net,
       SUM(subtotal_usd) - SUM(total_usd) AS discount_given
FROM fact_orders GROUP BY 1
"""

CATEGORY_REVENUE_MARGIN_SQL = """
SELECT p.category, SUM(i.quantity) AS units, SUM(i.line_total_usd) AS revenue,
       SUM(i.quantity * p.cost_usd) AS cost, SUM(i.line_total_usd) - SUM(i.quantity * p.cost_usd) AS gross_margin
FROM fact_order_items i JOIN dim_products p ON i.product_id = p.product_id
GROUP BY 1
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id ASC) AS INTEGER) AS rank_no,
       product_id, name, revenue
FROM ({TOP_PRODUCTS_REVENUE_SQL}) ORDER BY revenue DESC, product_id ASC LIMIT 10
"""

RUNNING_REVENUE_TOTAL_SQL = f"""
SELECT order_date, revenue, SUM(revenue) OVER (ORDER BY order_date) AS cumulative_revenue
FROM ({DAILY_REVENUE_SQL})
"""

REVENUE_MOVING_AVERAGE_7D_SQL = f"""
SELECT order_date, revenue,
       CAST(SUM(revenue) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
            AS DOUBLE) / 7 AS avg_7d
FROM ({DAILY_REVENUE_SQL})
"""
