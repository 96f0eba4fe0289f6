"""Customer reports: order history, value, cohorts and identities.

Per-customer measures are aggregations keyed by customer_id, so a reseller
account placing a large share of all orders is folded by map-side partial
aggregation. Work that needs each customer's orders in time order (gaps
between orders) uses the bucketed scans of ``operators.sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.convert import calendar_month
from cartwright.operators.components import components, materialise
from cartwright.operators.ranking import with_global_position
from cartwright.operators.sequence import gap_statistics
from cartwright.plans.revenue import ranked

SECONDS_PER_DAY = 86400.0


def customer_order_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer_id found in the orders: count, spend, first and last order time, and whether known."""
    summary = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_usd").alias("revenue"),
        F.min("order_time").alias("first_order_time"),
        F.max("order_time").alias("last_order_time"),
    )
    known = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return summary.join(known.withColumn("known", F.lit(True)), "customer_id", "left").select(
        "customer_id", "orders", "revenue", "first_order_time", "last_order_time",
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def top_customers_by_spend(orders: DataFrame, customers: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest spend; ties by customer_id ascending."""
    return ranked(
        customer_order_summary(orders, customers),
        k,
        [F.col("revenue").desc(), F.col("customer_id").asc()],
        ["customer_id", "orders", "revenue"],
    )


def _quintile(position: str) -> F.Column:
    n = F.col("__n")
    return (F.lit(1) + F.floor(F.lit(5) * (F.col(position) - 1) / n)).cast("int")


def customer_rfm_scores(orders: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1-5 by quintile of position.

    Recency counts days from the customer's last order date to the latest
    order date in the table. Customers are sorted by each measure (recency
    descending, the others ascending; ties by customer_id) and the customer
    at position p of n scores 1 + floor(5 (p - 1) / n).
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.max(F.col("order_time").cast("date")).alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_usd").alias("monetary"),
    )
    latest_date = orders.agg(F.max(F.col("order_time").cast("date"))).scalar()
    base = per_customer.select(
        "customer_id",
        F.datediff(latest_date, F.col("last_date")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )
    n = base.agg(F.count(F.lit(1))).scalar()
    scored = with_global_position(base, [F.col("recency_days").desc(), F.col("customer_id")], "__p_r")
    scored = with_global_position(scored, [F.col("frequency"), F.col("customer_id")], "__p_f")
    scored = with_global_position(scored, [F.col("monetary"), F.col("customer_id")], "__p_m")
    scored = scored.withColumn("__n", n)
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        _quintile("__p_r").alias("r_score"), _quintile("__p_f").alias("f_score"), _quintile("__p_m").alias("m_score"),
    )


def _first_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        F.min("order_time").alias("first_time"), F.count(F.lit(1)).alias("orders")
    )


def repeat_purchase_rate_by_cohort(orders: DataFrame) -> DataFrame:
    """Per month of first order: customers, those with two or more orders, and their share."""
    return (
        _first_orders(orders)
        .groupBy(calendar_month("first_time").alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("orders") >= 2, 1)).alias("repeat_customers"),
        )
        .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))
    )


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Per first-order cohort and months since it: active cohort customers and their share of the cohort."""
    active = orders.select("customer_id", calendar_month("order_time").alias("order_month")).distinct()
    cohorts = _first_orders(orders).select("customer_id", calendar_month("first_time").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per_month = (
        active.join(cohorts, "customer_id", "inner")
        .withColumn("months_since", F.months_between("order_month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return per_month.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def new_vs_returning_daily(orders: DataFrame) -> DataFrame:
    """Per order date: orders, customers ordering for the first time, and returning customers."""
    per_day = orders.groupBy("customer_id", F.col("order_time").cast("date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    first = per_day.groupBy("customer_id").agg(F.min("order_date").alias("first_date"))
    return (
        per_day.join(first, "customer_id", "inner")
        .groupBy("order_date")
        .agg(
            F.sum("orders").alias("orders"),
            F.count(F.when(F.col("first_date") == F.col("order_date"), 1)).alias("new_customers"),
            F.count(F.when(F.col("first_date") < F.col("order_date"), 1)).alias("returning_customers"),
        )
    )


def order_gap_days(orders: DataFrame) -> DataFrame:
    """Per customer with two or more orders: orders, mean and longest gap between consecutive orders, in days."""
    stats = gap_statistics(orders.select("customer_id", "order_time"), "customer_id", "order_time")
    return stats.filter(F.col("rows") >= 2).select(
        "customer_id",
        F.col("rows").alias("orders"),
        ((F.col("last_t") - F.col("first_t")) / (F.col("rows") - 1) / SECONDS_PER_DAY).alias("avg_gap_days"),
        (F.col("max_gap") / SECONDS_PER_DAY).alias("max_gap_days"),
    )


def age_band_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct customers, orders and revenue per ten-year age band of known customers."""
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_usd").alias("revenue")
    )
    ages = customers.select("customer_id", "age")
    joined = per_customer.join(ages, "customer_id", "inner")
    return joined.groupBy((F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band")).agg(
        F.countDistinct("customer_id").alias("customers"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )


def opt_in_rate_by_country(customers: DataFrame) -> DataFrame:
    """Per customer country: customers, opted in, opted out, unknown, and the opt-in rate."""
    flag = F.col("marketing_opt_in")
    return customers.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(flag, 1)).alias("opted_in"),
        F.count(F.when(~flag, 1)).alias("opted_out"),
        F.count(F.when(flag.isNull(), 1)).alias("unknown"),
    ).withColumn("opt_in_rate", F.col("opted_in") / F.col("customers"))


# Unicode white space at either end of an email (the White_Space property).
OUTER_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def customer_identity_by_email(customers: DataFrame) -> DataFrame:
    """Email addresses (outer white space removed, lower-cased) shared by two or more customer ids."""
    email_key = F.lower(F.regexp_replace("email", OUTER_WHITE_SPACE, ""))
    keyed = customers.select(email_key.alias("email_key"), "customer_id").filter(
        F.col("email_key").isNotNull() & (F.col("email_key") != "") & F.col("customer_id").isNotNull()
    )
    # Distinct (email, id) pairs first; only groups of two or more ids are
    # collected, and a shared address is held by a handful of ids.
    pairs = keyed.distinct()
    sizes = pairs.groupBy("email_key").agg(F.count(F.lit(1)).alias("group_size"))
    shared = pairs.join(sizes.filter(F.col("group_size") >= 2), "email_key", "inner")
    return shared.groupBy("email_key", "group_size").agg(
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids")
    ).select("email_key", "customer_ids", F.col("group_size").cast("int").alias("group_size"))


def linked_customer_accounts(extracts: DataFrame) -> DataFrame:
    """Groups of customer ids that have ever used the same email address, directly or through other accounts.

    ``extracts`` holds every known ``customer_id`` and ``email``, one row per export. Each address ties its
    ids to the smallest of them, so an address that many accounts share adds one link per account.
    Returns each id with the smallest id of its group and the group's size; an id without links is a
    group of its own.
    """
    email_key = F.lower(F.regexp_replace("email", OUTER_WHITE_SPACE, ""))
    used = extracts.filter("customer_id IS NOT NULL").select("customer_id", email_key.alias("email_key")).distinct()
    used = materialise(used)
    keyed = used.filter("email_key <> ''")
    smallest = keyed.groupBy("email_key").agg(F.min("customer_id").alias("b"), F.count(F.lit(1)).alias("n"))
    links = keyed.join(smallest.filter("n > 1"), "email_key").select(F.col("customer_id").alias("a"), "b")
    found = components(links).withColumnsRenamed({"id": "customer_id", "component": "group_id"})
    grouped = used.select("customer_id").distinct().join(found, "customer_id", "left").withColumn(
        "group_id", F.coalesce("group_id", "customer_id")
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


def repeat_buyers_by_channel(orders: DataFrame, days: int = 90) -> DataFrame:
    """First orders per device and traffic source, and how many of their customers order again within ``days``.

    Only the first two orders of a customer matter; Spark drops the others before the shuffle.
    """
    by_time = Window.partitionBy("customer_id").orderBy("order_time", "order_id")
    first_two = orders.withColumn("nth", F.row_number().over(by_time)).filter("nth <= 2")
    customers = first_two.groupBy("customer_id").agg(
        F.min_by(F.struct("device", "source"), "nth").alias("first"),
        F.count(F.lit(1)).alias("n"),
        F.timestamp_diff("SECOND", F.min("order_time"), F.max("order_time")).alias("seconds"),
    )
    repeats = F.count(F.when((F.col("n") == 2) & (F.col("seconds") <= days * SECONDS_PER_DAY), 1))
    return (
        customers.groupBy("first.device", "first.source")
        .agg(F.count(F.lit(1)).alias("first_orders"), repeats.alias("repeat_buyers"))
        .withColumn("repeat_share", F.col("repeat_buyers") / F.col("first_orders"))
    )


def customer_360(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame, sessions: DataFrame,
    events: DataFrame, reviews: DataFrame,
) -> DataFrame:
    """Each known customer's orders, purchases, web activity and reviews side by side.

    Every source is summed per customer before it meets the others, so none multiplies another.
    ``top_category`` is the category with the greatest sales, the first by name on ties.
    """
    ordered = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_usd").alias("revenue"), F.max("order_time").alias("last_order_time")
    )
    buyers = orders.select("order_id", "customer_id")
    bought = items.join(buyers, "order_id").groupBy("customer_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_total_usd").alias("sales")
    )
    known = products.select("product_id", "category")
    bought = bought.join(known, "product_id", "left").groupBy("customer_id", "category").agg(
        F.sum("units").alias("units"), F.sum("sales").alias("sales")
    )
    best = F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("sales")).alias("least"), "category")))
    bought = bought.groupBy("customer_id").agg(F.sum("units").alias("units"), best["category"].alias("top_category"))
    clicks = events.groupBy("session_id").agg(F.count(F.lit(1)).alias("events"))
    visited = sessions.join(clicks, "session_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("events").alias("events")
    )
    reviewed = reviews.join(buyers, "order_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("average_rating")
    )
    whole = customers.select("customer_id")
    for part in (ordered, bought, visited, reviewed):
        whole = whole.join(part, "customer_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return whole.select(
        "customer_id", count("orders"), F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        "last_order_time", count("units"), "top_category", count("sessions"), count("events"), count("reviews"),
        "average_rating",
    )


# DuckDB statements over views named like the loaded tables.
CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT o.customer_id, COUNT(*) AS orders, SUM(total_usd) AS revenue, MIN(order_time) AS first_order_time,
       MAX(order_time) AS last_order_time,
       EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = o.customer_id) AS known
FROM fact_orders o GROUP BY o.customer_id
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank_no, customer_id, orders, revenue
FROM ({CUSTOMER_ORDER_SUMMARY_SQL}) ORDER BY revenue DESC, customer_id LIMIT 100
"""

CUSTOMER_RFM_SCORES_SQL = """
WITH base AS (
  SELECT customer_id,
         CAST(date_diff('day', MAX(CAST(order_time AS DATE)),
              (SELECT MAX(CAST(order_time AS DATE)) FROM fact_orders)) AS INTEGER) AS recency_days,
         COUNT(*) AS frequency, SUM(total_usd) AS monetary
  FROM fact_orders GROUP BY customer_id),
pos AS (
  SELECT *, row_number() OVER (ORDER BY recency_days DESC, customer_id) AS pr,
            row_number() OVER (ORDER BY frequency, customer_id) AS pf,
            row_number() OVER (ORDER BY monetary, customer_id) AS pm,
            COUNT(*) OVER () AS n
  FROM base)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (pr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (pf - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (pm - 1) / n) AS INTEGER) AS m_score
FROM pos
"""

REPEAT_PURCHASE_RATE_BY_COHORT_SQL = """
SELECT CAST(date_trunc('month', first_time) AS DATE) AS cohort_month, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       COUNT(*) FILTER (WHERE orders >= 2) / COUNT(*) AS repeat_rate
FROM (SELECT customer_id, MIN(order_time) AS first_time, COUNT(*) AS orders FROM fact_orders GROUP BY 1)
GROUP BY 1
"""

MONTHLY_COHORT_RETENTION_SQL = """
WITH cohorts AS (
  SELECT customer_id, CAST(date_trunc('month', MIN(order_time)) AS DATE) AS cohort_month
  FROM fact_orders GROUP BY 1),
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_time) AS DATE) AS order_month FROM fact_orders),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.order_month) AS INTEGER) AS months_since,
       COUNT(*) AS active_customers, s.cohort_size, COUNT(*) / s.cohort_size AS retention
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, months_since, s.cohort_size
"""

NEW_VS_RETURNING_DAILY_SQL = """
WITH per_day AS (SELECT customer_id, CAST(order_time AS DATE) AS order_date, COUNT(*) AS orders
                 FROM fact_orders GROUP BY 1, 2),
first AS (SELECT customer_id, MIN(order_date) AS first_date FROM per_day GROUP BY 1)
SELECT order_date, SUM(orders) AS orders,
       COUNT(*) FILTER (WHERE first_date = order_date) AS new_customers,
       COUNT(*) FILTER (WHERE first_date < order_date) AS returning_customers
FROM per_day JOIN first USING (customer_id) GROUP BY order_date
"""

ORDER_GAP_DAYS_SQL = """
WITH g AS (
  SELECT customer_id,
         date_diff('second', lag(order_time) OVER (PARTITION BY customer_id ORDER BY order_time), order_time) AS gap
  FROM fact_orders)
SELECT customer_id, COUNT(*) AS orders, AVG(gap) / 86400.0 AS avg_gap_days, MAX(gap) / 86400.0 AS max_gap_days
FROM g GROUP BY customer_id HAVING COUNT(*) >= 2
"""

AGE_BAND_REVENUE_SQL = """
SELECT CAST(floor(c.age / 10) * 10 AS INTEGER) AS age_band, COUNT(DISTINCT o.customer_id) AS customers,
       COUNT(*) AS orders, SUM(o.total_usd) AS revenue
FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
GROUP BY 1
"""

OPT_IN_RATE_BY_COUNTRY_SQL = """
SELECT country, COUNT(*) AS customers, COUNT(*) FILTER (WHERE marketing_opt_in) AS opted_in,
       COUNT(*) FILTER (WHERE NOT marketing_opt_in) AS opted_out,
       COUNT(*) FILTER (WHERE marketing_opt_in IS NULL) AS unknown,
       COUNT(*) FILTER (WHERE marketing_opt_in) / COUNT(*) AS opt_in_rate
FROM dim_customers GROUP BY country
"""

CUSTOMER_IDENTITY_BY_EMAIL_SQL = r"""
SELECT email_key, list_sort(list(DISTINCT customer_id)) AS customer_ids,
       CAST(COUNT(DISTINCT customer_id) AS INTEGER) AS group_size
FROM (SELECT lower(regexp_replace(email, '^[\s\x{0B}\p{Z}\x{85}]+|[\s\x{0B}\p{Z}\x{85}]+$', '', 'g')) AS email_key,
             customer_id
      FROM curated_customers)
WHERE email_key IS NOT NULL AND email_key <> '' AND customer_id IS NOT NULL
GROUP BY email_key HAVING COUNT(DISTINCT customer_id) >= 2
"""

REPEAT_BUYERS_BY_CHANNEL_SQL = """
WITH numbered AS (
  SELECT *, ROW_NUMBER() OVER w AS nth, LEAD(order_time) OVER w AS next_time
  FROM fact_orders WINDOW w AS (PARTITION BY customer_id ORDER BY order_time, order_id))
SELECT device, source, COUNT(*) AS first_orders,
       COUNT(*) FILTER (next_time <= order_time + INTERVAL 90 DAY) AS repeat_buyers,
       COUNT(*) FILTER (next_time <= order_time + INTERVAL 90 DAY) / COUNT(*) AS repeat_share
FROM numbered WHERE nth = 1 GROUP BY device, source
"""

CUSTOMER_360_SQL = """
SELECT c.customer_id,
  (SELECT COUNT(*) FROM fact_orders o WHERE o.customer_id = c.customer_id) AS orders,
  COALESCE((SELECT SUM(total_usd) FROM fact_orders o WHERE o.customer_id = c.customer_id), 0) AS revenue,
  (SELECT MAX(order_time) FROM fact_orders o WHERE o.customer_id = c.customer_id) AS last_order_time,
  COALESCE((SELECT SUM(quantity) FROM fact_order_items i JOIN fact_orders o USING (order_id)
            WHERE o.customer_id = c.customer_id), 0) AS units,
  t.category AS top_category,
  (SELECT COUNT(*) FROM fact_sessions s WHERE s.customer_id = c.customer_id) AS sessions,
  (SELECT COUNT(*) FROM fact_events e JOIN fact_sessions s USING (session_id)
   WHERE s.customer_id = c.customer_id) AS events,
  (SELECT COUNT(*) FROM fact_reviews r JOIN fact_orders o USING (order_id)
   WHERE o.customer_id = c.customer_id) AS reviews,
  (SELECT AVG(rating) FROM fact_reviews r JOIN fact_orders o USING (order_id)
   WHERE o.customer_id = c.customer_id) AS average_rating
FROM dim_customers c LEFT JOIN (
  SELECT o.customer_id, p.category,
         ROW_NUMBER() OVER (PARTITION BY o.customer_id ORDER BY SUM(i.line_total_usd) DESC, p.category) AS nth
  FROM fact_order_items i JOIN fact_orders o USING (order_id) JOIN dim_products p ON p.product_id = i.product_id
  WHERE p.category IS NOT NULL GROUP BY o.customer_id, p.category) t
ON t.customer_id = c.customer_id AND t.nth = 1
"""
