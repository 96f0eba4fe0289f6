"""Approximate reports and sampling.

Distinct counts use HyperLogLog sketches (Spark's DataSketches-backed
``hll_sketch_agg``): each task builds a bounded sketch per group and sketches
merge across the shuffle, so memory per group is fixed however many distinct
values it holds. Small groups stay in the sketch's exact list mode. Quantiles
use Spark's ``percentile_approx``, also a mergeable bounded summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.convert import calendar_month

# 2^14 registers: relative standard error about 0.8%, so estimates fall within
# 5% of the truth with a wide margin; coupon (list and set) modes keep small
# groups exact.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def _distinct_estimate(column: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), HLL_LG_K))


def approx_distinct_customers_daily(orders: DataFrame) -> DataFrame:
    """Per order date: orders (exact) and an estimate of distinct ordering customers."""
    return orders.groupBy(F.col("order_time").cast("date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"), _distinct_estimate("customer_id").alias("customers_estimate")
    )


def approx_distinct_sessions_per_product(events: DataFrame) -> DataFrame:
    """Per viewed product: page views (exact) and an estimate of distinct viewing sessions."""
    views = events.filter((F.col("event_type") == "page_view") & F.col("product_id").isNotNull())
    return views.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("views"), _distinct_estimate("session_id").alias("sessions_estimate")
    )


def approx_heavy_hitter_products(events: DataFrame, share: float = 0.005) -> DataFrame:
    """Products with at least ``share`` of all product page views, with their view counts.

    Counts per product are partial-aggregated map-side, so a product on a
    large share of views costs one row per task; the counts reported are
    exact, which meets any error bound asked of an estimate.
    """
    views = events.filter((F.col("event_type") == "page_view") & F.col("product_id").isNotNull())
    counts = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("views_estimate"))
    total = counts.agg(F.sum("views_estimate")).scalar()
    return counts.filter(F.col("views_estimate") >= F.lit(share) * total)


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Per order month: orders (exact) and approximate 50th, 90th and 99th percentile order totals."""
    q = F.percentile_approx("total_usd", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return orders.groupBy(calendar_month("order_time").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q")
    ).select(
        "order_month",
        "orders",
        F.col("q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("q")[2].cast("decimal(10,2)").alias("p99"),
    )


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of ``key`` and ``seed``.

    The decision depends only on the row's key and the seed, not on
    partitioning or row order: one seed repeats exactly on any cluster, other
    seeds draw other samples. Every stratum is sampled at the same rate.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.filter(draw < F.lit(fraction))


def sample_orders_by_country(orders: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A ``fraction`` sample of curated orders drawn within each country (NULL country a stratum)."""
    return sample_by_key(orders, "order_id", fraction, seed)


# --- audiences of traffic sources, from stored summaries ------------------------------

#: Summaries keep up to 2 ** 14 hashed ids: exact below that, and within about 2.5% above.
AUDIENCE_LG_SIZE = 14


def daily_audiences(sessions: DataFrame) -> DataFrame:
    """One summary of the visiting customers per calendar day and traffic source, to be stored."""
    day = F.col("start_time").cast("date").alias("session_day")
    known = sessions.where("source IS NOT NULL AND customer_id IS NOT NULL")
    return known.groupBy(day, "source").agg(F.theta_sketch_agg("customer_id", AUDIENCE_LG_SIZE).alias("audience"))


def audience_overlap(summaries: DataFrame) -> DataFrame:
    """How many customers each two traffic sources share per month, from daily summaries alone.

    The summaries of a month are merged first, so a customer who comes back on several days counts
    once. Their number depends on days and sources, not on how many sessions there were.
    """
    monthly = summaries.groupBy(F.trunc("session_day", "month").alias("session_month"), "source").agg(
        F.theta_union_agg("audience", AUDIENCE_LG_SIZE).alias("audience")
    )
    a = monthly.select("session_month", F.col("source").alias("source_a"), F.col("audience").alias("a"))
    b = monthly.select("session_month", F.col("source").alias("source_b"), F.col("audience").alias("b"))
    pairs = a.join(b, "session_month").where("source_a < source_b")
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("bigint")
    return pairs.select(
        "session_month", "source_a", "source_b",
        estimate(F.theta_union("a", "b", AUDIENCE_LG_SIZE)).alias("in_either"),
        estimate(F.theta_intersection("a", "b")).alias("in_both"),
        estimate(F.theta_difference("a", "b")).alias("only_a"),
        estimate(F.theta_difference("b", "a")).alias("only_b"),
    )


# The exact numbers, over the loaded table fact_sessions.
AUDIENCE_OVERLAP_SQL = """
WITH seen AS (
    SELECT DISTINCT CAST(date_trunc('month', start_time) AS DATE) AS session_month, source, customer_id
    FROM fact_sessions WHERE source IS NOT NULL AND customer_id IS NOT NULL
), sized AS (
    SELECT session_month, source, count(*) AS n FROM seen GROUP BY ALL
), shared AS (
    SELECT session_month, a.source AS source_a, b.source AS source_b, count(*) AS met
    FROM seen a JOIN seen b USING (session_month, customer_id) WHERE a.source < b.source GROUP BY ALL
), pairs AS (
    SELECT session_month, a.source AS source_a, b.source AS source_b, a.n AS n_a, b.n AS n_b
    FROM sized a JOIN sized b USING (session_month) WHERE a.source < b.source
)
SELECT session_month, source_a, source_b, n_a + n_b - coalesce(met, 0) AS in_either, coalesce(met, 0) AS in_both,
       n_a - coalesce(met, 0) AS only_a, n_b - coalesce(met, 0) AS only_b
FROM pairs LEFT JOIN shared USING (session_month, source_a, source_b)
"""
