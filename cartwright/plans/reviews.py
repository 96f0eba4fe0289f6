"""Review and basket reports over loaded reviews, lines and products.

Reviews are aggregated per product (or per product and rating) before they
meet the product dimension, so joins see one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.convert import calendar_month
from cartwright.operators.cooccurrence import pair_counts
from cartwright.operators.sequence import epoch_seconds
from cartwright.plans.revenue import ranked, top_products_revenue
from cartwright.sources.lake import shared_root

# A word is a maximal run of characters outside Unicode white space.
WORD = r"[^\p{IsWhite_Space}]+"


def product_rating_summary(reviews: DataFrame) -> DataFrame:
    """Per reviewed product: reviews, mean rating, low (1-2) and high (4-5) ratings."""
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").cast("double").alias("avg_rating"),
        F.count(F.when(F.col("rating").between(1, 2), 1)).alias("low"),
        F.count(F.when(F.col("rating").between(4, 5), 1)).alias("high"),
    )


def rating_distribution_by_category(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews per product category and rating; reviews of unknown products drop out."""
    per_product = reviews.groupBy("product_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_product.join(products.select("product_id", "category"), "product_id", "inner")
        .groupBy("category", "rating")
        .agg(F.sum("n").alias("reviews"))
    )


def review_length_by_rating(reviews: DataFrame) -> DataFrame:
    """Per rating: reviews, mean words, longest text in characters, and reviews without words."""
    words = F.coalesce(F.regexp_count(F.col("review_text"), F.lit(WORD)), F.lit(0))
    chars = F.coalesce(F.char_length("review_text"), F.lit(0))
    return (
        reviews.select("rating", words.alias("words"), chars.alias("chars"))
        .groupBy("rating")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("words").cast("double").alias("avg_words"),
            F.max("chars").cast("int").alias("max_chars"),
            F.count(F.when(F.col("words") == 0, 1)).alias("empty_reviews"),
        )
    )


def review_coverage_by_product(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product on the order lines: lines, lines with a matching review, and their share."""
    reviewed = reviews.select("order_id", "product_id").distinct().withColumn("reviewed", F.lit(1))
    return (
        items.select("order_id", "product_id")
        .join(reviewed, ["order_id", "product_id"], "left")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count("reviewed").alias("reviewed_lines"))
        .withColumn("coverage", F.col("reviewed_lines") / F.col("lines"))
    )


def review_lag_days(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of review: reviews with a known order, mean and longest days from order to review."""
    lag = (epoch_seconds("review_time") - epoch_seconds("order_time")) / 86400.0
    return (
        reviews.select("order_id", "review_time")
        .filter(F.col("review_time").isNotNull())
        .join(orders.select("order_id", "order_time"), "order_id", "inner")
        .groupBy(calendar_month("review_time").alias("review_month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg(lag).alias("avg_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def monthly_rating_trend(reviews: DataFrame) -> DataFrame:
    """Per month of review (NULL time is a NULL month): reviews and mean rating."""
    return reviews.groupBy(calendar_month("review_time").alias("review_month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").cast("double").alias("avg_rating")
    )


def frequently_bought_together(items: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Product pairs found together in at least ``min_baskets`` orders, with support and confidences.

    A pair can only reach ``min_baskets`` if both products do, so products in
    fewer baskets are pruned before pairing. Pair counts come from
    ``operators.cooccurrence.pair_counts``, which pairs lines inside small
    baskets only and counts large baskets block by block, so no basket's
    pairs are ever emitted as rows in one group.
    """
    shared_root(items.sparkSession)
    # Baskets feed several branches below; checkpointing them to the shared
    # folder computes the lines once instead of once per branch.
    baskets = items.select("order_id", "product_id").distinct().checkpoint(eager=True)
    orders = baskets.agg(F.countDistinct("order_id")).scalar()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = per_product.filter(F.col("baskets") >= min_baskets)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    pairs = (
        pair_counts(kept, "order_id", "product_id")
        .withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})
        .filter(F.col("together") >= min_baskets)
    )
    count_a = frequent.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("baskets_a"))
    count_b = frequent.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("baskets_b"))
    return (
        pairs.join(count_a, "product_a", "inner")
        .join(count_b, "product_b", "inner")
        .select(
            "product_a",
            "product_b",
            "together",
            (F.col("together") / orders.cast("double")).alias("support"),
            (F.col("together") / F.col("baskets_a")).alias("confidence_ab"),
            (F.col("together") / F.col("baskets_b")).alias("confidence_ba"),
        )
    )


def low_rated_best_sellers(
    items: DataFrame, products: DataFrame, reviews: DataFrame, top: int = 100, min_reviews: int = 5,
    below: float = 3.0,
) -> DataFrame:
    """Among the ``top`` products by revenue, those with ``min_reviews`` or more reviews averaging below ``below``."""
    best = ranked(
        top_products_revenue(items, products), top,
        [F.col("revenue").desc(), F.col("product_id").asc()], ["product_id", "name", "revenue"],
    )
    ratings = product_rating_summary(reviews)
    return (
        best.join(ratings, "product_id", "inner")
        .filter((F.col("reviews") >= min_reviews) & (F.col("avg_rating") < below))
        .select("product_id", "name", "revenue", "reviews", "avg_rating")
    )


# DuckDB statements over views named like the loaded tables.
PRODUCT_RATING_SUMMARY_SQL = """
SELECT product_id, COUNT(*) AS reviews, AVG(rating) AS avg_rating,
       COUNT(*) FILTER (WHERE rating BETWEEN 1 AND 2) AS low, COUNT(*) FILTER (WHERE rating BETWEEN 4 AND 5) AS high
FROM fact_reviews GROUP BY product_id
"""

RATING_DISTRIBUTION_BY_CATEGORY_SQL = """
SELECT p.category, r.rating, COUNT(*) AS reviews
FROM fact_reviews r JOIN dim_products p ON r.product_id = p.product_id GROUP BY 1, 2
"""

REVIEW_LENGTH_BY_RATING_SQL = r"""
SELECT rating, COUNT(*) AS reviews,
       AVG(coalesce(len(regexp_extract_all(review_text, '[^\s\x{0B}\p{Z}\x{85}]+')), 0)) AS avg_words,
       CAST(MAX(coalesce(length(review_text), 0)) AS INTEGER) AS max_chars,
       COUNT(*) FILTER (WHERE coalesce(len(regexp_extract_all(review_text, '[^\s\x{0B}\p{Z}\x{85}]+')), 0) = 0)
         AS empty_reviews
FROM fact_reviews GROUP BY rating
"""

REVIEW_COVERAGE_BY_PRODUCT_SQL = """
SELECT i.product_id, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM fact_reviews r
                                      WHERE r.order_id = i.order_id AND r.product_id = i.product_id))
         AS reviewed_lines,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM fact_reviews r
                                      WHERE r.order_id = i.order_id AND r.product_id = i.product_id))
         / COUNT(*) AS coverage
FROM fact_order_items i GROUP BY i.product_id
"""

REVIEW_LAG_DAYS_SQL = """
SELECT CAST(date_trunc('month', r.review_time) AS DATE) AS review_month, COUNT(*) AS reviews,
       AVG(date_diff('second', o.order_time, r.review_time) / 86400.0) AS avg_lag_days,
       MAX(date_diff('second', o.order_time, r.review_time) / 86400.0) AS max_lag_days
FROM fact_reviews r JOIN fact_orders o ON r.order_id = o.order_id
WHERE r.review_time IS NOT NULL GROUP BY 1
"""

MONTHLY_RATING_TREND_SQL = """
SELECT CAST(date_trunc('month', review_time) AS DATE) AS review_month, COUNT(*) AS reviews, AVG(rating) AS avg_rating
FROM fact_reviews GROUP BY 1
"""

FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM fact_order_items),
n AS (SELECT product_id, COUNT(*) AS baskets FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING COUNT(*) >= 5)
SELECT product_a, product_b, together, together / (SELECT COUNT(DISTINCT order_id) FROM b) AS support,
       together / na.baskets AS confidence_ab, together / nb.baskets AS confidence_ba
FROM p JOIN n na ON na.product_id = p.product_a JOIN n nb ON nb.product_id = p.product_b
"""

LOW_RATED_BEST_SELLERS_SQL = f"""
WITH best AS (
  SELECT product_id, name, revenue FROM dim_products JOIN
    (SELECT product_id, SUM(line_total_usd) AS revenue FROM fact_order_items GROUP BY product_id) USING (product_id)
  ORDER BY revenue DESC, product_id LIMIT 100),
r AS ({PRODUCT_RATING_SUMMARY_SQL})
SELECT best.product_id, best.name, best.revenue, r.reviews, r.avg_rating
FROM best JOIN r USING (product_id) WHERE r.reviews >= 5 AND r.avg_rating < 3.0
"""
