"""Every job with a fixed answer matches an independent DuckDB statement over the raw extracts.

The statements restate each rule in SQL (curation, loading, then the report),
so a mismatch points at the Spark job or at the rule's restatement.
"""

from __future__ import annotations

import pytest

from cartwright import jobs
from cartwright.plans import clickstream, curation, customers, integrity, quality, revenue, reviews
from cartwright.plans.star import over_raw_extracts

from support import assert_same_rows

CASES = {
    "curate_customers": (jobs.curate_customers, over_raw_extracts(curation.CURATED_CUSTOMERS_SQL)),
    "curate_products": (jobs.curate_products, over_raw_extracts(curation.CURATED_PRODUCTS_SQL)),
    "curate_orders": (jobs.curate_orders, over_raw_extracts(curation.CURATED_ORDERS_SQL)),
    "curate_order_items": (jobs.curate_order_items, over_raw_extracts(curation.CURATED_ORDER_ITEMS_SQL)),
    "curate_sessions": (jobs.curate_sessions, over_raw_extracts(curation.CURATED_SESSIONS_SQL)),
    "curate_reviews": (jobs.curate_reviews, over_raw_extracts(curation.CURATED_REVIEWS_SQL)),
    "curate_events": (jobs.curate_events, over_raw_extracts(curation.CURATED_EVENTS_SQL)),
    "load_dim_customers": (jobs.load_dim_customers, over_raw_extracts("SELECT * FROM dim_customers")),
    "load_dim_products": (jobs.load_dim_products, over_raw_extracts("SELECT * FROM dim_products")),
    "load_fact_orders": (jobs.load_fact_orders, over_raw_extracts("SELECT * FROM fact_orders")),
    "load_fact_order_items": (jobs.load_fact_order_items, over_raw_extracts("SELECT * FROM fact_order_items")),
    "load_fact_sessions": (jobs.load_fact_sessions, over_raw_extracts("SELECT * FROM fact_sessions")),
    "load_fact_reviews": (jobs.load_fact_reviews, over_raw_extracts("SELECT * FROM fact_reviews")),
    "load_fact_events": (jobs.load_fact_events, over_raw_extracts("SELECT * FROM fact_events")),
    "preview_loaded_table": (jobs.preview_loaded_table, over_raw_extracts("SELECT * FROM fact_orders")),
    "check_null_customer_key": (jobs.check_null_customer_key, over_raw_extracts(integrity.CHECK_NULL_CUSTOMER_KEY_SQL)),
    "raw_null_key_counts": (jobs.raw_null_key_counts, quality.RAW_NULL_KEY_COUNTS_SQL),
    "duplicate_key_report": (jobs.duplicate_key_report, quality.DUPLICATE_KEY_REPORT_SQL),
    "orders_without_items": (jobs.orders_without_items, over_raw_extracts(integrity.ORDERS_WITHOUT_ITEMS_SQL)),
    "orphan_order_items": (jobs.orphan_order_items, over_raw_extracts(integrity.ORPHAN_ORDER_ITEMS_SQL)),
    "orphan_orders_customer": (jobs.orphan_orders_customer, over_raw_extracts(integrity.ORPHAN_ORDERS_CUSTOMER_SQL)),
    "orphan_events_session": (jobs.orphan_events_session, over_raw_extracts(integrity.ORPHAN_EVENTS_SESSION_SQL)),
    "orphan_reviews": (jobs.orphan_reviews, over_raw_extracts(integrity.ORPHAN_REVIEWS_SQL)),
    "reviews_before_order": (jobs.reviews_before_order, over_raw_extracts(integrity.REVIEWS_BEFORE_ORDER_SQL)),
    "discount_consistency_check": (
        jobs.discount_consistency_check, over_raw_extracts(integrity.DISCOUNT_CONSISTENCY_CHECK_SQL)),
    "margin_consistency_check": (jobs.margin_consistency_check, over_raw_extracts(integrity.MARGIN_CONSISTENCY_CHECK_SQL)),
    "line_total_consistency_check": (
        jobs.line_total_consistency_check, over_raw_extracts(integrity.LINE_TOTAL_CONSISTENCY_CHECK_SQL)),
    "item_price_vs_catalog": (jobs.item_price_vs_catalog, over_raw_extracts(integrity.ITEM_PRICE_VS_CATALOG_SQL)),
    "daily_revenue": (jobs.daily_revenue, over_raw_extracts(revenue.DAILY_REVENUE_SQL)),
    "top_products_revenue": (jobs.top_products_revenue, over_raw_extracts(revenue.TOP_PRODUCTS_REVENUE_SQL)),
    "monthly_revenue": (jobs.monthly_revenue, over_raw_extracts(revenue.MONTHLY_REVENUE_SQL)),
    "revenue_by_country_day": (jobs.revenue_by_country_day, over_raw_extracts(revenue.REVENUE_BY_COUNTRY_DAY_SQL)),
    "revenue_by_payment_method": (
        jobs.revenue_by_payment_method, over_raw_extracts(revenue.REVENUE_BY_PAYMENT_METHOD_SQL)),
    "revenue_by_channel": (jobs.revenue_by_channel, over_raw_extracts(revenue.REVENUE_BY_CHANNEL_SQL)),
    "average_order_value_by_country": (
        jobs.average_order_value_by_country, over_raw_extracts(revenue.AVERAGE_ORDER_VALUE_BY_COUNTRY_SQL)),
    "discount_band_revenue": (jobs.discount_band_revenue, over_raw_extracts(revenue.DISCOUNT_BAND_REVENUE_SQL)),
    "category_revenue_margin": (jobs.category_revenue_margin, over_raw_extracts(revenue.CATEGORY_REVENUE_MARGIN_SQL)),
    "top_products_by_revenue": (jobs.top_products_by_revenue, over_raw_extracts(revenue.TOP_PRODUCTS_BY_REVENUE_SQL)),
    "running_revenue_total": (jobs.running_revenue_total, over_raw_extracts(revenue.RUNNING_REVENUE_TOTAL_SQL)),
    "revenue_moving_average_7d": (
        jobs.revenue_moving_average_7d, over_raw_extracts(revenue.REVENUE_MOVING_AVERAGE_7D_SQL)),
    "customer_order_summary": (jobs.customer_order_summary, over_raw_extracts(customers.CUSTOMER_ORDER_SUMMARY_SQL)),
    "top_customers_by_spend": (jobs.top_customers_by_spend, over_raw_extracts(customers.TOP_CUSTOMERS_BY_SPEND_SQL)),
    "customer_rfm_scores": (jobs.customer_rfm_scores, over_raw_extracts(customers.CUSTOMER_RFM_SCORES_SQL)),
    "repeat_purchase_rate_by_cohort": (
        jobs.repeat_purchase_rate_by_cohort, over_raw_extracts(customers.REPEAT_PURCHASE_RATE_BY_COHORT_SQL)),
    "monthly_cohort_retention": (
        jobs.monthly_cohort_retention, over_raw_extracts(customers.MONTHLY_COHORT_RETENTION_SQL)),
    "new_vs_returning_daily": (jobs.new_vs_returning_daily, over_raw_extracts(customers.NEW_VS_RETURNING_DAILY_SQL)),
    "order_gap_days": (jobs.order_gap_days, over_raw_extracts(customers.ORDER_GAP_DAYS_SQL)),
    "age_band_revenue": (jobs.age_band_revenue, over_raw_extracts(customers.AGE_BAND_REVENUE_SQL)),
    "opt_in_rate_by_country": (jobs.opt_in_rate_by_country, over_raw_extracts(customers.OPT_IN_RATE_BY_COUNTRY_SQL)),
    "customer_identity_by_email": (
        jobs.customer_identity_by_email, over_raw_extracts(customers.CUSTOMER_IDENTITY_BY_EMAIL_SQL)),
    "session_event_summary": (jobs.session_event_summary, over_raw_extracts(clickstream.SESSION_EVENT_SUMMARY_SQL)),
    "conversion_funnel_daily": (
        jobs.conversion_funnel_daily, over_raw_extracts(clickstream.CONVERSION_FUNNEL_DAILY_SQL)),
    "cart_abandonment_rate": (jobs.cart_abandonment_rate, over_raw_extracts(clickstream.CART_ABANDONMENT_RATE_SQL)),
    "event_type_counts_daily": (
        jobs.event_type_counts_daily, over_raw_extracts(clickstream.EVENT_TYPE_COUNTS_DAILY_SQL)),
    "product_engagement": (jobs.product_engagement, over_raw_extracts(clickstream.PRODUCT_ENGAGEMENT_SQL)),
    "sessions_by_channel": (jobs.sessions_by_channel, over_raw_extracts(clickstream.SESSIONS_BY_CHANNEL_SQL)),
    "hourly_traffic_profile": (jobs.hourly_traffic_profile, over_raw_extracts(clickstream.HOURLY_TRAFFIC_PROFILE_SQL)),
    "heavy_sessions_report": (jobs.heavy_sessions_report, over_raw_extracts(clickstream.HEAVY_SESSIONS_REPORT_SQL)),
    "visits_by_inactivity": (jobs.visits_by_inactivity, over_raw_extracts(clickstream.VISITS_BY_INACTIVITY_SQL)),
    "last_touch_attribution": (jobs.last_touch_attribution, over_raw_extracts(clickstream.LAST_TOUCH_ATTRIBUTION_SQL)),
    "product_rating_summary": (jobs.product_rating_summary, over_raw_extracts(reviews.PRODUCT_RATING_SUMMARY_SQL)),
    "rating_distribution_by_category": (
        jobs.rating_distribution_by_category, over_raw_extracts(reviews.RATING_DISTRIBUTION_BY_CATEGORY_SQL)),
    "review_length_by_rating": (jobs.review_length_by_rating, over_raw_extracts(reviews.REVIEW_LENGTH_BY_RATING_SQL)),
    "review_coverage_by_product": (
        jobs.review_coverage_by_product, over_raw_extracts(reviews.REVIEW_COVERAGE_BY_PRODUCT_SQL)),
    "review_lag_days": (jobs.review_lag_days, over_raw_extracts(reviews.REVIEW_LAG_DAYS_SQL)),
    "monthly_rating_trend": (jobs.monthly_rating_trend, over_raw_extracts(reviews.MONTHLY_RATING_TREND_SQL)),
    "frequently_bought_together": (
        jobs.frequently_bought_together, over_raw_extracts(reviews.FREQUENTLY_BOUGHT_TOGETHER_SQL)),
    "low_rated_best_sellers": (jobs.low_rated_best_sellers, over_raw_extracts(reviews.LOW_RATED_BEST_SELLERS_SQL)),
    "session_conversion_by_channel": (
        jobs.session_conversion_by_channel, over_raw_extracts(clickstream.SESSION_CONVERSION_BY_CHANNEL_SQL)),
    "basket_size_distribution": (
        jobs.basket_size_distribution, over_raw_extracts(revenue.BASKET_SIZE_DISTRIBUTION_SQL)),
    "clickstream_transitions": (
        jobs.clickstream_transitions, over_raw_extracts(clickstream.CLICKSTREAM_TRANSITIONS_SQL)),
    "repeat_buyers_by_channel": (
        jobs.repeat_buyers_by_channel, over_raw_extracts(customers.REPEAT_BUYERS_BY_CHANNEL_SQL)),
    "customer_360": (jobs.customer_360, over_raw_extracts(customers.CUSTOMER_360_SQL)),
    "null_profile": (jobs.null_profile, quality.NULL_PROFILE_SQL),
    "rejected_rows_by_rule": (jobs.rejected_rows_by_rule, quality.REJECTED_ROWS_BY_RULE_SQL),
    "unparseable_value_counts": (jobs.unparseable_value_counts, quality.UNPARSEABLE_VALUE_COUNTS_SQL),
    "quarantine_bad_orders": (jobs.quarantine_bad_orders, quality.QUARANTINE_BAD_ORDERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_sample(name, spark, sf001, duck001):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(name, spark, odd, duck_odd):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), duck_odd, sql)
