"""Runnable jobs: each takes a SparkSession and the folder of raw extracts.

A job reads the raw extracts it needs (``raw_<entity>.parquet``), runs the
library's operators and returns a DataFrame. Jobs that publish files or tables
(curation, loads, refreshes, streams) write into a fresh lake under the
session's shared checkpoint folder and return a DataFrame over what they wrote.
Report jobs derive the curated and loaded rows lazily from the extracts; on a
cluster with a loaded star schema, call the report functions on
``Star.from_lake`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators.components import materialise
from cartwright.plans import (
    approximate,
    attribution,
    checks,
    clickstream,
    customers,
    discovery,
    forecast,
    history,
    integrity,
    learning,
    order_changes,
    quality,
    revenue,
    reviews,
    segments,
)
from cartwright.plans.curation import run_curation
from cartwright.plans.loads import run_load
from cartwright.plans.refresh import RefreshStopped, full_refresh as run_full_refresh
from cartwright.plans.star import Star
from cartwright.schemas import ENTITIES, ENTITY_OF_TABLE, RAW_COLUMNS, raw_table_name
from cartwright.sources.lake import new_lake
from cartwright.sources.raw import read_raw
from cartwright.sources.tables import preview_table, write_parquet_overwrite
from cartwright.streaming import events as event_streams
from cartwright.streaming import loads as stream_loads
from cartwright.streaming import orders as order_streams


# --- curation ---------------------------------------------------------------

def _curate(spark: SparkSession, raw_dir: str, entity: str) -> DataFrame:
    return run_curation(spark, raw_dir, new_lake(spark, f"curate_{entity}"), entity)


def curate_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate raw customers into the curated folder; returns the folder's rows."""
    return _curate(spark, raw_dir, "customers")


def curate_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate raw products into the curated folder; returns the folder's rows."""
    return _curate(spark, raw_dir, "products")


def curate_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate raw orders into the curated folder; returns the folder's rows."""
    return _curate(spark, raw_dir, "orders")


def curate_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate raw order lines into the curated folder; returns the folder's rows."""
    return _curate(spark, raw_dir, "order_items")


def curate_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate raw sessions into the curated folder; returns the folder's rows."""
    return _curate(spark, raw_dir, "sessions")


def curate_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate raw reviews into the curated folder; returns the folder's rows."""
    return _curate(spark, raw_dir, "reviews")


def curate_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate raw events into the curated folder; returns the folder's rows."""
    return _curate(spark, raw_dir, "events")


# --- loads ------------------------------------------------------------------

def _load(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    lake = new_lake(spark, f"load_{table}")
    run_curation(spark, raw_dir, lake, ENTITY_OF_TABLE[table])
    return run_load(spark, lake, table)


def load_dim_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate customers, then replace and load dim_customers; returns the table."""
    return _load(spark, raw_dir, "dim_customers")


def load_dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate products, then replace and load dim_products; returns the table."""
    return _load(spark, raw_dir, "dim_products")


def load_fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate orders, then replace and load fact_orders; returns the table."""
    return _load(spark, raw_dir, "fact_orders")


def load_fact_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate order lines, then replace and load fact_order_items; returns the table."""
    return _load(spark, raw_dir, "fact_order_items")


def load_fact_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate sessions, then replace and load fact_sessions; returns the table."""
    return _load(spark, raw_dir, "fact_sessions")


def load_fact_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate reviews, then replace and load fact_reviews; returns the table."""
    return _load(spark, raw_dir, "fact_reviews")


def load_fact_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate events, then replace and load fact_events; returns the table."""
    return _load(spark, raw_dir, "fact_events")


# --- checks and views -------------------------------------------------------

def check_null_customer_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count loaded customers with a NULL customer_id (always 0 after curation)."""
    return checks.check_null_key(Star.from_raw(spark, raw_dir).table("dim_customers", "customer_id"))


def check_order_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loaded orders whose total differs from their lines by more than a cent."""
    star = Star.from_raw(spark, raw_dir)
    return checks.check_order_totals(
        star.table("fact_orders", "order_id", "total_usd"),
        star.table("fact_order_items", "line_total_usd", "order_id"),
    )


def daily_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per calendar day of the order time."""
    return revenue.daily_revenue(Star.from_raw(spark, raw_dir).table("fact_orders", "order_time", "total_usd"))


def top_products_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue of every sold product known to the product dimension."""
    star = Star.from_raw(spark, raw_dir)
    return revenue.top_products_revenue(
        star.table("fact_order_items", "line_total_usd", "product_id"),
        star.table("dim_products", "name", "product_id"),
    )


def load_events_exactly_once(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load curated events into fact_events exactly once, however often the files are offered.

    The curated files are loaded, offered again, then rewritten by a second
    curation run and offered once more; fact_events still holds each curated
    row once.
    """
    lake = new_lake(spark, "load_once")
    run_curation(spark, raw_dir, lake, "events")
    stream_loads.load_events_once(spark, lake)
    stream_loads.load_events_once(spark, lake)
    run_curation(spark, raw_dir, lake, "events")
    stream_loads.load_events_once(spark, lake)
    return stream_loads.loaded_events(spark, lake)


def preview_loaded_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every row of the loaded fact_orders table, read back unchanged."""
    lake = new_lake(spark, "preview")
    run_curation(spark, raw_dir, lake, "orders")
    run_load(spark, lake, "fact_orders")
    return preview_table(spark, lake.table("fact_orders"))


# --- full refresh -----------------------------------------------------------

def full_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the star schema from the seven extracts; returns each table's row count."""
    return run_full_refresh(spark, raw_dir, new_lake(spark, "refresh")).row_counts


def refresh_restart_after_stop(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A refresh stopped once the tables are replaced but not yet loaded, then resumed.

    The resumed run skips the recorded curations and replacements, loads every
    table, runs the checks and defines the views; returns each table's row count.
    """
    lake = new_lake(spark, "restart")
    try:
        run_full_refresh(spark, raw_dir, lake, stop_after="replace:fact_orders")
    except RefreshStopped:
        pass
    return run_full_refresh(spark, raw_dir, lake).row_counts


# --- raw extract profiles ---------------------------------------------------

def raw_null_key_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows with a NULL key per raw extract."""
    return quality.raw_null_key_counts(quality.raw_tables(spark, raw_dir))


def duplicate_key_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeated rows and conflicting copies per raw extract."""
    return quality.duplicate_key_report(quality.raw_tables(spark, raw_dir))


def rejected_rows_by_rule(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows failing each curation rule, per entity."""
    return quality.rejected_rows_by_rule(quality.raw_tables(spark, raw_dir))


def null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL, blank and distinct counts for every raw column."""
    return quality.null_profile(quality.raw_tables(spark, raw_dir))


def unparseable_value_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Present raw values failing their type conversion, per typed column."""
    return quality.unparseable_value_counts(quality.raw_tables(spark, raw_dir))


def quarantine_bad_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate orders and write the failing raw rows, with reasons, to the quarantine beside them."""
    lake = new_lake(spark, "quarantine")
    run_curation(spark, raw_dir, lake, "orders")
    write_parquet_overwrite(quality.quarantine_orders(read_raw(spark, raw_dir, "orders")), lake.quarantine("orders"))
    return spark.read.parquet(lake.quarantine("orders"))


# --- integrity ----------------------------------------------------------------

def orders_without_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated orders with no curated line."""
    star = Star.from_raw(spark, raw_dir)
    return integrity.orders_without_items(
        star.curated("orders", "customer_id", "order_id", "total_usd"),
        star.curated("order_items", "order_id"),
    )


def orphan_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated lines whose order is not curated."""
    star = Star.from_raw(spark, raw_dir)
    return integrity.orphan_order_items(
        star.curated("orders", "order_id"),
        star.curated("order_items", "line_total_usd", "order_id", "product_id"),
    )


def orphan_orders_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated orders whose customer is not curated."""
    star = Star.from_raw(spark, raw_dir)
    return integrity.orphan_orders_customer(
        star.curated("orders", "customer_id", "order_id"),
        star.curated("customers", "customer_id"),
    )


def orphan_events_session(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated events per unknown session id."""
    star = Star.from_raw(spark, raw_dir)
    return integrity.orphan_events_session(star.curated("events", "session_id"), star.curated("sessions", "session_id"))


def orphan_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated reviews matching no curated line."""
    star = Star.from_raw(spark, raw_dir)
    return integrity.orphan_reviews(
        star.curated("reviews", "order_id", "product_id", "review_id"),
        star.curated("orders", "order_id"),
        star.curated("order_items", "order_id", "product_id"),
    )


def reviews_before_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated reviews dated before their order."""
    star = Star.from_raw(spark, raw_dir)
    return integrity.reviews_before_order(
        star.curated("reviews", "order_id", "review_id", "review_time"),
        star.curated("orders", "order_id", "order_time"),
    )


def subtotal_vs_lines_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loaded orders whose subtotal differs from their lines by more than a cent."""
    star = Star.from_raw(spark, raw_dir)
    return checks.check_subtotals(
        star.table("fact_orders", "order_id", "subtotal_usd"),
        star.table("fact_order_items", "line_total_usd", "order_id"),
    )


def discount_consistency_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loaded orders whose total is not subtotal less discount."""
    return integrity.discount_consistency_check(
        Star.from_raw(spark, raw_dir).table("fact_orders", "discount_pct", "order_id", "subtotal_usd", "total_usd"),
    )


def margin_consistency_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loaded products whose margin is not price minus cost."""
    return integrity.margin_consistency_check(
        Star.from_raw(spark, raw_dir).table("dim_products", "cost_usd", "margin_usd", "price_usd", "product_id"),
    )


def line_total_consistency_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loaded lines whose total is not unit price times quantity."""
    return integrity.line_total_consistency_check(
        Star.from_raw(spark, raw_dir).table(
            "fact_order_items", "order_id", "product_id", "unit_price_usd", "quantity", "line_total_usd"
        ),
    )


def item_price_vs_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loaded lines sold off the catalogue price."""
    star = Star.from_raw(spark, raw_dir)
    return integrity.item_price_vs_catalog(
        star.table("fact_order_items", "order_id", "product_id", "unit_price_usd"),
        star.table("dim_products", "price_usd", "product_id"),
    )


# --- revenue ------------------------------------------------------------------

def _orders(spark: SparkSession, raw_dir: str, *columns: str) -> DataFrame:
    return Star.from_raw(spark, raw_dir).table("fact_orders", *columns)


def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and revenue per month."""
    return revenue.monthly_revenue(_orders(spark, raw_dir, "order_time", "total_usd"))


def revenue_by_country_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and revenue per day and country."""
    return revenue.revenue_by_country_day(_orders(spark, raw_dir, "country", "order_time", "total_usd"))


def revenue_by_payment_method(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, revenue and average order value per payment method."""
    return revenue.revenue_by_payment_method(_orders(spark, raw_dir, "payment_method", "total_usd"))


def revenue_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, revenue and revenue share per device and source."""
    return revenue.revenue_by_channel(_orders(spark, raw_dir, "device", "source", "total_usd"))


def average_order_value_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Average order value per order country."""
    return revenue.average_order_value_by_country(_orders(spark, raw_dir, "country", "customer_id", "total_usd"))


def discount_band_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gross and net order value per discount level."""
    return revenue.discount_band_revenue(_orders(spark, raw_dir, "discount_pct", "subtotal_usd", "total_usd"))


def category_revenue_margin(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units, revenue, cost and margin per product category."""
    star = Star.from_raw(spark, raw_dir)
    return revenue.category_revenue_margin(
        star.table("fact_order_items", "line_total_usd", "product_id", "quantity"),
        star.table("dim_products", "category", "cost_usd", "product_id"),
    )


def top_products_by_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten products with the highest revenue."""
    star = Star.from_raw(spark, raw_dir)
    return revenue.top_products_by_revenue(
        star.table("fact_order_items", "line_total_usd", "product_id"),
        star.table("dim_products", "name", "product_id"),
    )


def running_revenue_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily revenue with its running total."""
    return revenue.running_revenue_total(_orders(spark, raw_dir, "order_time", "total_usd"))


def revenue_moving_average_7d(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily revenue with its seven-day moving average."""
    return revenue.revenue_moving_average_7d(_orders(spark, raw_dir, "order_time", "total_usd"))


def basket_size_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and revenue per number of distinct products on the order."""
    star = Star.from_raw(spark, raw_dir)
    return revenue.basket_size_distribution(
        star.table("fact_orders", "order_id", "total_usd"),
        star.table("fact_order_items", "order_id", "product_id"),
    )


# --- customers ----------------------------------------------------------------

def customer_order_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order history per ordering customer."""
    star = Star.from_raw(spark, raw_dir)
    return customers.customer_order_summary(
        star.table("fact_orders", "customer_id", "order_time", "total_usd"),
        star.table("dim_customers", "customer_id"),
    )


def top_customers_by_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The hundred customers with the highest spend."""
    star = Star.from_raw(spark, raw_dir)
    return customers.top_customers_by_spend(
        star.table("fact_orders", "customer_id", "order_time", "total_usd"),
        star.table("dim_customers", "customer_id"),
    )


def customer_rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer."""
    return customers.customer_rfm_scores(_orders(spark, raw_dir, "customer_id", "order_time", "total_usd"))


def repeat_purchase_rate_by_cohort(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of repeat customers per first-order month."""
    return customers.repeat_purchase_rate_by_cohort(_orders(spark, raw_dir, "customer_id", "order_time"))


def monthly_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cohort retention by months since the first order."""
    return customers.monthly_cohort_retention(_orders(spark, raw_dir, "customer_id", "order_time"))


def new_vs_returning_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """New and returning ordering customers per day."""
    return customers.new_vs_returning_daily(_orders(spark, raw_dir, "customer_id", "order_time"))


def order_gap_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean and longest gap between orders per repeat customer."""
    return customers.order_gap_days(_orders(spark, raw_dir, "customer_id", "order_time"))


def age_band_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, customers and revenue per age band."""
    star = Star.from_raw(spark, raw_dir)
    return customers.age_band_revenue(
        star.table("fact_orders", "customer_id", "total_usd"),
        star.table("dim_customers", "age", "customer_id"),
    )


def opt_in_rate_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Marketing opt-in counts and rate per customer country."""
    return customers.opt_in_rate_by_country(
        Star.from_raw(spark, raw_dir).table("dim_customers", "country", "marketing_opt_in"),
    )


def customer_identity_by_email(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer ids sharing one email address."""
    return customers.customer_identity_by_email(
        Star.from_raw(spark, raw_dir).curated("customers", "customer_id", "email"),
    )


# --- clickstream --------------------------------------------------------------

def _events(spark: SparkSession, raw_dir: str, *columns: str) -> DataFrame:
    return Star.from_raw(spark, raw_dir).table("fact_events", *columns)


def session_event_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Event counts, span and purchase flag per session."""
    return clickstream.session_event_summary(_events(spark, raw_dir, "event_timestamp", "event_type", "session_id"))


def conversion_funnel_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily session funnel."""
    return clickstream.conversion_funnel_daily(_events(spark, raw_dir, "event_timestamp", "event_type", "session_id"))


def cart_abandonment_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly cart abandonment."""
    return clickstream.cart_abandonment_rate(_events(spark, raw_dir, "event_timestamp", "event_type", "session_id"))


def event_type_counts_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Events per day and type."""
    return clickstream.event_type_counts_daily(_events(spark, raw_dir, "event_timestamp", "event_type"))


def product_engagement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Views, cart activity and viewing sessions per product."""
    return clickstream.product_engagement(_events(spark, raw_dir, "event_type", "product_id", "qty", "session_id"))


def sessions_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sessions and visitors per device, source and country."""
    return clickstream.sessions_by_channel(
        Star.from_raw(spark, raw_dir).table("fact_sessions", "country", "customer_id", "device", "source"),
    )


def session_conversion_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of sessions with a purchase per device and traffic source."""
    star = Star.from_raw(spark, raw_dir)
    return clickstream.session_conversion_by_channel(
        star.table("fact_sessions", "device", "session_id", "source"),
        star.table("fact_events", "event_type", "session_id"),
    )


def hourly_traffic_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Events per weekday and hour."""
    return clickstream.hourly_traffic_profile(_events(spark, raw_dir, "event_timestamp", "event_type"))


def heavy_sessions_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sessions with implausibly many events."""
    return clickstream.heavy_sessions_report(_events(spark, raw_dir, "event_timestamp", "session_id"))


def visits_by_inactivity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer visits split at 30 minutes of inactivity."""
    star = Star.from_raw(spark, raw_dir)
    return clickstream.visits_by_inactivity(
        star.table("fact_events", "event_timestamp", "session_id"),
        star.table("fact_sessions", "customer_id", "session_id"),
    )


def last_touch_attribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each order's latest session within the previous 24 hours."""
    star = Star.from_raw(spark, raw_dir)
    return clickstream.last_touch_attribution(
        star.table("fact_orders", "customer_id", "order_id", "order_time"),
        star.table("fact_sessions", "customer_id", "device", "session_id", "source", "start_time"),
    )


# --- reviews and baskets ------------------------------------------------------

def product_rating_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Review count and ratings per product."""
    return reviews.product_rating_summary(Star.from_raw(spark, raw_dir).table("fact_reviews", "product_id", "rating"))


def rating_distribution_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reviews per category and rating."""
    star = Star.from_raw(spark, raw_dir)
    return reviews.rating_distribution_by_category(
        star.table("fact_reviews", "product_id", "rating"),
        star.table("dim_products", "category", "product_id"),
    )


def review_length_by_rating(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Review length per rating."""
    return reviews.review_length_by_rating(Star.from_raw(spark, raw_dir).table("fact_reviews", "rating", "review_text"))


def review_coverage_by_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each product's lines that were reviewed."""
    star = Star.from_raw(spark, raw_dir)
    return reviews.review_coverage_by_product(
        star.table("fact_order_items", "order_id", "product_id"),
        star.table("fact_reviews", "order_id", "product_id"),
    )


def review_lag_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days from order to review per review month."""
    star = Star.from_raw(spark, raw_dir)
    return reviews.review_lag_days(
        star.table("fact_reviews", "order_id", "review_time"),
        star.table("fact_orders", "order_id", "order_time"),
    )


def monthly_rating_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reviews and mean rating per month."""
    return reviews.monthly_rating_trend(Star.from_raw(spark, raw_dir).table("fact_reviews", "rating", "review_time"))


def frequently_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product pairs bought together in at least five orders."""
    return reviews.frequently_bought_together(
        Star.from_raw(spark, raw_dir).table("fact_order_items", "order_id", "product_id"),
    )


def low_rated_best_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Best-selling products with poor reviews."""
    star = Star.from_raw(spark, raw_dir)
    return reviews.low_rated_best_sellers(
        star.table("fact_order_items", "line_total_usd", "product_id"),
        star.table("dim_products", "name", "product_id"),
        star.table("fact_reviews", "product_id", "rating"),
    )


# --- customers and journeys across sources ------------------------------------

def clickstream_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which event follows which within sessions, how soon, and where sessions end."""
    return clickstream.clickstream_transitions(
        _events(spark, raw_dir, "event_id", "event_timestamp", "event_type", "session_id"),
    )


def customer_360(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, purchases, web activity and reviews of every known customer."""
    star = Star.from_raw(spark, raw_dir)
    return customers.customer_360(
        star.table("dim_customers", "customer_id"),
        star.table("dim_products", "category", "product_id"),
        star.table("fact_orders", "customer_id", "order_id", "order_time", "total_usd"),
        star.table("fact_order_items", "line_total_usd", "order_id", "product_id", "quantity"),
        star.table("fact_sessions", "customer_id", "session_id"),
        star.table("fact_events", "session_id"),
        star.table("fact_reviews", "order_id", "rating"),
    )


def repeat_buyers_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First orders per device and source whose customer orders again within 90 days."""
    return customers.repeat_buyers_by_channel(
        _orders(spark, raw_dir, "customer_id", "device", "order_id", "order_time", "source"),
    )


def linked_customer_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accounts tied together by the email addresses of all monthly exports."""
    return customers.linked_customer_accounts(spark.read.parquet(f"{raw_dir}/raw_customer_extracts.parquet"))


# --- approximate reports and sampling ----------------------------------------

def approx_distinct_customers_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and estimated distinct customers per day."""
    return approximate.approx_distinct_customers_daily(_orders(spark, raw_dir, "customer_id", "order_time"))


def approx_distinct_sessions_per_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Views and estimated distinct viewing sessions per product."""
    return approximate.approx_distinct_sessions_per_product(
        _events(spark, raw_dir, "event_type", "product_id", "session_id"),
    )


def approx_heavy_hitter_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products with at least 0.5% of product page views."""
    return approximate.approx_heavy_hitter_products(_events(spark, raw_dir, "event_type", "product_id"))


def approx_order_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate order total percentiles per month."""
    return approximate.approx_order_value_quantiles(_orders(spark, raw_dir, "order_time", "total_usd"))


def sample_orders_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A 10% sample of curated orders within each country."""
    return approximate.sample_orders_by_country(Star.from_raw(spark, raw_dir).curated("orders"))


# --- keeping tables current ---------------------------------------------------

def upsert_fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load fact_orders, then merge every passing raw order version, in arrival order, into the table.

    The extract's rows are applied as successive changes: per order_id the
    version arriving last replaces the loaded row, and new order ids are
    inserted. Returns the updated table.
    """
    lake = new_lake(spark, "upsert")
    run_curation(spark, raw_dir, lake, "orders")
    run_load(spark, lake, "fact_orders")
    raw = read_raw(spark, raw_dir, "orders").select(
        "*", F.col("_metadata.file_path").alias("arrival_file"), F.col("_metadata.row_index").alias("arrival_row")
    )
    versions = history.order_versions(raw, ["arrival_file", "arrival_row"])
    return history.merge_order_versions(spark, lake, versions, ["arrival_file", "arrival_row"])


def customer_history_type2(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Record today's curated snapshot in a type-2 history of customer email and country; returns the history."""
    snapshot = Star.from_raw(spark, raw_dir).curated("customers", "customer_id", "email", "country")
    return history.record_customer_snapshot(spark, new_lake(spark, "history"), snapshot, F.current_date())


def revenue_by_country_at_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue by the country that customers had on file when they ordered."""
    orders = order_changes.newest_versions(spark.read.parquet(f"{raw_dir}/raw_order_changes.parquet"))
    versions = order_changes.customer_versions(spark.read.parquet(f"{raw_dir}/raw_customer_extracts.parquet"))
    return order_changes.revenue_by_country_at_order(orders, versions)


def audience_overlap_by_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers that traffic sources share per month, estimated from summaries stored per day and source."""
    sessions = Star.from_raw(spark, raw_dir).table("fact_sessions", "customer_id", "source", "start_time")
    stored = new_lake(spark, "audiences").output("daily_audiences")
    write_parquet_overwrite(approximate.daily_audiences(sessions), stored)
    return approximate.audience_overlap(spark.read.parquet(stored))


def order_credit_by_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders credited to each traffic source by what would be lost without it."""
    star = Star.from_raw(spark, raw_dir)
    orders = star.table("fact_orders", "customer_id", "order_id", "order_time")
    return attribution.order_credit(orders, star.table("fact_sessions", "customer_id", "session_id", "source", "start_time"))


def product_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units that each product will sell in each of the next four weeks."""
    star = Star.from_raw(spark, raw_dir)
    return forecast.demand_forecast(
        materialise(star.table("fact_orders", "order_id", "order_time")),
        star.table("fact_order_items", "order_id", "product_id", "quantity"),
        star.table("dim_products", "product_id"),
    )


def revenue_change_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The narrowest combinations of country, device, source and payment method that carry each month's change in revenue."""
    columns = ("country", "device", "order_time", "payment_method", "source", "total_usd")
    return segments.revenue_change_segments(Star.from_raw(spark, raw_dir).table("fact_orders", *columns))


def _extracts(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {raw_table_name(e): read_raw(spark, raw_dir, e).select(*RAW_COLUMNS[e]) for e in ENTITIES}


def keys_in_raw_extracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which columns, alone or together, identify the rows of each raw extract."""
    return discovery.keys_in_extracts(_extracts(spark, raw_dir))


def references_in_raw_extracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which columns of the raw extracts hold the key of another extract."""
    return discovery.references_in_extracts(_extracts(spark, raw_dir))


# --- streams ------------------------------------------------------------------

def _stream_twice(run, spark: SparkSession, raw_dir: str, lake) -> None:
    # The second start resumes from the checkpoint and must add nothing.
    run(spark, raw_dir, lake)
    run(spark, raw_dir, lake)


def stream_events_to_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream arriving raw events into fact_events exactly once; returns the table rows."""
    lake = new_lake(spark, "stream_fact")
    _stream_twice(event_streams.stream_events_to_fact, spark, raw_dir, lake)
    return event_streams.fact_events_from_stream(spark, lake)


def stream_hourly_event_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream hourly event counts per type; returns the final counts."""
    lake = new_lake(spark, "stream_hourly")
    _stream_twice(event_streams.stream_hourly_event_counts, spark, raw_dir, lake)
    return event_streams.hourly_event_counts(spark, lake)


def stream_daily_purchase_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream daily purchase counts and amounts; returns the final totals."""
    lake = new_lake(spark, "stream_purchases")
    _stream_twice(event_streams.stream_daily_purchase_revenue, spark, raw_dir, lake)
    return event_streams.daily_purchase_revenue(spark, lake)


def stream_session_windows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream session activity windows; returns the final windows."""
    lake = new_lake(spark, "stream_sessions")
    _stream_twice(event_streams.stream_session_windows, spark, raw_dir, lake)
    return event_streams.session_windows(spark, lake)


def stream_high_rate_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream per-session hourly counts; returns sessions with 500 or more events in an hour."""
    lake = new_lake(spark, "stream_rates")
    _stream_twice(event_streams.stream_high_rate_sessions, spark, raw_dir, lake)
    return event_streams.high_rate_sessions(spark, lake)


def stream_late_event_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream events and report those over an hour behind the latest time seen before."""
    lake = new_lake(spark, "stream_late")
    _stream_twice(event_streams.stream_late_event_report, spark, raw_dir, lake)
    return event_streams.late_events(spark, lake)


def stream_orders_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream raw order changes into fact_orders, newest version winning; returns the table rows."""
    lake = new_lake(spark, "stream_orders")
    _stream_twice(order_streams.stream_order_versions, spark, raw_dir, lake)
    return order_streams.orders_after_changes(spark, lake)


def stream_revenue_restated(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream order changes into a stored daily revenue table, taking replaced versions out; returns the table."""
    lake = new_lake(spark, "stream_restated")
    _stream_twice(order_streams.stream_revenue_restated, spark, raw_dir, lake)
    return order_streams.restated_revenue(spark, lake)


# --- models -------------------------------------------------------------------

def customer_segments_kmeans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Five customer segments from recency, frequency and spend."""
    return learning.customer_segments_kmeans(_orders(spark, raw_dir, "customer_id", "order_time", "total_usd"))


def rating_from_review_text(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Held-out review ratings predicted from review text."""
    return learning.rating_from_review_text(
        Star.from_raw(spark, raw_dir).table("fact_reviews", "rating", "review_id", "review_text"),
    )


def purchase_propensity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Held-out sessions scored for purchase from their first three events."""
    return learning.purchase_propensity(
        _events(spark, raw_dir, "event_id", "event_timestamp", "event_type", "product_id", "session_id"),
    )


def product_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten unreviewed products per reviewing customer."""
    star = Star.from_raw(spark, raw_dir)
    return learning.product_recommendations(
        star.table("fact_reviews", "order_id", "product_id", "rating"),
        star.table("fact_orders", "customer_id", "order_id"),
    )
