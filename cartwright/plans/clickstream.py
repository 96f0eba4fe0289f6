"""Clickstream reports over loaded events and sessions.

Event types are already trimmed and lower-cased by curation. Session-level
measures are aggregations keyed by session_id, so a crawler session holding a
tenth of all events is folded by map-side partial aggregation before the
shuffle. Ordered work per customer (visits) uses the bucketed scans of
``operators.sequence``; the as-of match of orders to sessions uses its
bucketed as-of join instead of pairing every order with every session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.convert import calendar_month
from cartwright.operators.sequence import epoch_seconds, gap_sessions, latest_before

PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
BEGIN_CHECKOUT = "begin_checkout"
PURCHASE = "purchase"


def _count_type(event_type: str) -> F.Column:
    return F.count(F.when(F.col("event_type") == event_type, 1))


def session_event_summary(events: DataFrame) -> DataFrame:
    """Per session: events, first and last event time, duration, counts by type, and whether it purchased."""
    return (
        events.groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_timestamp").alias("first_event_time"),
            F.max("event_timestamp").alias("last_event_time"),
            _count_type(PAGE_VIEW).alias("page_views"),
            _count_type(ADD_TO_CART).alias("add_to_carts"),
            _count_type(BEGIN_CHECKOUT).alias("checkouts"),
            _count_type(PURCHASE).alias("purchases"),
        )
        .select(
            "session_id", "events", "first_event_time", "last_event_time",
            (epoch_seconds("last_event_time") - epoch_seconds("first_event_time")).cast("bigint")
            .alias("duration_seconds"),
            "page_views", "add_to_carts", "checkouts", "purchases",
            (F.col("purchases") > 0).alias("purchased"),
        )
    )


def _session_flags(events: DataFrame) -> DataFrame:
    return events.groupBy("session_id").agg(
        F.min("event_timestamp").alias("first_time"),
        F.max((F.col("event_type") == PAGE_VIEW).cast("int")).alias("viewed"),
        F.max((F.col("event_type") == ADD_TO_CART).cast("int")).alias("carted"),
        F.max((F.col("event_type") == BEGIN_CHECKOUT).cast("int")).alias("checked_out"),
        F.max((F.col("event_type") == PURCHASE).cast("int")).alias("purchased"),
    )


def conversion_funnel_daily(events: DataFrame) -> DataFrame:
    """Per date of a session's first event: sessions, and those that viewed, carted, checked out, purchased."""
    flags = _session_flags(events)
    return flags.groupBy(F.col("first_time").cast("date").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("viewed") == 1, 1)).alias("viewed"),
        F.count(F.when(F.col("carted") == 1, 1)).alias("carted"),
        F.count(F.when(F.col("checked_out") == 1, 1)).alias("checked_out"),
        F.count(F.when(F.col("purchased") == 1, 1)).alias("purchased"),
    )


def cart_abandonment_rate(events: DataFrame) -> DataFrame:
    """Per month of a session's first event: carting sessions, those that never purchased, and their share."""
    flags = _session_flags(events).filter(F.col("carted") == 1)
    return (
        flags.groupBy(calendar_month("first_time").alias("session_month"))
        .agg(
            F.count(F.lit(1)).alias("carting_sessions"),
            F.count(F.when(F.coalesce(F.col("purchased"), F.lit(0)) == 0, 1)).alias("abandoned"),
        )
        .withColumn("abandonment_rate", F.col("abandoned") / F.col("carting_sessions"))
    )


def event_type_counts_daily(events: DataFrame) -> DataFrame:
    """Events per calendar day and event type (NULL type is a group)."""
    return events.groupBy(F.col("event_timestamp").cast("date").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


def product_engagement(events: DataFrame) -> DataFrame:
    """Per product: views, cart adds and removals, units added, viewing sessions and cart rate."""
    per_session = (
        events.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", "session_id")
        .agg(
            _count_type(PAGE_VIEW).alias("views"),
            _count_type(ADD_TO_CART).alias("cart_adds"),
            _count_type(REMOVE_FROM_CART).alias("cart_removes"),
            F.sum(F.when(F.col("event_type") == ADD_TO_CART, F.col("qty"))).alias("units_added"),
        )
    )
    return (
        per_session.groupBy("product_id")
        .agg(
            F.sum("views").alias("views"),
            F.sum("cart_adds").alias("cart_adds"),
            F.sum("cart_removes").alias("cart_removes"),
            F.coalesce(F.sum("units_added"), F.lit(0)).cast("bigint").alias("units_added"),
            F.count(F.when(F.col("views") > 0, 1)).alias("viewing_sessions"),
        )
        .withColumn(
            "cart_rate", F.when(F.col("views") > 0, F.col("cart_adds") / F.col("views")).cast("double")
        )
    )


def sessions_by_channel(sessions: DataFrame) -> DataFrame:
    """Sessions and distinct visitors per (device, source, country)."""
    return sessions.groupBy("device", "source", "country").agg(
        F.count(F.lit(1)).alias("sessions"), F.countDistinct("customer_id").alias("visitors")
    )


def hourly_traffic_profile(events: DataFrame) -> DataFrame:
    """Events and purchases per weekday (1 = Monday) and hour of day, as written."""
    return events.filter(F.col("event_timestamp").isNotNull()).groupBy(
        (F.weekday("event_timestamp") + 1).cast("int").alias("weekday"),
        F.hour("event_timestamp").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("events"), _count_type(PURCHASE).alias("purchases"))


def heavy_sessions_report(events: DataFrame, threshold: int = 1000) -> DataFrame:
    """Sessions with at least ``threshold`` events: events, active days and share of all events."""
    total = events.agg(F.count(F.lit(1))).scalar()
    per_day = events.groupBy("session_id", F.col("event_timestamp").cast("date").alias("d")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_day.groupBy("session_id")
        .agg(F.sum("n").alias("events"), F.count("d").alias("active_days"))
        .filter(F.col("events") >= threshold)
        .withColumn("share", F.col("events").cast("double") / total.cast("double"))
    )


def visits_by_inactivity(events: DataFrame, sessions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each customer's events split into visits at gaps longer than ``gap_minutes``, across sessions."""
    owned = events.select("session_id", "event_timestamp").join(
        sessions.select("session_id", "customer_id"), "session_id", "inner"
    )
    return gap_sessions(owned, "customer_id", "event_timestamp", gap_minutes * 60).select(
        "customer_id", "visit_no", "visit_start", "visit_end", "events"
    )


def last_touch_attribution(orders: DataFrame, sessions: DataFrame, hours: int = 24) -> DataFrame:
    """Each order with the customer's latest session started within ``hours`` before it (or NULLs)."""
    matched = latest_before(
        orders.select("order_id", "customer_id", "order_time"),
        sessions.select(
            "customer_id", "session_id", "start_time",
            F.col("source").alias("session_source"), F.col("device").alias("session_device"),
        ),
        key="customer_id",
        left_ts="order_time",
        right_ts="start_time",
        right_id="session_id",
        within_seconds=hours * 3600,
    )
    return matched.select("order_id", "session_id", "session_source", "session_device")


def session_conversion_by_channel(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Per (device, source) of the loaded sessions: sessions, those with a purchase event, and their share.

    Events are reduced to one purchase flag per session before the join, so a
    crawler session's many events cost one row per task.
    """
    bought = events.groupBy("session_id").agg(
        F.max((F.col("event_type") == PURCHASE).cast("int")).alias("bought")
    )
    return (
        sessions.select("session_id", "device", "source")
        .join(bought, "session_id", "left")
        .groupBy("device", "source")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count(F.when(F.col("bought") == 1, 1)).alias("converted"),
        )
        .withColumn("conversion_rate", F.col("converted") / F.col("sessions"))
    )


def clickstream_transitions(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Steps from one event type to the next within sessions, with their share and mean delay, and where sessions end.

    Events of a session are ordered by time, then id. Neighbours are found within each hour of a
    session, and across hours from one row per session and hour, so a session with very many events is
    spread over tasks.
    """
    event = F.struct("event_timestamp", "event_id", "event_type")
    steps = events.select(
        "session_id", F.floor(epoch_seconds("event_timestamp") / bucket_seconds).alias("bucket"), event.alias("at")
    )
    inner = Window.partitionBy("session_id", "bucket").orderBy("at.event_timestamp", "at.event_id")
    within = steps.withColumn("next", F.lead("at").over(inner)).filter(F.col("next").isNotNull())
    edges = steps.groupBy("session_id", "bucket").agg(F.min("at").alias("first"), F.max("at").alias("at"))
    across = edges.withColumn("next", F.lead("first").over(Window.partitionBy("session_id").orderBy("bucket")))
    seconds = F.timestamp_diff("SECOND", F.col("at.event_timestamp"), F.col("next.event_timestamp"))
    counted = (
        within.select("at", "next").unionByName(across.select("at", "next"))
        .groupBy(
            F.col("at.event_type").alias("event_type"), F.col("next.event_type").alias("next_event_type"),
            F.col("next").isNull().alias("session_ends"),
        )
        .agg(F.count(F.lit(1)).alias("steps"), F.avg(seconds).alias("average_seconds"))
    )
    of_type = F.sum("steps").over(Window.partitionBy("event_type"))
    return counted.select(
        "event_type", "next_event_type", "session_ends", "steps", (F.col("steps") / of_type).alias("share"),
        "average_seconds",
    )


# DuckDB statements over views named like the loaded tables.
SESSION_CONVERSION_BY_CHANNEL_SQL = """
SELECT s.device, s.source, COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM fact_events e
                                      WHERE e.session_id = s.session_id AND e.event_type = 'purchase')) AS converted,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM fact_events e
                                      WHERE e.session_id = s.session_id AND e.event_type = 'purchase'))
         / COUNT(*) AS conversion_rate
FROM fact_sessions s GROUP BY 1, 2
"""

SESSION_EVENT_SUMMARY_SQL = """
SELECT session_id, COUNT(*) AS events, MIN(event_timestamp) AS first_event_time,
       MAX(event_timestamp) AS last_event_time,
       date_diff('second', MIN(event_timestamp), MAX(event_timestamp)) AS duration_seconds,
       COUNT(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts,
       COUNT(*) FILTER (WHERE event_type = 'begin_checkout') AS checkouts,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       COUNT(*) FILTER (WHERE event_type = 'purchase') > 0 AS purchased
FROM fact_events GROUP BY session_id
"""

_SESSION_FLAGS_SQL = """
SELECT session_id, MIN(event_timestamp) AS first_time,
       bool_or(event_type = 'page_view') AS viewed, bool_or(event_type = 'add_to_cart') AS carted,
       bool_or(event_type = 'begin_checkout') AS checked_out, bool_or(event_type = 'purchase') AS purchased
FROM fact_events GROUP BY session_id
"""

CONVERSION_FUNNEL_DAILY_SQL = f"""
SELECT CAST(first_time AS DATE) AS session_date, COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE viewed) AS viewed, COUNT(*) FILTER (WHERE carted) AS carted,
       COUNT(*) FILTER (WHERE checked_out) AS checked_out, COUNT(*) FILTER (WHERE purchased) AS purchased
FROM ({_SESSION_FLAGS_SQL}) GROUP BY 1
"""

CART_ABANDONMENT_RATE_SQL = f"""
SELECT CAST(date_trunc('month', first_time) AS DATE) AS session_month, COUNT(*) AS carting_sessions,
       COUNT(*) FILTER (WHERE NOT coalesce(purchased, FALSE)) AS abandoned,
       COUNT(*) FILTER (WHERE NOT coalesce(purchased, FALSE)) / COUNT(*) AS abandonment_rate
FROM ({_SESSION_FLAGS_SQL}) WHERE carted GROUP BY 1
"""

EVENT_TYPE_COUNTS_DAILY_SQL = """
SELECT CAST(event_timestamp AS DATE) AS event_date, event_type, COUNT(*) AS events FROM fact_events GROUP BY 1, 2
"""

PRODUCT_ENGAGEMENT_SQL = """
SELECT product_id, COUNT(*) FILTER (WHERE event_type = 'page_view') AS views,
       COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
       COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS cart_removes,
       coalesce(SUM(qty) FILTER (WHERE event_type = 'add_to_cart'), 0) AS units_added,
       COUNT(DISTINCT session_id) FILTER (WHERE event_type = 'page_view') AS viewing_sessions,
       CASE WHEN COUNT(*) FILTER (WHERE event_type = 'page_view') > 0
            THEN COUNT(*) FILTER (WHERE event_type = 'add_to_cart')
                 / COUNT(*) FILTER (WHERE event_type = 'page_view') END AS cart_rate
FROM fact_events WHERE product_id IS NOT NULL GROUP BY product_id
"""

SESSIONS_BY_CHANNEL_SQL = """
SELECT device, source, country, COUNT(*) AS sessions, COUNT(DISTINCT customer_id) AS visitors
FROM fact_sessions GROUP BY 1, 2, 3
"""

HOURLY_TRAFFIC_PROFILE_SQL = """
SELECT CAST(isodow(event_timestamp) AS INTEGER) AS weekday, CAST(hour(event_timestamp) AS INTEGER) AS hour,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM fact_events WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
"""

HEAVY_SESSIONS_REPORT_SQL = """
SELECT session_id, COUNT(*) AS events, COUNT(DISTINCT CAST(event_timestamp AS DATE)) AS active_days,
       COUNT(*) / (SELECT COUNT(*) FROM fact_events) AS share
FROM fact_events GROUP BY session_id HAVING COUNT(*) >= 1000
"""

VISITS_BY_INACTIVITY_SQL = """
WITH e AS (
  SELECT s.customer_id, e.event_timestamp FROM fact_events e JOIN fact_sessions s ON e.session_id = s.session_id),
g AS (
  SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                   OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTES THEN 1 ELSE 0 END AS new
  FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_timestamp)),
n AS (SELECT *, SUM(new) OVER (PARTITION BY customer_id ORDER BY event_timestamp
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no FROM g)
SELECT customer_id, CAST(visit_no AS INTEGER) AS visit_no, MIN(event_timestamp) AS visit_start,
       MAX(event_timestamp) AS visit_end, COUNT(*) AS events
FROM n GROUP BY customer_id, visit_no
"""

LAST_TOUCH_ATTRIBUTION_SQL = """
SELECT o.order_id, s.session_id, s.source AS session_source, s.device AS session_device
FROM fact_orders o
LEFT JOIN LATERAL (
  SELECT session_id, source, device FROM fact_sessions s
  WHERE s.customer_id = o.customer_id AND s.start_time <= o.order_time
    AND s.start_time >= o.order_time - INTERVAL 24 HOURS
  ORDER BY s.start_time DESC, s.session_id ASC LIMIT 1) s ON TRUE
"""

CLICKSTREAM_TRANSITIONS_SQL = """
SELECT event_type, next_event_type, session_ends, COUNT(*) AS steps,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY event_type) AS share, AVG(seconds) AS average_seconds
FROM (SELECT event_type, LEAD(event_type) OVER w AS next_event_type, LEAD(event_id) OVER w IS NULL AS session_ends,
             date_diff('second', event_timestamp, LEAD(event_timestamp) OVER w) AS seconds
      FROM fact_events WINDOW w AS (PARTITION BY session_id ORDER BY event_timestamp, event_id))
GROUP BY event_type, next_event_type, session_ends
"""
