"""The shop's data model: raw extract columns, curated columns and star-schema tables.

Raw extracts hold nullable text only. Curated folders hold typed Parquet with
money as double. The star schema holds exact decimal money: two dimensions and
five facts, every column nullable, keys enforced only by curation.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SIMPLE_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _columns(spec: str) -> StructType:
    """A flat schema from ``"name type, name type"``; types are the few the model uses."""
    fields = []
    for name, kind in re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", spec):
        decimal = re.fullmatch(r"decimal\((\d+),(\d+)\)", kind)
        dtype = DecimalType(int(decimal[1]), int(decimal[2])) if decimal else _SIMPLE_TYPES[kind]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


# Raw extract columns in export order, one list per entity.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id", "name", "email", "country", "age", "signup_date", "marketing_opt_in"),
    "products": ("product_id", "category", "name", "price_usd", "cost_usd", "margin_usd"),
    "orders": (
        "order_id", "customer_id", "order_time", "payment_method", "discount_pct",
        "subtotal_usd", "total_usd", "country", "device", "source",
    ),
    "order_items": ("order_id", "product_id", "unit_price_usd", "quantity", "line_total_usd"),
    "sessions": ("session_id", "customer_id", "start_time", "device", "source", "country"),
    "events": (
        "event_id", "session_id", "event_timestamp", "event_type", "product_id",
        "qty", "cart_size", "payment", "discount_pct", "amount_usd",
    ),
    "reviews": ("review_id", "order_id", "product_id", "rating", "review_text", "review_time"),
}

ENTITIES: tuple[str, ...] = tuple(RAW_COLUMNS)

# Logical keys; only curation enforces them.
KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "orders": ("order_id",),
    "order_items": ("order_id", "product_id"),
    "sessions": ("session_id",),
    "events": ("event_id",),
    "reviews": ("review_id",),
}

# Curated Parquet: typed, money still double, discount an int.
CURATED_SCHEMAS: dict[str, StructType] = {
    "customers": _columns(
        "customer_id string, name string, email string, country string, age int, "
        "signup_date date, marketing_opt_in boolean"
    ),
    "products": _columns(
        "product_id string, category string, name string, price_usd double, cost_usd double, margin_usd double"
    ),
    "orders": _columns(
        "order_id string, customer_id string, order_time timestamp_ntz, payment_method string, "
        "discount_pct int, subtotal_usd double, total_usd double, country string, device string, source string"
    ),
    "order_items": _columns(
        "order_id string, product_id string, unit_price_usd double, quantity int, line_total_usd double"
    ),
    "sessions": _columns(
        "session_id string, customer_id string, start_time timestamp_ntz, device string, source string, country string"
    ),
    "events": _columns(
        "event_id string, session_id string, event_timestamp timestamp_ntz, event_type string, product_id string, "
        "qty int, cart_size int, payment string, discount_pct int, amount_usd double"
    ),
    "reviews": _columns(
        "review_id string, order_id string, product_id string, rating int, review_text string, "
        "review_time timestamp_ntz"
    ),
}

# Star-schema tables: exact decimal money and percentages.
TABLE_SCHEMAS: dict[str, StructType] = {
    "dim_customers": _columns(
        "customer_id string, name string, email string, country string, age int, "
        "signup_date date, marketing_opt_in boolean"
    ),
    "dim_products": _columns(
        "product_id string, category string, name string, price_usd decimal(10,2), "
        "cost_usd decimal(10,2), margin_usd decimal(10,2)"
    ),
    "fact_orders": _columns(
        "order_id string, customer_id string, order_time timestamp_ntz, payment_method string, "
        "discount_pct decimal(5,2), subtotal_usd decimal(10,2), total_usd decimal(10,2), "
        "country string, device string, source string"
    ),
    "fact_order_items": _columns(
        "order_id string, product_id string, unit_price_usd decimal(10,2), quantity int, line_total_usd decimal(10,2)"
    ),
    "fact_sessions": _columns(
        "session_id string, customer_id string, start_time timestamp_ntz, device string, source string, country string"
    ),
    "fact_reviews": _columns(
        "review_id string, order_id string, product_id string, rating int, review_text string, "
        "review_time timestamp_ntz"
    ),
    "fact_events": _columns(
        "event_id string, session_id string, event_timestamp timestamp_ntz, event_type string, product_id string, "
        "qty int, cart_size int, payment string, discount_pct decimal(5,2), amount_usd decimal(10,2)"
    ),
}

# Which curated entity feeds which table.
TABLE_OF_ENTITY: dict[str, str] = {
    "customers": "dim_customers",
    "products": "dim_products",
    "orders": "fact_orders",
    "order_items": "fact_order_items",
    "sessions": "fact_sessions",
    "reviews": "fact_reviews",
    "events": "fact_events",
}
ENTITY_OF_TABLE: dict[str, str] = {t: e for e, t in TABLE_OF_ENTITY.items()}

# Join keys on which a lake may bucket its fact tables, so that joins and
# per-key aggregations between them need no shuffle. Events are left out: a
# crawler session holding a tenth of all events would make one bucket (and
# every task reading it) that large.
BUCKET_KEYS: dict[str, tuple[str, ...]] = {
    "fact_orders": ("order_id",),
    "fact_order_items": ("order_id",),
    "fact_reviews": ("order_id",),
    "fact_sessions": ("session_id",),
}

# Tables in the order a full refresh loads and reports them.
TABLES: tuple[str, ...] = (
    "dim_customers", "dim_products", "fact_orders", "fact_order_items",
    "fact_sessions", "fact_reviews", "fact_events",
)


def raw_table_name(entity: str) -> str:
    """Name of an entity's raw extract, e.g. ``raw_orders``."""
    return f"raw_{entity}"
