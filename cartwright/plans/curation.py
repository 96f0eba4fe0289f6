"""Curation jobs: raw extract -> typed, deduplicated, rule-checked rows.

Every entity follows the same four steps, driven by a small specification:

1. **require**: drop rows with a NULL in a required raw column (the key at least);
2. **convert**: trim, case and type each column, bad values becoming NULL;
3. **keep**: drop rows failing a keep rule (a NULL fails every rule);
4. **dedup**: keep one row per key; keys compare as raw, untrimmed text.

Keep rules run before deduplication, so a key survives whenever any of its
copies passes, and the surviving copy is chosen by value so that reruns agree. The
columns that rules and loads check rank first, so a report that needs few columns
can leave the others unread and still see the same copy.
The require filter sits directly on the scan and is pushed into the Parquet
reader; the only shuffle of a job is the one on its key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cartwright.functions.convert import (
    DATE_SHAPE,
    FALSE_WORDS,
    DOUBLE_SHAPE,
    INT_SHAPE,
    TIMESTAMP_SHAPE,
    TRUE_WORDS,
    lower_code,
    to_date_mdy,
    to_double,
    to_flag,
    to_int,
    to_timestamp_ntz,
    trim_spaces,
    upper_code,
)
from cartwright.operators.dedup import keep_first_per_key
from cartwright.schemas import ENTITY_OF_TABLE, KEYS, RAW_COLUMNS, TABLE_SCHEMAS
from cartwright.sources.lake import Lake
from cartwright.sources.raw import read_raw
from cartwright.sources.tables import write_parquet_overwrite


def _same(c: Column) -> Column:
    return c.cast("string")


@dataclass(frozen=True)
class Rule:
    """A keep rule on one converted column; NULL counts as failing."""

    column: str
    test: Callable[[Column], Column]
    reason: str

    def passes(self) -> Column:
        return F.coalesce(self.test(F.col(self.column)), F.lit(False))


@dataclass(frozen=True)
class CurationSpec:
    entity: str
    required: tuple[str, ...]
    conversions: Mapping[str, Callable[[Column], Column]]
    keep: tuple[Rule, ...] = field(default=())

    @property
    def key(self) -> tuple[str, ...]:
        return KEYS[self.entity]

    @property
    def columns(self) -> tuple[str, ...]:
        return RAW_COLUMNS[self.entity]

    @property
    def checked(self) -> tuple[str, ...]:
        """Columns outside the key that decide whether a row is curated and loaded, in export order."""
        table = next(t for t, e in ENTITY_OF_TABLE.items() if e == self.entity)
        decimals = {f.name for f in TABLE_SCHEMAS[table].fields if isinstance(f.dataType, DecimalType)}
        tested = {*self.required, *(rule.column for rule in self.keep), *decimals}
        return tuple(c for c in self.columns if c in tested and c not in self.key)

    @property
    def ranking(self) -> tuple[str, ...]:
        """All columns outside the key, in the order that picks the surviving copy: the checked ones lead."""
        return self.checked + tuple(c for c in self.columns if c not in self.checked and c not in self.key)

    def ranking_for(self, columns: Sequence[str]) -> tuple[str, ...]:
        """The shortest start of ``ranking`` that holds all checked columns and ``columns``."""
        unknown = set(columns) - set(self.columns)
        if unknown:
            raise ValueError(f"{self.entity} has no columns {sorted(unknown)}")
        last = max((i for i, c in enumerate(self.ranking, 1) if c in columns), default=0)
        return self.ranking[: max(last, len(self.checked))]


def _non_negative(column: str, reason: str) -> Rule:
    return Rule(column, lambda c: c >= 0, reason)


def _not_null(column: str, reason: str) -> Rule:
    return Rule(column, lambda c: c.isNotNull(), reason)


SPECS: dict[str, CurationSpec] = {
    "customers": CurationSpec(
        "customers",
        required=("customer_id",),
        conversions={
            "customer_id": _same,
            "name": trim_spaces,
            "email": trim_spaces,
            "country": upper_code,
            "age": to_int,
            "signup_date": to_date_mdy,
            "marketing_opt_in": to_flag,
        },
    ),
    "products": CurationSpec(
        "products",
        required=("product_id",),
        conversions={
            "product_id": _same,
            "category": trim_spaces,
            "name": trim_spaces,
            "price_usd": to_double,
            "cost_usd": to_double,
            "margin_usd": to_double,
        },
        keep=(
            _non_negative("price_usd", "bad_price"),
            _non_negative("cost_usd", "bad_cost"),
            _non_negative("margin_usd", "bad_margin"),
        ),
    ),
    "orders": CurationSpec(
        "orders",
        required=("order_id", "customer_id"),
        conversions={
            "order_id": _same,
            "customer_id": _same,
            "order_time": to_timestamp_ntz,
            "payment_method": lower_code,
            "discount_pct": to_int,
            "subtotal_usd": to_double,
            "total_usd": to_double,
            "country": upper_code,
            "device": lower_code,
            "source": lower_code,
        },
        keep=(
            _non_negative("subtotal_usd", "bad_subtotal"),
            _non_negative("total_usd", "bad_total"),
            Rule("discount_pct", lambda c: c.between(0, 100), "bad_discount"),
            _not_null("order_time", "bad_order_time"),
        ),
    ),
    "order_items": CurationSpec(
        "order_items",
        required=("order_id", "product_id"),
        conversions={
            "order_id": _same,
            "product_id": _same,
            "unit_price_usd": to_double,
            "quantity": to_int,
            "line_total_usd": to_double,
        },
        keep=(
            Rule("quantity", lambda c: c >= 1, "bad_quantity"),
            _non_negative("unit_price_usd", "bad_unit_price"),
            _non_negative("line_total_usd", "bad_line_total"),
        ),
    ),
    "sessions": CurationSpec(
        "sessions",
        required=("session_id", "customer_id"),
        conversions={
            "session_id": _same,
            "customer_id": _same,
            "start_time": to_timestamp_ntz,
            "device": lower_code,
            "source": lower_code,
            "country": upper_code,
        },
        keep=(_not_null("start_time", "bad_start_time"),),
    ),
    "reviews": CurationSpec(
        "reviews",
        # The raw time is required before parsing: a malformed time survives as NULL.
        required=("review_id", "order_id", "product_id", "review_time"),
        conversions={
            "review_id": _same,
            "order_id": _same,
            "product_id": _same,
            "rating": to_int,
            "review_text": trim_spaces,
            "review_time": to_timestamp_ntz,
        },
        keep=(Rule("rating", lambda c: c.between(1, 5), "bad_rating"),),
    ),
    "events": CurationSpec(
        "events",
        required=("event_id", "session_id"),
        conversions={
            "event_id": _same,
            "session_id": _same,
            "event_timestamp": to_timestamp_ntz,
            "event_type": lower_code,
            "product_id": _same,
            "qty": to_int,
            "cart_size": to_int,
            "payment": lower_code,
            "discount_pct": to_int,
            "amount_usd": to_double,
        },
        keep=(_not_null("event_timestamp", "bad_event_timestamp"),),
    ),
}


def _all(predicates: list[Column]) -> Column:
    return reduce(and_, predicates) if predicates else F.lit(True)


def require(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``."""
    return df.filter(_all([F.col(c).isNotNull() for c in columns]))


def convert(df: DataFrame, spec: CurationSpec) -> DataFrame:
    """Apply the entity's conversions, keeping only its own columns, in export order."""
    return df.select([spec.conversions[c](F.col(c)).alias(c) for c in spec.columns])


def keep(df: DataFrame, spec: CurationSpec) -> DataFrame:
    """Drop rows failing any keep rule; NULL fails."""
    return df.filter(_all([r.passes() for r in spec.keep]))


def checked_rows(raw: DataFrame, entity: str) -> DataFrame:
    """Require, convert and keep without deduplication, carrying any columns not named by the entity."""
    spec = SPECS[entity]
    extra = [c for c in raw.columns if c not in spec.columns]
    rows = require(raw, spec.required).select(
        *[spec.conversions[c](F.col(c)).alias(c) for c in spec.columns], *extra
    )
    return keep(rows, spec)


def curate(raw: DataFrame, entity: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Require, convert, keep and dedup one raw extract (every column text).

    With ``columns``, only those, the checked ones and what ranks before them are read. The copies of
    a key are then ranked by fewer columns, which can't change the values of the columns that remain.
    """
    spec = SPECS[entity]
    ranking = spec.ranking if columns is None else spec.ranking_for(columns)
    rows = keep(convert(require(raw, spec.required), spec), spec)
    rows = rows.select([c for c in spec.columns if c in spec.key or c in ranking])
    return keep_first_per_key(rows, spec.key, ranking)


def curate_extract(
    spark: SparkSession, raw_dir: str, entity: str, fmt: str = "parquet", columns: Sequence[str] | None = None
) -> DataFrame:
    """The curated rows of an entity, computed lazily from its raw extract; see ``curate`` for ``columns``."""
    return curate(read_raw(spark, raw_dir, entity, fmt), entity, columns)


def run_curation(spark: SparkSession, raw_dir: str, lake: Lake, entity: str, fmt: str = "parquet") -> DataFrame:
    """Curate an extract into the lake's curated folder (replacing it) and read the folder back."""
    write_parquet_overwrite(curate_extract(spark, raw_dir, entity, fmt), lake.curated(entity))
    return spark.read.parquet(lake.curated(entity))


# ---------------------------------------------------------------------------
# The same rules in DuckDB SQL over views named like the raw extracts. Tests
# compare the Spark jobs with these statements.

def _sql_int(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '{INT_SHAPE}') THEN TRY_CAST(regexp_replace({c}, "
        f"'^ *([+-]?)([0-9]*)(\\.[0-9]*)? *\\z', '\\10\\2') AS INTEGER) END"
    )


def _sql_double(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{DOUBLE_SHAPE}') THEN TRY_CAST({c} AS DOUBLE) END"


def _sql_ts(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{TIMESTAMP_SHAPE}') THEN TRY_CAST({c} AS TIMESTAMP) END"


def _sql_date(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{DATE_SHAPE}') THEN CAST(TRY_STRPTIME({c}, '%m/%d/%Y') AS DATE) END"


def _sql_flag(c: str) -> str:
    t = ", ".join(f"'{w}'" for w in TRUE_WORDS)
    f = ", ".join(f"'{w}'" for w in FALSE_WORDS)
    return (
        f"CASE WHEN lower(trim({c}, ' ')) IN ({t}) THEN TRUE "
        f"WHEN lower(trim({c}, ' ')) IN ({f}) THEN FALSE END"
    )


def _sql_text(c: str) -> str:
    return f"trim({c}, ' ')"


def _sql_upper(c: str) -> str:
    return f"upper(trim({c}, ' '))"


def _sql_lower(c: str) -> str:
    return f"lower(trim({c}, ' '))"


def _sql_same(c: str) -> str:
    return c


_SQL_CONVERSIONS: dict[str, dict[str, Callable[[str], str]]] = {
    "customers": {"customer_id": _sql_same, "name": _sql_text, "email": _sql_text, "country": _sql_upper,
                  "age": _sql_int, "signup_date": _sql_date, "marketing_opt_in": _sql_flag},
    "products": {"product_id": _sql_same, "category": _sql_text, "name": _sql_text, "price_usd": _sql_double,
                 "cost_usd": _sql_double, "margin_usd": _sql_double},
    "orders": {"order_id": _sql_same, "customer_id": _sql_same, "order_time": _sql_ts,
               "payment_method": _sql_lower, "discount_pct": _sql_int, "subtotal_usd": _sql_double,
               "total_usd": _sql_double, "country": _sql_upper, "device": _sql_lower, "source": _sql_lower},
    "order_items": {"order_id": _sql_same, "product_id": _sql_same, "unit_price_usd": _sql_double,
                    "quantity": _sql_int, "line_total_usd": _sql_double},
    "sessions": {"session_id": _sql_same, "customer_id": _sql_same, "start_time": _sql_ts,
                 "device": _sql_lower, "source": _sql_lower, "country": _sql_upper},
    "reviews": {"review_id": _sql_same, "order_id": _sql_same, "product_id": _sql_same, "rating": _sql_int,
                "review_text": _sql_text, "review_time": _sql_ts},
    "events": {"event_id": _sql_same, "session_id": _sql_same, "event_timestamp": _sql_ts,
               "event_type": _sql_lower, "product_id": _sql_same, "qty": _sql_int, "cart_size": _sql_int,
               "payment": _sql_lower, "discount_pct": _sql_int, "amount_usd": _sql_double},
}

# Keep rules in SQL, per entity and tested column; ``{v}`` is the converted value.
SQL_RULES: dict[str, dict[str, str]] = {
    "customers": {},
    "products": {"price_usd": "{v} >= 0", "cost_usd": "{v} >= 0", "margin_usd": "{v} >= 0"},
    "orders": {
        "subtotal_usd": "{v} >= 0",
        "total_usd": "{v} >= 0",
        "discount_pct": "{v} BETWEEN 0 AND 100",
        "order_time": "{v} IS NOT NULL",
    },
    "order_items": {"quantity": "{v} >= 1", "unit_price_usd": "{v} >= 0", "line_total_usd": "{v} >= 0"},
    "sessions": {"start_time": "{v} IS NOT NULL"},
    "reviews": {"rating": "{v} BETWEEN 1 AND 5"},
    "events": {"event_timestamp": "{v} IS NOT NULL"},
}


def sql_conversion(entity: str, column: str) -> str:
    """The SQL expression converting a raw column as curation does."""
    return _SQL_CONVERSIONS[entity][column](column)


def sql_rule_fails(entity: str, column: str) -> str:
    """SQL predicate: the raw row fails the keep rule on ``column`` (NULL fails)."""
    test = SQL_RULES[entity][column].format(v=f"({sql_conversion(entity, column)})")
    return f"NOT coalesce({test}, FALSE)"


def _curated_sql(entity: str) -> str:
    spec = SPECS[entity]
    conv = _SQL_CONVERSIONS[entity]
    select = ", ".join(f"{conv[c](c)} AS {c}" for c in spec.columns)
    required = " AND ".join(f"{c} IS NOT NULL" for c in spec.required)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in spec.ranking)
    keep_sql = " AND ".join(t.format(v=c) for c, t in SQL_RULES[entity].items()) or "TRUE"
    return (
        f"SELECT * FROM (SELECT {select} FROM raw_{entity} WHERE {required}) "
        f"WHERE {keep_sql} "
        f"QUALIFY row_number() OVER (PARTITION BY {', '.join(spec.key)} ORDER BY {order}) = 1"
    )


# DuckDB statements computing each entity's curated rows from its raw extract.
CURATED_CUSTOMERS_SQL = _curated_sql("customers")
CURATED_PRODUCTS_SQL = _curated_sql("products")
CURATED_ORDERS_SQL = _curated_sql("orders")
CURATED_ORDER_ITEMS_SQL = _curated_sql("order_items")
CURATED_SESSIONS_SQL = _curated_sql("sessions")
CURATED_REVIEWS_SQL = _curated_sql("reviews")
CURATED_EVENTS_SQL = _curated_sql("events")

CURATED_SQL: dict[str, str] = {
    "customers": CURATED_CUSTOMERS_SQL,
    "products": CURATED_PRODUCTS_SQL,
    "orders": CURATED_ORDERS_SQL,
    "order_items": CURATED_ORDER_ITEMS_SQL,
    "sessions": CURATED_SESSIONS_SQL,
    "reviews": CURATED_REVIEWS_SQL,
    "events": CURATED_EVENTS_SQL,
}
