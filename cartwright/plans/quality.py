"""Profiles of the raw extracts, taken before any cleaning.

Each report reads every raw row (repeats included). Wide profiles unpivot a
table into (column, value) pairs and aggregate twice: the first aggregation
folds equal values map-side, so a value repeated on a third of all rows costs
one row per task, and the second reduces per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartwright.plans.curation import SPECS, sql_conversion, sql_rule_fails
from cartwright.schemas import CURATED_SCHEMAS, ENTITIES, KEYS, RAW_COLUMNS, raw_table_name
from cartwright.sources.raw import read_raw

# Unicode white space (the White_Space property), for blank-value tests.
BLANK_TEXT = r"^\p{IsWhite_Space}*$"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {e: read_raw(spark, raw_dir, e).select(*RAW_COLUMNS[e]) for e in ENTITIES}


def _null_key(entity: str):
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in KEYS[entity]])


def raw_null_key_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows whose key (any key part) is NULL, per raw extract; blank text is not NULL."""
    return _union(
        [
            df.agg(F.count(F.when(_null_key(e), 1)).alias("null_key_rows")).select(
                F.lit(raw_table_name(e)).alias("table_name"), "null_key_rows"
            )
            for e, df in raw.items()
        ]
    )


def duplicate_key_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Repeated rows and conflicting copies per raw extract.

    distinct_rows counts identical full rows once (NULLs equal); a key
    conflicts when it occurs in at least two different full rows.
    """
    frames = []
    for e, df in raw.items():
        key = list(KEYS[e])
        full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_key = full.groupBy(*key).agg(
            F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("copies")
        )
        null_key = _null_key(e)
        frames.append(
            per_key.agg(
                F.sum("copies").alias("raw_rows"),
                F.sum("versions").alias("distinct_rows"),
                F.sum(F.when(null_key, F.col("copies")).otherwise(0)).alias("null_key_rows"),
                F.count(F.when(~null_key, 1)).alias("distinct_keys"),
                F.count(F.when(~null_key & (F.col("versions") >= 2), 1)).alias("conflicting_keys"),
            ).select(
                F.lit(raw_table_name(e)).alias("table_name"),
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ("raw_rows", "distinct_rows", "null_key_rows", "distinct_keys", "conflicting_keys")],
            )
        )
    return _union(frames)


def null_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """NULL, blank and distinct-value counts for every column of every raw extract."""
    frames = []
    for e, df in raw.items():
        pairs = df.unpivot([], list(df.columns), "column_name", "value")
        per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            per_value.groupBy("column_name").agg(
                F.sum("n").alias("rows"),
                F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
                F.sum(F.when(F.col("value").rlike(BLANK_TEXT), F.col("n")).otherwise(0)).alias("blank_rows"),
                F.count("value").alias("distinct_values"),
            ).select(F.lit(raw_table_name(e)).alias("table_name"), "column_name", "rows", "null_rows",
                     "blank_rows", "distinct_values")
        )
    return _union(frames)


def rule_failures(raw: DataFrame, entity: str) -> DataFrame:
    """Counts of raw rows failing each require and keep rule, each rule counted on its own."""
    spec = SPECS[entity]
    converted = raw.select(
        *[F.col(c).isNull().alias(f"required:{c}") for c in spec.required],
        *[spec.conversions[r.column](F.col(r.column)).alias(r.column) for r in spec.keep],
    )
    counts = [F.count(F.when(F.col(f"`required:{c}`"), 1)).alias(f"required:{c}") for c in spec.required]
    counts += [F.count(F.when(~r.passes(), 1)).alias(f"keep:{r.column}") for r in spec.keep]
    totals = converted.agg(*counts)
    names = [f"required:{c}" for c in spec.required] + [f"keep:{r.column}" for r in spec.keep]
    return totals.unpivot([], [f"`{n}`" for n in names], "rule", "failed_rows").select(
        F.lit(entity).alias("entity"), "rule", "failed_rows"
    )


def rejected_rows_by_rule(raw: dict[str, DataFrame]) -> DataFrame:
    """Per entity and rule, the raw rows failing it (0 when none do)."""
    return _union([rule_failures(df, e) for e, df in raw.items()])


def typed_columns(entity: str) -> list[str]:
    """Columns a curation job converts to a non-text type."""
    return [f.name for f in CURATED_SCHEMAS[entity].fields if not isinstance(f.dataType, StringType)]


def unparseable_value_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Per typed column: present raw values and those whose conversion fails."""
    frames = []
    for e, df in raw.items():
        spec = SPECS[e]
        cols = typed_columns(e)
        aggs = []
        for c in cols:
            aggs.append(F.count(c).alias(f"p_{c}"))
            aggs.append(F.count(F.when(F.col(c).isNotNull() & spec.conversions[c](F.col(c)).isNull(), 1))
                        .alias(f"f_{c}"))
        totals = df.agg(*aggs)
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"p_{c}").alias("present_rows"),
                               F.col(f"f_{c}").alias("failed_rows")) for c in cols])
        )
        frames.append(totals.select(stacked.alias("s")).select(F.lit(e).alias("entity"), "s.*"))
    return _union(frames)


# First failing test of an order, in the order the quarantine reports them.
ORDER_QUARANTINE_REASONS = (
    "missing_order_id",
    "missing_customer_id",
    "bad_order_time",
    "bad_discount",
    "bad_subtotal",
    "bad_total",
)


def quarantine_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows failing a require or keep rule, unchanged, with the first failing reason."""
    spec = SPECS["orders"]
    converted = {r.column: r.test(spec.conversions[r.column](F.col(r.column))) for r in spec.keep}

    def fails(column: str):
        return ~F.coalesce(converted[column], F.lit(False))

    tests = {
        "missing_order_id": F.col("order_id").isNull(),
        "missing_customer_id": F.col("customer_id").isNull(),
        "bad_order_time": fails("order_time"),
        "bad_discount": fails("discount_pct"),
        "bad_subtotal": fails("subtotal_usd"),
        "bad_total": fails("total_usd"),
    }
    reason = F.lit(None).cast("string")
    for name in reversed(ORDER_QUARANTINE_REASONS):
        reason = F.when(tests[name], F.lit(name)).otherwise(reason)
    return raw_orders.select(*RAW_COLUMNS["orders"], reason.alias("reason")).filter(F.col("reason").isNotNull())


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _sql_null_key(entity: str) -> str:
    return " OR ".join(f"{k} IS NULL" for k in KEYS[entity])


# DuckDB statements over views named like the raw extracts.
RAW_NULL_KEY_COUNTS_SQL = _sql_union(
    [f"SELECT '{raw_table_name(e)}' AS table_name, COUNT(*) FILTER (WHERE {_sql_null_key(e)}) AS null_key_rows "
     f"FROM {raw_table_name(e)}" for e in ENTITIES]
)

DUPLICATE_KEY_REPORT_SQL = _sql_union(
    [
        f"""SELECT '{raw_table_name(e)}' AS table_name,
  (SELECT COUNT(*) FROM {raw_table_name(e)}) AS raw_rows,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {raw_table_name(e)})) AS distinct_rows,
  (SELECT COUNT(*) FROM {raw_table_name(e)} WHERE {_sql_null_key(e)}) AS null_key_rows,
  (SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(KEYS[e])} FROM {raw_table_name(e)}
     WHERE NOT ({_sql_null_key(e)}))) AS distinct_keys,
  (SELECT COUNT(*) FROM (SELECT {', '.join(KEYS[e])} FROM (SELECT DISTINCT * FROM {raw_table_name(e)})
     WHERE NOT ({_sql_null_key(e)}) GROUP BY {', '.join(KEYS[e])} HAVING COUNT(*) >= 2)) AS conflicting_keys"""
        for e in ENTITIES
    ]
)

# Unicode white space for DuckDB's regular expressions: RE2's \s lacks the
# vertical tab, and \p{Z} covers the space, line and paragraph separators.
_SQL_BLANK = r"^[\s\x{0B}\p{Z}\x{85}]*$"

NULL_PROFILE_SQL = _sql_union(
    [
        f"SELECT '{raw_table_name(e)}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, "
        f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
        f"COUNT(*) FILTER (WHERE regexp_matches({c}, '{_SQL_BLANK}')) AS blank_rows, "
        f"COUNT(DISTINCT {c}) AS distinct_values FROM {raw_table_name(e)}"
        for e in ENTITIES
        for c in RAW_COLUMNS[e]
    ]
)

REJECTED_ROWS_BY_RULE_SQL = _sql_union(
    [
        f"SELECT '{e}' AS entity, 'required:{c}' AS rule, COUNT(*) FILTER (WHERE {c} IS NULL) AS failed_rows "
        f"FROM {raw_table_name(e)}"
        for e in ENTITIES
        for c in SPECS[e].required
    ]
    + [
        f"SELECT '{e}' AS entity, 'keep:{r.column}' AS rule, "
        f"COUNT(*) FILTER (WHERE {sql_rule_fails(e, r.column)}) AS failed_rows FROM {raw_table_name(e)}"
        for e in ENTITIES
        for r in SPECS[e].keep
    ]
)

UNPARSEABLE_VALUE_COUNTS_SQL = _sql_union(
    [
        f"SELECT '{e}' AS entity, '{c}' AS column_name, COUNT({c}) AS present_rows, "
        f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND ({sql_conversion(e, c)}) IS NULL) AS failed_rows "
        f"FROM {raw_table_name(e)}"
        for e in ENTITIES
        for c in typed_columns(e)
    ]
)

_QUARANTINE_TESTS = {
    "missing_order_id": "order_id IS NULL",
    "missing_customer_id": "customer_id IS NULL",
    "bad_order_time": sql_rule_fails("orders", "order_time"),
    "bad_discount": sql_rule_fails("orders", "discount_pct"),
    "bad_subtotal": sql_rule_fails("orders", "subtotal_usd"),
    "bad_total": sql_rule_fails("orders", "total_usd"),
}

QUARANTINE_BAD_ORDERS_SQL = (
    f"SELECT * FROM (SELECT {', '.join(RAW_COLUMNS['orders'])}, CASE "
    + " ".join(f"WHEN {_QUARANTINE_TESTS[r]} THEN '{r}'" for r in ORDER_QUARANTINE_REASONS)
    + " END AS reason FROM raw_orders) WHERE reason IS NOT NULL"
)
