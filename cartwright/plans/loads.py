"""Loads: curated Parquet -> star-schema tables, by column name.

A load replaces its table with an empty one of the fixed schema and appends
the curated rows once, matched by name and converted to exact decimals. Rows
that cannot be stored exactly go to the lake's reject folder for the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators.load import FittedLoad, fit_to_schema
from cartwright.schemas import BUCKET_KEYS, ENTITY_OF_TABLE, TABLE_SCHEMAS
from cartwright.sources.lake import Lake
from cartwright.sources.tables import append_rows, ensure_database, replace_table, write_parquet_overwrite


def fit_table(curated: DataFrame, table: str) -> FittedLoad:
    """The rows a load of ``curated`` into ``table`` stores, and those it rejects."""
    return fit_to_schema(curated, TABLE_SCHEMAS[table])


def table_rows(curated: DataFrame, table: str) -> DataFrame:
    """The rows a load stores, computed without writing anything."""
    return fit_table(curated, table).rows


def prepare_database(spark: SparkSession, lake: Lake) -> None:
    ensure_database(spark, lake.database, lake.warehouse)


def replace_star_table(spark: SparkSession, lake: Lake, table: str) -> None:
    """Create ``table`` empty with its fixed schema, dropping any earlier one."""
    prepare_database(spark, lake)
    replace_table(spark, lake.table(table), TABLE_SCHEMAS[table], BUCKET_KEYS.get(table, ()), lake.buckets)


def append_load(spark: SparkSession, lake: Lake, table: str, curated: DataFrame | None = None) -> DataFrame:
    """Append the curated rows to an existing table by name; misfits go to the reject folder."""
    if curated is None:
        curated = spark.read.parquet(lake.curated(ENTITY_OF_TABLE[table]))
    fitted = fit_table(curated, table)
    append_rows(fitted.rows, lake.table(table))
    write_parquet_overwrite(fitted.rejects, lake.rejects(table))
    return spark.table(lake.table(table))


def run_load(spark: SparkSession, lake: Lake, table: str, curated: DataFrame | None = None) -> DataFrame:
    """Replace ``table`` and load it once from the curated folder (or ``curated``)."""
    replace_star_table(spark, lake, table)
    return append_load(spark, lake, table, curated)


def _money(c: str, dtype: str = "DECIMAL(10,2)") -> str:
    # DuckDB rounds a double straight to decimal from its binary value; going
    # through the shortest text form rounds like the Spark load (1.005 -> 1.01).
    return f"TRY_CAST(CAST({c} AS VARCHAR) AS {dtype})"


def _misfit(c: str, dtype: str = "DECIMAL(10,2)") -> str:
    return f"({c} IS NOT NULL AND {_money(c, dtype)} IS NULL)"


def _loaded_sql(curated_sql: str, select: str, misfits: list[str]) -> str:
    where = " AND ".join(f"NOT {m}" for m in misfits) or "TRUE"
    return f"SELECT {select} FROM ({curated_sql}) WHERE {where}"


def loaded_table_sql(curated_sql: dict[str, str]) -> dict[str, str]:
    """DuckDB statements for each loaded table, over the curated statements."""
    return {
        "dim_customers": _loaded_sql(curated_sql["customers"], "*", []),
        "dim_products": _loaded_sql(
            curated_sql["products"],
            f"product_id, category, name, {_money('price_usd')} AS price_usd, {_money('cost_usd')} AS cost_usd, "
            f"{_money('margin_usd')} AS margin_usd",
            [_misfit("price_usd"), _misfit("cost_usd"), _misfit("margin_usd")],
        ),
        "fact_orders": _loaded_sql(
            curated_sql["orders"],
            "order_id, customer_id, order_time, payment_method, CAST(discount_pct AS DECIMAL(5,2)) AS discount_pct, "
            f"{_money('subtotal_usd')} AS subtotal_usd, {_money('total_usd')} AS total_usd, country, device, source",
            [_misfit("subtotal_usd"), _misfit("total_usd")],
        ),
        "fact_order_items": _loaded_sql(
            curated_sql["order_items"],
            f"order_id, product_id, {_money('unit_price_usd')} AS unit_price_usd, quantity, "
            f"{_money('line_total_usd')} AS line_total_usd",
            [_misfit("unit_price_usd"), _misfit("line_total_usd")],
        ),
        "fact_sessions": _loaded_sql(curated_sql["sessions"], "*", []),
        "fact_reviews": _loaded_sql(curated_sql["reviews"], "*", []),
        "fact_events": _loaded_sql(
            curated_sql["events"],
            "event_id, session_id, event_timestamp, event_type, product_id, qty, cart_size, payment, "
            f"{_money('discount_pct', 'DECIMAL(5,2)')} AS discount_pct, {_money('amount_usd')} AS amount_usd",
            [_misfit("discount_pct", "DECIMAL(5,2)"), _misfit("amount_usd")],
        ),
    }
