"""Loading by column name, table replacement, and full refreshes that are stopped and resumed."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from cartwright.operators.load import ColumnMatchError, fit_to_schema
from cartwright.plans.refresh import RefreshStopped, full_refresh, refresh_steps
from cartwright.schemas import TABLES
from cartwright.sources.lake import new_lake
from cartwright.sources.tables import append_rows, ensure_database, replace_table

TARGET = StructType.fromJson({"type": "struct", "fields": [
    {"name": "k", "type": "string", "nullable": True, "metadata": {}},
    {"name": "amt", "type": "decimal(10,2)", "nullable": True, "metadata": {}},
    {"name": "n", "type": "integer", "nullable": True, "metadata": {}},
]})


def test_columns_match_by_name_ignoring_case_and_order(spark):
    df = spark.createDataFrame([(1.5, 2, "a")], "AMT double, N int, K string")
    assert [tuple(r) for r in fit_to_schema(df, TARGET).rows.collect()] == [("a", Decimal("1.50"), 2)]


def test_missing_column_loads_null_and_extra_column_is_ignored(spark):
    df = spark.createDataFrame([("a", 1.0, "x")], "k string, amt double, extra string")
    assert [tuple(r) for r in fit_to_schema(df, TARGET).rows.collect()] == [("a", Decimal("1.00"), None)]


def test_ambiguous_or_unmatched_columns_fail(spark):
    with pytest.raises(ColumnMatchError):
        fit_to_schema(spark.createDataFrame([("a", "b")], "k string, K string"), TARGET)
    with pytest.raises(ColumnMatchError):
        fit_to_schema(spark.createDataFrame([("a",)], "other string"), TARGET)


def test_values_that_do_not_fit_are_rejected_not_nulled(spark):
    df = spark.createDataFrame(
        [("ok", 1.005, 1), ("big", 1e9, 1), ("nan", float("nan"), 1), ("inf", float("inf"), 1), ("none", None, 1)],
        "k string, amt double, n int",
    )
    fitted = fit_to_schema(df, TARGET)
    assert sorted(r["k"] for r in fitted.rows.collect()) == ["none", "ok"]
    assert sorted((r["k"], r["reject_reason"]) for r in fitted.rejects.collect()) == [
        ("big", "amt"), ("inf", "amt"), ("nan", "amt")]


def test_appending_twice_doubles_and_replacing_resets(spark):
    lake = new_lake(spark, "t_load")
    ensure_database(spark, lake.database, lake.warehouse)
    table = lake.table("target")
    replace_table(spark, table, TARGET)
    rows = fit_to_schema(spark.createDataFrame([("a", 1.0, 1)], "k string, amt double, n int"), TARGET).rows
    append_rows(rows, table)
    append_rows(rows, table)
    assert spark.table(table).count() == 2
    replace_table(spark, table, TARGET)
    assert spark.table(table).count() == 0


def _counts(result):
    return {r["table_name"]: r["row_count"] for r in result.row_counts.collect()}


@pytest.fixture(scope="module")
def uninterrupted(spark, odd):
    lake = new_lake(spark, "t_full")
    result = full_refresh(spark, odd, lake)
    return lake, result


def test_full_refresh_loads_every_table_runs_checks_and_defines_views(spark, uninterrupted):
    lake, result = uninterrupted
    counts = _counts(result)
    assert sorted(counts) == sorted(TABLES)
    assert all(n > 0 for n in counts.values())
    assert result.null_customer_key.first()["null_customers_pk"] == 0
    assert result.order_totals.count() > 0
    daily = spark.table(lake.table("daily_revenue"))
    total = spark.table(lake.table("fact_orders")).agg({"total_usd": "sum"}).first()[0]
    assert daily.agg({"revenue": "sum"}).first()[0] == total
    assert spark.table(lake.table("top_products_revenue")).count() > 0


def test_second_refresh_changes_nothing(spark, odd, uninterrupted):
    lake, first = uninterrupted
    again = full_refresh(spark, odd, lake, run="second", resume=False)
    assert _counts(again) == _counts(first)
    assert spark.table(lake.table("fact_orders")).groupBy("order_id").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("stop_after", ["curate:orders", "replace:fact_orders", "load:fact_order_items", "checks"])
def test_resumed_refresh_equals_uninterrupted(spark, odd, uninterrupted, stop_after):
    lake = new_lake(spark, "t_stop")
    with pytest.raises(RefreshStopped):
        full_refresh(spark, odd, lake, stop_after=stop_after)
    resumed = full_refresh(spark, odd, lake)
    assert _counts(resumed) == _counts(uninterrupted[1])
    fact = spark.table(lake.table("fact_order_items"))
    assert fact.count() == fact.dropDuplicates(["order_id", "product_id"]).count()


def test_second_refresh_loads_new_extracts(spark, odd, sf001, uninterrupted):
    lake = new_lake(spark, "t_new_extracts")
    full_refresh(spark, sf001, lake)
    assert _counts(full_refresh(spark, odd, lake)) == _counts(uninterrupted[1])


def test_stopped_forced_refresh_resumes_to_the_right_rows(spark, odd, uninterrupted):
    lake = new_lake(spark, "t_forced")
    full_refresh(spark, odd, lake)
    with pytest.raises(RefreshStopped):
        full_refresh(spark, odd, lake, resume=False, stop_after="replace:fact_events")
    assert _counts(full_refresh(spark, odd, lake)) == _counts(uninterrupted[1])


def test_step_list_is_complete():
    steps = refresh_steps()
    assert steps[0].startswith("curate:") and steps[-1] == "views"
    assert len(steps) == 7 + 7 + 7 + 2


def test_curated_folder_is_replaced_not_appended(spark, scratch):
    import os

    from cartwright.sources.tables import write_parquet_overwrite

    path = os.path.join(scratch, "replaced_folder")
    write_parquet_overwrite(spark.createDataFrame([("a",), ("b",)], "k string"), path)
    write_parquet_overwrite(spark.createDataFrame([("c",)], "k string"), path)
    assert [r[0] for r in spark.read.parquet(path).collect()] == ["c"]


def test_views_follow_the_tables(spark, sf001):
    from cartwright.plans.refresh import full_refresh
    from cartwright.sources.lake import new_lake

    lake = new_lake(spark, "t_views")
    full_refresh(spark, sf001, lake)
    before = spark.table(lake.table("daily_revenue")).count()
    spark.sql(f"TRUNCATE TABLE {lake.table('fact_orders')}")
    assert before > 0 and spark.table(lake.table("daily_revenue")).count() == 0


def test_order_checks_on_hand_computed_rows(spark):
    from decimal import Decimal as D

    from cartwright.plans.checks import check_order_totals, check_subtotals

    money = "decimal(10,2)"
    orders = [("even", D("10.00"), D("10.00")), ("cent", D("10.01"), D("10.02")), ("off", D("12.00"), D("10.00")), ("no lines", D("1.00"), D("1.00"))]
    items = [("even", D("4.00")), ("even", D("6.00")), ("cent", D("10.00")), ("off", D("10.00")), ("no order", D("5.00"))]
    orders = spark.createDataFrame(orders, f"order_id string, total_usd {money}, subtotal_usd {money}")
    items = spark.createDataFrame(items, f"order_id string, line_total_usd {money}")
    assert [tuple(r) for r in check_order_totals(orders, items).collect()] == [("off", D("12.00"), D("10.00"))]
    assert [tuple(r) for r in check_subtotals(orders, items).collect()] == [("cent", D("10.02"), D("10.00"))]
