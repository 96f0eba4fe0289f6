"""Shapes of the physical plans: no Python in any job, one shuffle per curation, pushed filters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwright import jobs
from cartwright.plans.curation import curate_extract
from cartwright.schemas import ENTITIES, KEYS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("entity", ENTITIES)
def test_curation_shuffles_once_and_pushes_key_filters(spark, sf001, entity):
    plan = plan_text(curate_extract(spark, sf001, entity))
    assert plan.count("Exchange") == 1
    assert "IsNotNull" in plan
    # A key repeated on many rows is cut to one row per task before the shuffle.
    assert "WindowGroupLimit" in plan and "Partial" in plan


REPORTS = ["daily_revenue", "check_order_totals", "top_products_revenue", "visits_by_inactivity",
           "last_touch_attribution", "product_engagement", "customer_rfm_scores", "null_profile"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_over_raw_extracts_leaves_unneeded_columns_unread(spark, sf001):
    assert "review_text" not in plan_text(jobs.product_rating_summary(spark, sf001))
    assert "payment_method" not in plan_text(jobs.daily_revenue(spark, sf001))


@pytest.mark.parametrize("entity", ENTITIES)
def test_fewer_columns_keep_the_same_copy_of_each_key(spark, odd, entity):
    whole = curate_extract(spark, odd, entity)
    for column in whole.columns:
        few = curate_extract(spark, odd, entity, columns=[column]).select(*KEYS[entity], F.col(column).alias("value"))
        all_ = whole.select(*KEYS[entity], F.col(column).alias("value"))
        assert few.exceptAll(all_).isEmpty() and all_.exceptAll(few).isEmpty()


def test_report_over_loaded_table_reads_only_its_columns(spark, sf001):
    from cartwright.plans.revenue import daily_revenue
    from cartwright.plans.refresh import full_refresh
    from cartwright.plans.star import Star
    from cartwright.sources.lake import new_lake

    lake = new_lake(spark, "t_plan")
    full_refresh(spark, sf001, lake)
    plan = plan_text(daily_revenue(Star.from_lake(spark, lake).table("fact_orders")))
    assert "ReadSchema: struct<order_time:timestamp_ntz,total_usd:decimal(10,2)>" in plan


def test_bucketed_fact_tables_join_and_group_without_shuffle(spark, sf001):
    from cartwright.plans import checks
    from cartwright.plans.refresh import full_refresh
    from cartwright.plans.star import Star
    from cartwright.sources.lake import new_lake

    lake = new_lake(spark, "t_buckets", buckets=8)
    full_refresh(spark, sf001, lake)
    star = Star.from_lake(spark, lake)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # force the sort-merge join a large table gets
    try:
        result = checks.check_order_totals(star.table("fact_orders"), star.table("fact_order_items"))
        plan = plan_text(result)
        expected = checks.check_order_totals(
            Star.from_raw(spark, sf001).table("fact_orders"), Star.from_raw(spark, sf001).table("fact_order_items"))
        assert "Exchange hashpartitioning" not in plan
        assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
