"""Results do not depend on row order, partitioning or the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwright.plans.curation import curate
from cartwright.plans.loads import table_rows
from cartwright.plans.revenue import daily_revenue
from cartwright.schemas import ENTITIES
from cartwright.sources.raw import read_raw


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("entity", ENTITIES)
def test_curation_ignores_row_order_and_partitioning(spark, odd, entity):
    raw = read_raw(spark, odd, entity)
    shuffled = raw.withColumn("__r", F.rand(5)).repartition(13, "__r").sortWithinPartitions("__r").drop("__r")
    assert rows(curate(shuffled, entity)) == rows(curate(raw, entity))


def test_daily_revenue_ignores_session_time_zone(spark, odd):
    orders = table_rows(curate(read_raw(spark, odd, "orders"), "orders"), "fact_orders")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(rows(daily_revenue(orders)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]


def test_daily_revenue_adds_up_to_all_order_totals(spark, odd):
    orders = table_rows(curate(read_raw(spark, odd, "orders"), "orders"), "fact_orders")
    total = orders.agg(F.sum("total_usd")).first()[0]
    assert daily_revenue(orders).agg(F.sum("revenue")).first()[0] == total


@pytest.mark.parametrize("entity", ENTITIES)
def test_curated_keys_are_unique_and_present(spark, odd, entity):
    from cartwright.schemas import KEYS

    out = curate(read_raw(spark, odd, entity), entity)
    key = list(KEYS[entity])
    assert out.filter(" OR ".join(f"{k} IS NULL" for k in key)).count() == 0
    assert out.count() == out.select(*key).distinct().count()
