"""Demand forecasts against a plain recursion, and refreshes that readers see at once."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from cartwright.plans import forecast
from cartwright.plans.published import published_table, refresh_and_publish
from cartwright.plans.refresh import RefreshStopped, full_refresh, table_row_counts
from cartwright.plans.star import Star
from cartwright.sources.lake import new_lake
from pyspark.sql import functions as F

MONDAY = datetime(2024, 1, 1)


def test_levels_equal_smoothing_week_by_week(spark):
    units = {"p": [3, 0, 0, 5, 1, 0, 2, 8, 0, 0, 0, 4, 1, 1, 6, 0], "q": [0] * 14 + [2, 7]}
    rows = [(f"{p}{k}", MONDAY + timedelta(weeks=k, days=k % 7), p, n) for p, own in units.items() for k, n in enumerate(own)]
    frame = spark.createDataFrame(rows, "order_id string, order_time timestamp_ntz, product_id string, quantity int")
    weekly = forecast.weekly_units(frame.select("order_id", "order_time"), frame.select("order_id", "product_id", "quantity"))
    first = weekly.agg(F.min("week")).first()[0]
    got = {(r["product_id"], r["origin"] - first): r for r in forecast.levels(weekly, first + 15).collect()}
    for product, own in units.items():
        begin = next(k for k, n in enumerate(own) if n)
        for origin in range(max(begin, 3), 16):
            row = got[product, origin]
            assert row["units"] == own[origin] and row["next_units"] == (own[origin + 1] if origin < 15 else 0)
            for share, level in zip(forecast.SMOOTHING, row["levels"], strict=True):
                total = weight = 0.0
                for n in own[begin : origin + 1]:
                    total, weight = total * (1 - share) + n, weight * (1 - share) + 1
                assert level == pytest.approx(total / weight)


def test_forecasts_beat_the_last_week_on_weeks_not_seen(spark, sf001):
    star = Star.from_raw(spark, sf001)
    orders, items, products = star.table("fact_orders").cache(), star.table("fact_order_items").cache(), star.table("dim_products").cache()
    last, weekly = forecast.last_whole_week(orders), forecast.weekly_units(orders, items)
    found = forecast.demand_forecast(orders, items, products, last - forecast.AHEAD)
    assert found.count() == forecast.AHEAD * products.count() == found.select("product_id", "week_start").distinct().count()
    start = F.date_add(F.lit(forecast._MONDAY), F.col("week") * 7).alias("week_start")
    known = weekly.where(F.col("week") == last - forecast.AHEAD).select("product_id", F.col("units").alias("repeated"))
    rows = found.join(weekly.select("product_id", start, "units"), ["product_id", "week_start"], "left").join(known, "product_id", "left").fillna(0)
    own, repeated = rows.agg(*(F.avg(F.pow(F.col(c) - F.col("units"), 2)) for c in ("forecast_units", "repeated"))).first()
    assert own < 0.8 * repeated


def test_products_without_orders_are_forecast_at_zero(spark):
    orders, items = spark.createDataFrame([], "order_id string, order_time timestamp_ntz"), spark.createDataFrame([], "order_id string, product_id string, quantity int")
    got = forecast.demand_forecast(orders, items, spark.createDataFrame([("p",)], "product_id string")).collect()
    assert [(r["forecast_units"], r["typical_error"]) for r in got] == [(0.0, None)] * 4


def counts(spark, lake):
    return {r["table_name"]: r["row_count"] for r in table_row_counts(spark, lake).collect()}


def test_readers_see_one_release_or_the_next(spark, sf001, odd):
    lake, plain = new_lake(spark, "t_published"), new_lake(spark, "t_plain")
    assert refresh_and_publish(spark, odd, lake) == 1
    first = counts(spark, lake)
    with pytest.raises(RefreshStopped):
        refresh_and_publish(spark, sf001, lake, stop_before_publishing=True)
    assert counts(spark, lake) == first
    assert refresh_and_publish(spark, sf001, lake) == 2
    full_refresh(spark, sf001, plain)
    assert counts(spark, lake) == counts(spark, plain) != first
    for view in ("daily_revenue", "top_products_revenue"):
        mine, other = published_table(spark, lake, view), spark.table(plain.table(view))
        assert mine.count() == other.count() and mine.exceptAll(other).count() == 0
