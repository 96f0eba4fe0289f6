"""Approximate reports against exact answers, sampling, models on held-out rows, and history."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwright import jobs
from cartwright.plans import approximate, history
from cartwright.plans.curation import run_curation
from cartwright.plans.loads import run_load
from cartwright.plans.star import Star
from cartwright.sources.lake import new_lake


@pytest.fixture(scope="module")
def star(spark, sf001):
    return Star.from_raw(spark, sf001)


def test_distinct_customer_estimates_within_bounds(star):
    orders = star.table("fact_orders")
    exact = {r[0]: r[1] for r in orders.groupBy(F.col("order_time").cast("date")).agg(
        F.countDistinct("customer_id")).collect()}
    for r in approximate.approx_distinct_customers_daily(orders).collect():
        n = exact[r["order_date"]]
        assert abs(r["customers_estimate"] - n) <= (0 if n < 100 else 0.05 * n)


def test_distinct_sessions_per_product_within_bounds(star):
    events = star.table("fact_events")
    views = events.filter((F.col("event_type") == "page_view") & F.col("product_id").isNotNull())
    exact = {r[0]: (r[1], r[2]) for r in views.groupBy("product_id").agg(
        F.count(F.lit(1)), F.countDistinct("session_id")).collect()}
    got = approximate.approx_distinct_sessions_per_product(events).collect()
    assert len(got) == len(exact)
    for r in got:
        views_n, sessions = exact[r["product_id"]]
        assert r["views"] == views_n
        assert abs(r["sessions_estimate"] - sessions) <= (0 if sessions < 100 else 0.05 * sessions)


def test_heavy_hitters_cover_every_heavy_product(star):
    events = star.table("fact_events")
    views = events.filter((F.col("event_type") == "page_view") & F.col("product_id").isNotNull())
    counts = {r[0]: r[1] for r in views.groupBy("product_id").count().collect()}
    total = sum(counts.values())
    got = {r[0]: r[1] for r in approximate.approx_heavy_hitter_products(events).collect()}
    assert {p for p, c in counts.items() if c >= 0.005 * total} <= set(got)
    assert all(counts[p] >= 0.004 * total and abs(c - counts[p]) <= 0.001 * total for p, c in got.items())


def test_quantiles_within_rank_bounds(star):
    orders = star.table("fact_orders")
    month = F.trunc(F.col("order_time").cast("date"), "month")
    totals = {}
    for r in orders.select(month.alias("m"), "total_usd").collect():
        totals.setdefault(r["m"], []).append(r["total_usd"])
    for r in approximate.approx_order_value_quantiles(orders).collect():
        values = sorted(totals[r["order_month"]])
        n = len(values)
        assert r["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_is_repeatable_and_sized(star):
    orders = star.curated("orders")
    a = {r[0] for r in approximate.sample_orders_by_country(orders, seed=7).select("order_id").collect()}
    b = {r[0] for r in approximate.sample_orders_by_country(orders, seed=7).select("order_id").collect()}
    c = {r[0] for r in approximate.sample_orders_by_country(orders, seed=8).select("order_id").collect()}
    assert a == b and a != c
    sizes = {r[0]: r[1] for r in orders.groupBy("country").count().collect()}
    picked = {r[0]: r[1] for r in approximate.sample_orders_by_country(orders, seed=7).groupBy("country").count()
              .collect()}
    for country, n in sizes.items():
        assert abs(picked.get(country, 0) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_rating_model_scores_every_review(spark, sf001, star):
    scored = jobs.rating_from_review_text(spark, sf001).toPandas()
    assert sorted(scored["review_id"]) == sorted(r[0] for r in star.table("fact_reviews").select("review_id").collect())
    assert scored["predicted_rating"].between(1, 5).all() and scored["expected_rating"].between(1, 5).all()
    held_out, seen = scored[scored["held_out"]], scored[~scored["held_out"]]
    assert 0.1 < len(held_out) / len(scored) < 0.3
    # The sample texts carry little signal about the rating, so the bar is
    # not to fall clearly below always answering the most common rating.
    accuracy = (held_out["predicted_rating"] == held_out["rating"]).mean()
    assert accuracy >= (held_out["rating"] == seen["rating"].mode()[0]).mean() - 0.05


def test_propensity_scores_undecided_sessions(spark, sf001):
    scored = jobs.purchase_propensity(spark, sf001).toPandas()
    assert scored["session_id"].is_unique and scored["purchase_probability"].between(0, 1).all()
    assert 0.1 < scored["held_out"].mean() < 0.3
    held_out = scored[scored["held_out"]]
    pos, neg = (held_out[held_out["purchased"] == v]["purchase_probability"].to_numpy() for v in (True, False))
    auc = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    print(f"ranking of later purchases, held out: AUC {auc:.3f} over {len(pos)} of {len(held_out)}")
    assert auc > 0.4  # the made-up sessions hold little that tells later buyers apart


def test_type2_history_against_two_snapshots(spark):
    first = spark.createDataFrame([("1", "a@x", "ES"), ("2", "b@x", "US"), ("3", None, "DE")],
                                  "customer_id string, email string, country string")
    second = spark.createDataFrame([("1", "a@x", "ES"), ("2", "b2@x", "US"), ("3", None, "FR"), ("4", "d@x", None)],
                                   "customer_id string, email string, country string")
    h1 = history.apply_customer_snapshot(None, first, date(2025, 1, 1))
    h2 = history.apply_customer_snapshot(h1, second, date(2025, 2, 1))
    got = sorted(tuple(r) for r in h2.collect())
    d1, d2 = date(2025, 1, 1), date(2025, 2, 1)
    assert got == sorted([
        ("1", "a@x", "ES", d1, None, True, 1),
        ("2", "b@x", "US", d1, d2, False, 1), ("2", "b2@x", "US", d2, None, True, 2),
        ("3", None, "DE", d1, d2, False, 1), ("3", None, "FR", d2, None, True, 2),
        ("4", "d@x", None, d2, None, True, 1),
    ])
    h3 = history.apply_customer_snapshot(h2, second.filter("customer_id != '4'"), date(2025, 3, 1))
    assert sorted(tuple(r) for r in h3.collect()) == got


def test_upsert_keeps_newest_version(spark):
    current = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    changes = spark.createDataFrame([("b", 20, 1), ("b", 21, 2), ("c", 30, 1)], "k string, v int, pos int")
    merged = history.upsert(current, history.newest_per_key(changes, ["k"], ["pos"]), ["k"])
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 1), ("b", 21), ("c", 30)]


def test_upsert_job_keeps_last_passing_version_in_file_order(spark, sf001, duck001):
    from cartwright.plans.curation import CURATED_SQL, SPECS, SQL_RULES, sql_conversion
    from cartwright.plans.loads import loaded_table_sql

    from support import assert_same_rows

    spec = SPECS["orders"]
    select = ", ".join(f"{sql_conversion('orders', c)} AS {c}" for c in spec.columns)
    keep = " AND ".join(t.format(v=c) for c, t in SQL_RULES["orders"].items())
    fits = "TRY_CAST(CAST(subtotal_usd AS VARCHAR) AS DECIMAL(10,2)) IS NOT NULL AND " \
           "TRY_CAST(CAST(total_usd AS VARCHAR) AS DECIMAL(10,2)) IS NOT NULL"
    last_versions = (
        f"SELECT * EXCLUDE (file_row_number) FROM (SELECT {select}, file_row_number FROM "
        f"read_parquet('{sf001}/raw_orders.parquet', file_row_number = true) "
        f"WHERE order_id IS NOT NULL AND customer_id IS NOT NULL) WHERE {keep} AND {fits} "
        f"QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_row_number DESC) = 1"
    )
    sql = loaded_table_sql({**CURATED_SQL, "orders": last_versions})["fact_orders"]
    assert_same_rows(jobs.upsert_fact_orders(spark, sf001), duck001, sql)


def test_history_job_opens_one_version_per_customer(spark, sf001, star):
    got = jobs.customer_history_type2(spark, sf001)
    today = spark.sql("SELECT current_date()").first()[0]
    rows = got.collect()
    curated = {r["customer_id"]: r for r in star.curated("customers").collect()}
    assert len(rows) == len(curated)
    for r in rows:
        c = curated[r["customer_id"]]
        assert (r["email"], r["country"]) == (c["email"], c["country"])
        assert (r["valid_from"], r["valid_to"], r["is_current"], r["version"]) == (today, None, True, 1)


def test_second_snapshot_changes_the_stored_history(spark):
    lake = new_lake(spark, "t_history")
    first = spark.createDataFrame([("1", "a@x", "DE"), ("2", "b@x", "FR")], "customer_id string, email string, country string")
    second = spark.createDataFrame([("1", "a@y", "DE"), ("2", "b@x", "FR")], first.schema)
    history.record_customer_snapshot(spark, lake, first, date(2025, 1, 1))
    got = history.record_customer_snapshot(spark, lake, second, date(2025, 2, 1))
    assert sorted((r["customer_id"], r["version"], r["email"], r["is_current"]) for r in got.collect()) == [
        ("1", 1, "a@x", False), ("1", 2, "a@y", True), ("2", 1, "b@x", True)]


def test_second_batch_of_order_versions_changes_the_stored_table(spark, sf001):
    lake = new_lake(spark, "t_merge")
    run_curation(spark, sf001, lake, "orders")
    before = run_load(spark, lake, "fact_orders")
    n, one = before.count(), before.orderBy("order_id").first()
    change = before.where(F.col("order_id") == one["order_id"]).withColumn("device", F.lit("kiosk")).withColumn("at", F.lit(1))
    new = change.withColumn("order_id", F.lit("brand new"))
    history.merge_order_versions(spark, lake, change.unionByName(new), ["at"])
    after = spark.table(lake.table("fact_orders"))
    assert after.count() == n + 1
    assert {r["order_id"] for r in after.where("device = 'kiosk'").collect()} == {one["order_id"], "brand new"}
