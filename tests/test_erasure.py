"""Erased customers are gone everywhere, and nothing else changes."""

from __future__ import annotations

from collections import Counter

from cartwright.plans.erasure import HOLDERS, cleaned, erase_customers, prepare_erasure, replacement_ids
from cartwright.plans.refresh import full_refresh, table_row_counts
from cartwright.schemas import ENTITIES
from cartwright.sources.lake import new_lake
from cartwright.sources.raw import raw_extract_path, read_raw


def counts(spark, lake):
    return {r["table_name"]: r["row_count"] for r in table_row_counts(spark, lake).collect()}


def state(spark, lake):
    revenue = sorted(map(tuple, spark.table(lake.table("daily_revenue")).collect()), key=str)
    orders = Counter(r["count"] for r in spark.table(lake.table("fact_orders")).groupBy("customer_id").count().collect())
    return revenue, orders


def test_customers_are_erased_everywhere(spark, odd):
    lake = new_lake(spark, "t_erasure")
    full_refresh(spark, odd, lake)
    before, rows = state(spark, lake), counts(spark, lake)
    known = {r[0] for r in read_raw(spark, odd, "customers").select("customer_id").distinct().collect()} - {None}
    gone = {i for k, i in enumerate(sorted(known)) if k % 3 == 0}
    requests = spark.createDataFrame([(i,) for i in [*gone, *gone, None, "nobody"]], "customer_id string")
    visitors = {r["session_id"]: r["customer_id"] for r in spark.table(lake.table("fact_sessions")).collect()}
    old = {r["order_id"]: r["customer_id"] for r in spark.table(lake.table("fact_orders")).collect()}

    prepare_erasure(spark, odd, lake, requests)
    assert state(spark, lake) == before and counts(spark, lake) == rows  # a stop here changes nothing
    done = erase_customers(spark, odd, lake, requests.limit(0))  # goes on with what was prepared

    assert state(spark, lake) == before
    new = {r["order_id"]: r["customer_id"] for r in spark.table(lake.table("fact_orders")).collect()}
    pairs = {(old[o], new[o]) for o in old}
    assert all((a in gone) == (a != b) for a, b in pairs) and len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(pairs)
    for r in spark.table(lake.table("fact_sessions")).collect():
        a, b = visitors[r["session_id"]], r["customer_id"]
        assert b == dict(pairs).get(a, b) and (a in gone) == (a != b)
    for table, entity in HOLDERS.items():
        for held in (spark.table(lake.table(table)), spark.read.parquet(lake.curated(entity)), spark.read.parquet(lake.rejects(table)), read_raw(spark, done.extracts, entity)):
            ids = {r[0] for r in held.select("customer_id").distinct().collect()} - {None}
            assert not ids & gone
    report = {r["table_name"]: tuple(r)[1:] for r in done.report.collect()}
    assert {t: r[0] for t, r in report.items()} == rows and {t: r[1] for t, r in report.items()} == counts(spark, lake)
    assert report["fact_orders"][2] == sum(c in gone for c in old.values()) > 0 and report["dim_customers"][1] < rows["dim_customers"]

    for entity in set(ENTITIES) - set(HOLDERS.values()):  # the owner's other extracts
        read_raw(spark, odd, entity).write.parquet(raw_extract_path(done.extracts, entity))
    after = counts(spark, lake)
    full_refresh(spark, done.extracts, lake)
    assert counts(spark, lake) == after


def test_requested_ids_are_not_broadcast(spark):
    rows = spark.createDataFrame([("o1", "c1"), ("o2", "c2"), ("o3", None)], "order_id string, customer_id string")
    done = cleaned(rows, "orders", replacement_ids(rows.where("customer_id = 'c1'")))
    new = {r["order_id"]: r["customer_id"] for r in done.collect()}
    assert new["o2"] == "c2" and new["o3"] is None and new["o1"] != "c1"
    assert "Broadcast" not in done._jdf.queryExecution().executedPlan().toString()
