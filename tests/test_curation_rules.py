"""Curation and load rules on small hand-written extracts with every kind of dirt.

Each extract is written as a CSV file and read back by column name, so these
tests also cover the CSV source. Rows are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwright.plans import checks, revenue
from cartwright.plans.curation import curate
from cartwright.plans.loads import table_rows
from cartwright.sources.raw import read_raw

CUSTOMERS = """customer_id,name,email,country,age,signup_date,marketing_opt_in
1," Ana Ruiz "," Ana@Example.com "," es ",34,1/5/2024,TRUE
1," Ana Ruiz "," Ana@Example.com "," es ",34,1/5/2024,TRUE
2,Bo Li,bo@example.com,us,abc,2024-01-05,maybe
01,Cy Oh,cy@example.com,De,-3.9,12/31/2023,0
,No Key,nokey@example.com,fr,20,2/2/2024,false
"""

PRODUCTS = """product_id,category,name,price_usd,cost_usd,margin_usd
10," Home "," Lamp ",50,30,20
11,Home,Lamp,1.005,0,0
12,Toys,Kite,5,6,-1
13,Toys,Ball,5,,2
14,Books,Atlas,20,5,99
,Books,No key,1,1,0
"""

ORDERS = """order_id,customer_id,order_time,payment_method,discount_pct,subtotal_usd,total_usd,country,device,source
100,1,2025-01-31T23:59:59," CARD ",0,100,100.01," es "," Mobile "," Email "
101,2,2025-01-31T00:00:00,wallet,10.9,50,45,us,desktop,direct
102,999,2025-02-01T00:00:00,card,100,5,0,de,tablet,paid
103,1,2025-02-01T12:00:00,card,0,7,7,es,mobile,direct
104,1,2025-02-01T13:00:00,card,0,1.01,1.03,es,mobile,direct
105,1,2025-02-01 14:00:00,card,0,9,9,es,mobile,direct
106,1,2025-02-01T15:00:00,card,101,9,9,es,mobile,direct
107,1,2025-02-01T16:00:00,card,,9,9,es,mobile,direct
108,,2025-02-01T17:00:00,card,0,9,9,es,mobile,direct
109,1,2025-02-01T18:00:00,card,0,9,-9,es,mobile,direct
109,1,2025-02-01T18:00:00,card,0,9,9,es,mobile,direct
"""

ORDER_ITEMS = """order_id,product_id,unit_price_usd,quantity,line_total_usd
100,10,50,2,100
100,10,50,2,100
101,10,50,1.0,50
102,12,5,1,5
104,11,1.005,1,1.005
105,10,9,1,9
105,11,1,2,2
103,14,20,0,0
103,,7,1,7
"""

SESSIONS = """session_id,customer_id,start_time,device,source,country
s1,1,2025-03-09T02:30:00," MOBILE "," Organic "," us "
s2,2,2025-01-31T10:00:00Z,desktop,direct,us
s3,,2025-01-31T10:00:00,desktop,direct,us
s4,2,2025-01-31T10:00:00,,,
"""

REVIEWS = '''review_id,order_id,product_id,rating,review_text,review_time
r1,100,10,5," Bright and sturdy ",2025-02-03T09:00:00
r2,101,10,1,Broke,2025-02-03
r3,101,10,5.9,"Fine, ""really""
fine",2025-02-04T09:00:00
r4,101,10,4,No time,
r5,101,10,0,Too low,2025-02-04T09:00:00
r6,101,10,6,Too high,2025-02-04T09:00:00
r7,,10,3,No order,2025-02-04T09:00:00
'''

EVENTS = """event_id,session_id,event_timestamp,event_type,product_id,qty,cart_size,payment,discount_pct,amount_usd
e1,s1,2025-03-09T02:31:00," Page_View ",10,,,,,
e2,s1,2025-03-09T02:35:00,purchase,,2.0,2," CARD ",10,90
e3,s1,not a time,purchase,,,,,,
e4,,2025-03-09T02:36:00,page_view,10,,,,,
"""

EXTRACTS = {
    "customers": CUSTOMERS, "products": PRODUCTS, "orders": ORDERS, "order_items": ORDER_ITEMS,
    "sessions": SESSIONS, "reviews": REVIEWS, "events": EVENTS,
}


@pytest.fixture(scope="module")
def raw_dir(scratch):
    folder = os.path.join(scratch, "csv_extracts")
    os.makedirs(folder, exist_ok=True)
    for entity, text in EXTRACTS.items():
        with open(os.path.join(folder, f"raw_{entity}.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    return folder


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "legacy"])
def tables(request, spark, raw_dir):
    """Loaded table rows per table name, under ANSI mode on and off."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    try:
        out = {}
        for entity, table in [("customers", "dim_customers"), ("products", "dim_products"),
                              ("orders", "fact_orders"), ("order_items", "fact_order_items"),
                              ("sessions", "fact_sessions"), ("reviews", "fact_reviews"),
                              ("events", "fact_events")]:
            out[table] = table_rows(curate(read_raw(spark, raw_dir, entity, fmt="csv"), entity), table)
            out[table] = spark.createDataFrame(out[table].collect(), out[table].schema)
        yield out
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_customers_keep_bad_values_and_distinct_keys(tables):
    assert rows(tables["dim_customers"]) == sorted([
        ("1", "Ana Ruiz", "Ana@Example.com", "ES", 34, date(2024, 1, 5), True),
        ("2", "Bo Li", "bo@example.com", "US", None, None, None),
        ("01", "Cy Oh", "cy@example.com", "DE", -3, date(2023, 12, 31), False),
    ], key=str)


def test_products_round_half_up_and_drop_negative_or_missing_amounts(tables):
    d = Decimal
    assert rows(tables["dim_products"]) == sorted([
        ("10", "Home", "Lamp", d("50.00"), d("30.00"), d("20.00")),
        ("11", "Home", "Lamp", d("1.01"), d("0.00"), d("0.00")),
        ("14", "Books", "Atlas", d("20.00"), d("5.00"), d("99.00")),
    ], key=str)


def test_orders_rules_and_valid_copy_wins(tables):
    got = {r["order_id"]: r for r in tables["fact_orders"].collect()}
    assert sorted(got) == ["100", "101", "102", "103", "104", "109"]
    assert got["100"]["payment_method"] == "card" and got["100"]["country"] == "ES"
    assert got["100"]["order_time"] == datetime(2025, 1, 31, 23, 59, 59)
    assert got["101"]["discount_pct"] == Decimal("10.00")
    assert got["109"]["total_usd"] == Decimal("9.00")
    assert got["102"]["discount_pct"] == Decimal("100.00") and got["102"]["total_usd"] == Decimal("0.00")


def test_order_lines_are_not_summed_and_fractions_truncate(tables):
    d = Decimal
    assert rows(tables["fact_order_items"]) == sorted([
        ("100", "10", d("50.00"), 2, d("100.00")),
        ("101", "10", d("50.00"), 1, d("50.00")),
        ("102", "12", d("5.00"), 1, d("5.00")),
        ("104", "11", d("1.01"), 1, d("1.01")),
        ("105", "10", d("9.00"), 1, d("9.00")),
        ("105", "11", d("1.00"), 2, d("2.00")),
    ], key=str)


def test_sessions_keep_wall_clock_time(tables):
    assert rows(tables["fact_sessions"]) == sorted([
        ("s1", "1", datetime(2025, 3, 9, 2, 30), "mobile", "organic", "US"),
        ("s4", "2", datetime(2025, 1, 31, 10, 0), None, None, None),
    ], key=str)


def test_reviews_keep_malformed_time_and_quoted_text(tables):
    got = {r["review_id"]: r for r in tables["fact_reviews"].collect()}
    assert sorted(got) == ["r1", "r2", "r3"]
    assert got["r1"]["review_text"] == "Bright and sturdy"
    assert got["r2"]["review_time"] is None
    assert got["r3"]["rating"] == 5 and got["r3"]["review_text"] == 'Fine, "really"\nfine'


def test_events_typed(tables):
    got = {r["event_id"]: r for r in tables["fact_events"].collect()}
    assert sorted(got) == ["e1", "e2"]
    assert got["e1"]["event_type"] == "page_view"
    assert (got["e2"]["qty"], got["e2"]["payment"], got["e2"]["discount_pct"], got["e2"]["amount_usd"]) == (
        2, "card", Decimal("10.00"), Decimal("90.00"))


def test_checks_and_views(tables):
    orders, items, products = tables["fact_orders"], tables["fact_order_items"], tables["dim_products"]
    d = Decimal
    assert rows(checks.check_order_totals(orders, items)) == sorted([
        ("101", d("45.00"), d("50.00")), ("102", d("0.00"), d("5.00")), ("104", d("1.03"), d("1.01"))], key=str)
    assert rows(revenue.daily_revenue(orders)) == sorted(
        [(date(2025, 1, 31), d("145.01")), (date(2025, 2, 1), d("17.03"))], key=str)
    assert rows(revenue.top_products_revenue(items, products)) == sorted(
        [("10", "Lamp", d("159.00")), ("11", "Lamp", d("3.01"))], key=str)
    assert checks.check_null_key(tables["dim_customers"]).first()[0] == 0


def test_null_key_check_counts_raw_nulls(spark, raw_dir):
    raw = read_raw(spark, raw_dir, "customers", fmt="csv")
    assert checks.check_null_key(raw).first()[0] == 1
    assert checks.check_null_key(raw.filter(F.lit(False))).first()[0] == 0


def test_full_refresh_from_csv_extracts(spark, raw_dir):
    from cartwright.plans.refresh import full_refresh
    from cartwright.sources.lake import new_lake

    lake = new_lake(spark, "t_csv")
    result = full_refresh(spark, raw_dir, lake, fmt="csv")
    counts = {r["table_name"]: r["row_count"] for r in result.row_counts.collect()}
    assert counts == {"dim_customers": 3, "dim_products": 3, "fact_orders": 6, "fact_order_items": 6,
                      "fact_sessions": 2, "fact_reviews": 3, "fact_events": 2}
    assert result.order_totals.count() == 3
    assert sorted(tuple(r) for r in spark.table(lake.table("daily_revenue")).collect()) == [
        (date(2025, 1, 31), Decimal("145.01")), (date(2025, 2, 1), Decimal("17.03"))]
