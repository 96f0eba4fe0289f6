"""Keys, references and revenue segments against full searches over small tables."""

from __future__ import annotations

from itertools import combinations

import pytest
from cartwright import jobs
from cartwright.plans.segments import REVENUE_CHANGE_SEGMENTS_SQL, revenue_change_segments
from cartwright.plans.star import over_raw_extracts
from cartwright.schemas import ENTITIES, RAW_COLUMNS
from support import assert_same_rows


def all_minimal_keys(columns, rows):
    """Every set of columns is counted, without any pruning but that of larger sets."""
    rows, keys = set(rows), {}
    for size in range(1, len(columns) + 1):
        for own in combinations(range(len(columns)), size):
            if not any(set(k) <= set(own) for k in keys):
                count = len({tuple(r[k] for k in own) for r in rows})
                if rows and 10 * count >= 9 * len(rows):
                    keys[own] = count
    return {tuple(sorted(columns[k] for k in own)): (len(rows), n) for own, n in keys.items()}


def plain_rows(con, entity):
    columns = RAW_COLUMNS[entity]
    return columns, con.execute(f"SELECT {', '.join(columns)} FROM raw_{entity}").fetchall()


def test_keys_match_a_full_search(spark, odd, duck_odd):
    got = {}
    for r in jobs.keys_in_raw_extracts(spark, odd).collect():
        got.setdefault(r["table_name"], {})[tuple(r["key_columns"])] = (r["distinct_rows"], r["distinct_keys"])
    want = {f"raw_{e}": all_minimal_keys(*plain_rows(duck_odd, e)) for e in ENTITIES}
    assert got == {name: keys for name, keys in want.items() if keys}


def all_references(tables):
    values = {(t, c): {r[k] for r in rows if r[k] is not None} for t, (columns, rows) in tables.items() for k, c in enumerate(columns)}
    keys = [(t, own[0]) for t, (columns, rows) in tables.items() for own in all_minimal_keys(columns, rows) if len(own) == 1]
    return {(*c, *k, len(v), len(v & values[k])) for c, v in values.items() for k in keys if c != k and v and 10 * len(v & values[k]) >= 8 * len(v)}


def test_references_match_a_full_search(spark, odd, duck_odd):
    want = all_references({f"raw_{e}": plain_rows(duck_odd, e) for e in ENTITIES})
    assert {tuple(r) for r in jobs.references_in_raw_extracts(spark, odd).collect()} == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_revenue_segments_match_sql(spark, request, folder):
    con = request.getfixturevalue("duck001" if folder == "sf001" else "duck_odd")
    got = jobs.revenue_change_segments(spark, request.getfixturevalue(folder))
    assert_same_rows(got, con, over_raw_extracts(REVENUE_CHANGE_SEGMENTS_SQL))


def test_the_segment_that_carries_a_change_is_named(spark):
    rows = []
    for month in (1, 2, 4):
        for country in ("DE", "FR", None):
            for device in ("mobile", "desktop"):
                amount = 500 if (month, country, device) == (2, None, "mobile") else 100
                rows.append((f"2024-0{month}-03 10:00:00", country, device, "card", "paid", amount))
    orders = spark.createDataFrame(rows, "t string, country string, device string, payment_method string, source string, total_usd int")
    orders = orders.selectExpr("CAST(t AS timestamp_ntz) AS order_time", "country", "device", "payment_method", "source", "CAST(total_usd AS decimal(18,2)) AS total_usd")
    (found,) = revenue_change_segments(orders).collect()
    assert (found["order_month"].month, found["country"], found["device"], found["change"]) == (2, None, "mobile", 400)
    assert found["fixed_columns"] == ["country", "device", "payment_method", "source"]
    assert revenue_change_segments(orders.limit(0)).count() == 0
