"""Bucketed ordered scans against plain brute-force answers on small built inputs.

Inputs mix a hot key with many rows spread across bucket edges, equal times,
gaps of exactly the threshold, NULL keys and NULL times.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cartwright.operators.ranking import with_global_position

T0 = datetime(2025, 1, 1, 0, 0, 0)


def _events(seed=5):
    rnd = random.Random(seed)
    rows = []
    t = T0
    for _ in range(600):  # a hot key: steps from 0 s to 2 h, crossing many buckets
        t += timedelta(seconds=rnd.choice([0, 1, 59, 1800, 1800, 1801, 3599, 3600, 7200]))
        rows.append(("hot", t))
    for k in range(30):
        base = T0 + timedelta(hours=rnd.randint(0, 200))
        for _ in range(rnd.randint(1, 6)):
            rows.append((f"k{k}", base + timedelta(minutes=rnd.randint(0, 300))))
    rows += [(None, T0), ("k0", None), ("lonely", T0 + timedelta(days=3))]
    return rows


def _brute_visits(rows, gap):
    by_key = {}
    for k, t in rows:
        if k is not None and t is not None:
            by_key.setdefault(k, []).append(t)
    out = set()
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n, no = 1, 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap:
                out.add((k, no, start, prev, n))
                no, start, n = no + 1, t, 0
            prev = t
            n += 1
        out.add((k, no, start, prev, n))
    return out


def test_global_position_matches_row_number(spark):
    rnd = random.Random(1)
    rows = [(f"id{i:04d}", rnd.randint(0, 5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id string, v int").repartition(7)
    got = {r["id"]: r["p"] for r in with_global_position(df, [F.col("v").desc(), F.col("id")], "p").collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {rid: i + 1 for i, (rid, _) in enumerate(ordered)}


@pytest.mark.parametrize("small_limit,block", [(64, 2048), (3, 4), (1, 3)])
def test_pair_counts_match_brute_force(spark, small_limit, block):
    from itertools import combinations

    from cartwright.operators.cooccurrence import pair_counts

    rnd = random.Random(8)
    rows = []
    for g in range(120):  # many small baskets
        for p in rnd.sample(range(30), rnd.randint(1, 4)):
            rows.append((f"g{g:03d}", f"p{p:02d}"))
    rows += [("giant", f"p{p:02d}") for p in range(0, 30, 1)]  # one basket with every product
    rows += [("big", f"p{p:02d}") for p in range(5, 25)] + [("big", "p07")]  # a repeated line
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # baskets span Arrow batches
    try:
        df = spark.createDataFrame(rows, "g string, p string").repartition(5)
        got = {(r[0], r[1]): r[2] for r in pair_counts(df, "g", "p", small_limit, block).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    baskets = {}
    for g, p in rows:
        baskets.setdefault(g, set()).add(p)
    want = {}
    for items in baskets.values():
        for a, b in combinations(sorted(items), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want
