"""Shared audiences of traffic sources: exact for small audiences, close for large ones."""

from __future__ import annotations

from datetime import datetime

import pytest
from cartwright import jobs
from cartwright.plans.approximate import AUDIENCE_OVERLAP_SQL, audience_overlap, daily_audiences
from cartwright.plans.star import over_raw_extracts
from pyspark.sql import functions as F
from support import assert_same_rows


@pytest.mark.parametrize("data", ["001", "_odd"])
def test_small_audiences_are_exact(spark, data, request):
    folder = request.getfixturevalue("sf001" if data == "001" else "odd")
    assert_same_rows(jobs.audience_overlap_by_source(spark, folder), request.getfixturevalue(f"duck{data}"), over_raw_extracts(AUDIENCE_OVERLAP_SQL))


def test_large_audiences_are_close(spark):
    day = F.expr("timestamp_ntz '2024-03-01 10:00:00' + make_dt_interval(id % 30)")
    ids = lambda a, b, source: spark.range(a, b).select(F.col("id").cast("string").alias("customer_id"), F.lit(source).alias("source"), day.alias("start_time"))
    sessions = ids(0, 200_000, "email").union(ids(150_000, 400_000, "paid")).union(ids(0, 50, None))
    (row,) = audience_overlap(daily_audiences(sessions.union(sessions))).collect()
    assert (row["session_month"], row["source_a"], row["source_b"]) == (datetime(2024, 3, 1).date(), "email", "paid")
    for name, want in (("in_either", 400_000), ("in_both", 50_000), ("only_a", 150_000), ("only_b", 200_000)):
        assert abs(row[name] - want) <= 0.05 * 400_000
