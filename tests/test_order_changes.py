"""Order changes merged by month, streamed in several cuts, and joined with dated customer exports."""

from __future__ import annotations

import os
import random
from datetime import date

import duckdb
import pytest
from cartwright.sources.lake import new_lake
from cartwright.sources.releases import read_whole, replace_whole
from pyspark.sql import functions as F


def views(folder):
    con = duckdb.connect()
    for name in ("raw_order_changes", "raw_customer_extracts"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def change(seq, order_id, time, total="5.00"):
    return (seq, order_id, "c", f"{time}T10:00:00", "card", "0", total, total, "DE", "mobile", "paid")


CHANGE = "change_seq bigint, order_id string, customer_id string, order_time string, payment_method string, discount_pct string, subtotal_usd string, total_usd string, country string, device string, source string"


def test_a_replaced_table_stays_readable_until_the_next_is_complete(spark):
    root = new_lake(spark, "t_whole").output("t")
    assert read_whole(spark, root) is None
    replace_whole(spark, root, spark.range(3))
    held = read_whole(spark, root)
    broken = held.select(F.raise_error(F.lit("stopped half way")).alias("id"))
    with pytest.raises(Exception, match="stopped half way"):
        replace_whole(spark, root, broken)
    assert read_whole(spark, root).count() == 3
    replace_whole(spark, root, held.union(held))
    assert (held.count(), read_whole(spark, root).count()) == (3, 6)
