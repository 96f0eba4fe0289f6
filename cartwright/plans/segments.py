"""What explains a change in revenue: the narrowest groups of orders that carry it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a segment may fix, in the order of the names' list.
DIMENSIONS = ("country", "device", "payment_method", "source")
#: A segment matters from this percentage of the earlier month's revenue on, and gives way to a
#: narrower one that has this percentage of its change.
MATTERS, CARRIES = 2, 90


def _fixed(mask: Column, k: int) -> Column:
    return mask.bitwiseAND(F.lit(1 << k)) != 0


def _widened(rows: DataFrame, masks: Column, *others: str | Column) -> DataFrame:
    """Each row once for every mask of ``masks``, with only the dimensions that the mask fixes."""
    rows = rows.withColumn("mask", F.explode(masks))
    return rows.select("order_month", "mask", *(F.when(_fixed(F.col("mask"), k), F.col(d)).alias(d) for k, d in enumerate(DIMENSIONS)), *others)


def revenue_change_segments(orders: DataFrame) -> DataFrame:
    """Per month, the segments of orders whose revenue changed most since the month before.

    ``orders`` are loaded orders. A segment fixes one to four of country, device, source and payment
    method; NULL is a value. It matters if its change is at least 2 % of all revenue of the month before.
    It gives way to a narrower segment within it that carries at least nine tenths of the change. Only
    months with orders in the month before are compared.

    Orders are summed by month and all four values first, so the work on combinations grows with the
    distinct combinations, not with the orders. Segments are matched by grouping, never in pairs.
    """
    month = F.trunc(F.col("order_time").cast("date"), "month")
    money = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("decimal(20,2)")
    leaves = orders.groupBy(month.alias("order_month"), *DIMENSIONS).agg(money("total_usd").alias("amount")).where("order_month IS NOT NULL")
    zero = F.lit(0).cast("decimal(20,2)")
    now = leaves.select("order_month", *DIMENSIONS, zero.alias("before"), F.col("amount").alias("revenue"), F.lit(1).alias("part"))
    earlier = leaves.select(F.add_months("order_month", 1).alias("order_month"), *DIMENSIONS, F.col("amount").alias("before"), zero.alias("revenue"), F.lit(2).alias("part"))
    both = now.union(earlier)
    months = both.groupBy("order_month").agg(money("before").alias("whole"), F.sum_distinct("part").alias("parts")).where("parts = 3").drop("parts")

    every = F.sequence(F.lit(1), F.lit((1 << len(DIMENSIONS)) - 1))
    key = ["order_month", "mask", *DIMENSIONS]
    sums = _widened(both, every, "before", "revenue").groupBy(*key).agg(money("before").alias("before"), money("revenue").alias("revenue"))
    sums = sums.withColumn("change", (F.col("revenue") - F.col("before")).cast("decimal(20,2)"))
    matter = sums.join(months, "order_month").where((F.col("change") != 0) & (F.abs("change") * 100 >= F.col("whole") * MATTERS)).drop("whole")

    mask = F.col("mask")
    wider = F.filter(every, lambda m: (m != mask) & (m.bitwiseAND(mask) == m))
    inner = _widened(matter.withColumn("wider", wider).drop("mask"), F.col("wider"), F.lit(None).cast("decimal(20,2)").alias("before"), F.lit(None).cast("decimal(20,2)").alias("revenue"), F.lit(None).cast("decimal(20,2)").alias("change"), F.col("change").alias("within"))
    own = matter.select(*key, "before", "revenue", "change", F.lit(None).cast("decimal(20,2)").alias("within"))
    found = own.union(inner).groupBy(*key).agg(*(F.max(c).alias(c) for c in ("before", "revenue", "change")), F.max("within").alias("most"), F.min("within").alias("least"))
    share = F.col("change") * CARRIES
    carried = F.when(F.col("change") > 0, F.col("most") * 100 >= share).otherwise(F.col("least") * 100 <= share)
    names = F.filter(F.array(*(F.when(_fixed(mask, k), F.lit(d)) for k, d in enumerate(DIMENSIONS))), lambda n: n.isNotNull())
    return found.where(F.col("change").isNotNull() & ~F.coalesce(carried, F.lit(False))).select(
        "order_month", names.alias("fixed_columns"), "country", "device", "source", "payment_method", F.col("before").alias("revenue_before"), "revenue", "change"
    )


REVENUE_CHANGE_SEGMENTS_SQL = """
WITH monthly AS (
  SELECT date_trunc('month', order_time)::DATE AS m, country, device, payment_method, source, coalesce(sum(total_usd), 0) AS amount
  FROM fact_orders GROUP BY ALL),
totals AS (SELECT m, sum(amount) AS amount FROM monthly GROUP BY m),
moved AS (
  SELECT m, country, device, payment_method, source, 0 AS old, amount AS new FROM monthly
  UNION ALL
  SELECT (m + INTERVAL 1 MONTH)::DATE, country, device, payment_method, source, amount, 0 FROM monthly),
cubed AS (
  SELECT m, country, device, payment_method, source, sum(old) AS old, sum(new) AS new, sum(new) - sum(old) AS change,
         [grouping(country) = 0, grouping(device) = 0, grouping(payment_method) = 0, grouping(source) = 0] AS f
  FROM moved GROUP BY m, CUBE (country, device, payment_method, source)),
matter AS (
  SELECT c.* FROM cubed c JOIN totals t ON t.m = c.m JOIN totals b ON b.m = (c.m - INTERVAL 1 MONTH)::DATE
  WHERE list_contains(c.f, true) AND c.change <> 0 AND abs(c.change) >= 0.02 * b.amount)
SELECT m AS order_month, list_filter([CASE WHEN f[1] THEN 'country' END, CASE WHEN f[2] THEN 'device' END,
         CASE WHEN f[3] THEN 'payment_method' END, CASE WHEN f[4] THEN 'source' END], lambda x: x IS NOT NULL) AS fixed_columns,
       country, device, source, payment_method,
       old::DECIMAL(20,2) AS revenue_before, new::DECIMAL(20,2) AS revenue, change::DECIMAL(20,2) AS change
FROM matter a
WHERE NOT EXISTS (
  SELECT 1 FROM matter b
  WHERE b.m = a.m AND b.f <> a.f AND b.change * a.change > 0 AND abs(b.change) >= 0.9 * abs(a.change)
    AND (NOT a.f[1] OR (b.f[1] AND b.country IS NOT DISTINCT FROM a.country))
    AND (NOT a.f[2] OR (b.f[2] AND b.device IS NOT DISTINCT FROM a.device))
    AND (NOT a.f[3] OR (b.f[3] AND b.payment_method IS NOT DISTINCT FROM a.payment_method))
    AND (NOT a.f[4] OR (b.f[4] AND b.source IS NOT DISTINCT FROM a.source)))
"""
