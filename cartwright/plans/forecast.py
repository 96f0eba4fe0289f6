"""Weekly demand forecasts for every product of the catalogue.

Exponential smoothing weighs a week's sales by how long ago they were, so the level of a product is a
weighted sum of its weekly units. Weeks without sales add nothing to it, which is why no calendar has to
be filled in and no product's history has to pass through one task row by row. Each product gets the
smoothing that would have foretold its latest weeks best.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shares that the newest week may have in the level, weeks of the backtest, and weeks to forecast.
SMOOTHING, TESTED_WEEKS, AHEAD = (0.05, 0.1, 0.2, 0.4), 12, 4
_MONDAY = date(1970, 1, 5)


def _week(day: Column) -> Column:
    """Number of the week of a date; weeks begin on Monday."""
    return F.floor(F.date_diff(day, F.lit(_MONDAY)) / 7).cast("int")


def weekly_units(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units sold per product and week, for weeks with sales."""
    lines = items.where("quantity > 0").groupBy("order_id", "product_id").agg(F.sum("quantity").alias("quantity"))
    sold = lines.join(orders.select("order_id", _week(F.col("order_time").cast("date")).alias("week")), "order_id")
    return sold.groupBy("product_id", "week").agg(F.sum("quantity").alias("units"))


def last_whole_week(orders: DataFrame) -> int | None:
    """The last week whose Sunday the orders reach; None without orders."""
    last = orders.agg(F.max(F.col("order_time").cast("date")).alias("day")).select(_week(F.date_add("day", 1)) - 1).first()
    return last[0]


def levels(weekly: DataFrame, last: int) -> DataFrame:
    """Per product and week from ``TESTED_WEEKS`` before ``last`` on: its smoothed levels, its units and those of the next week.

    A level is the mean of all weeks since the product's first sale, in which each week counts less by
    a fixed share than the one after it.
    """
    first = F.greatest(F.col("week") - 1, F.lit(last - TESTED_WEEKS))
    seen = weekly.where(F.col("week") <= last).withColumn("origin", F.explode(F.when(first <= last, F.sequence(first, F.lit(last)))))
    age = F.col("origin") - F.col("week")
    past = F.when(age >= 0, F.col("units"))
    weeks = F.max(F.when(age >= 0, age)) + 1
    smoothed = [F.sum(past * F.pow(F.lit(1 - a), age)) * a / (1 - F.pow(F.lit(1 - a), weeks)) for a in SMOOTHING]
    own = [F.coalesce(F.sum(F.when(age == k, F.col("units"))), F.lit(0)) for k in (0, -1)]
    return seen.groupBy("product_id", "origin").agg(F.array(*(F.coalesce(s, F.lit(0.0)) for s in smoothed)).alias("levels"), own[0].alias("units"), own[1].alias("next_units"))


def demand_forecast(orders: DataFrame, items: DataFrame, products: DataFrame, last: int | None = None) -> DataFrame:
    """Units that each product will sell in each of the four weeks after the last whole one (or week number ``last``).

    ``orders`` and ``items`` are loaded orders and lines, ``products`` the product dimension. Returns
    ``product_id``, ``week_start`` (a Monday), ``forecast_units``, and how far off the forecast
    (``typical_error``) and the last week's units (``last_week_error``) were on average when the latest
    weeks were foretold one by one. A product that never sold is forecast at 0, with errors unknown.
    """
    last = last_whole_week(orders) if last is None else last
    known = products.select("product_id").distinct()
    if last is None:
        last = 0
    found = levels(weekly_units(orders, items), last)
    tested = F.col("origin") < last
    errors = F.array(*(F.avg(F.when(tested, F.abs(F.col("levels")[k] - F.col("next_units")))) for k in range(len(SMOOTHING))))
    squares = F.array(*(F.coalesce(F.avg(F.when(tested, F.pow(F.col("levels")[k] - F.col("next_units"), 2))), F.lit(0.0)) for k in range(len(SMOOTHING))))
    chosen = found.groupBy("product_id").agg(
        F.max(F.when(F.col("origin") == last, F.col("levels"))).alias("levels"), errors.alias("errors"), squares.alias("squares"),
        F.avg(F.when(tested, F.abs(F.col("units") - F.col("next_units")))).alias("last_week_error"),
    )
    best = (F.array_position("squares", F.array_min("squares")) - 1).cast("int")
    chosen = chosen.select("product_id", F.col("levels")[best].alias("level"), F.col("errors")[best].alias("typical_error"), "last_week_error")
    start = F.explode(F.array(*(F.lit(_MONDAY + timedelta(weeks=last + k)) for k in range(1, AHEAD + 1))))
    return known.join(chosen, "product_id", "left").select(
        "product_id", start.alias("week_start"), F.round(F.coalesce("level", F.lit(0.0)), 3).alias("forecast_units"), "typical_error", "last_week_error"
    )
