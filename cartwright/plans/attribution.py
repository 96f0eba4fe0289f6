"""Credit for orders, shared among the traffic sources whose sessions led to them.

Each customer's sessions and orders make one timeline. From any entry to the next there is one step:
from START to the first source after an order, from source to source, and from the last source to ORDER
or, if nothing was ordered any more, to EXIT. The steps of all customers are the transitions of a
Markov chain, and a source is worth the share of orders that would be lost if its visitors left.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.operators.sequence import epoch_seconds

BUCKET_SECONDS = 3600


def source_steps(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """How often each step occurs: ``from_session`` and ``from_source``, ``to_kind`` (session, order or exit) and ``to_source``.

    Neighbours are found within each hour of a customer, and across hours from one row per customer and
    hour, so a customer with very many sessions or orders is spread over tasks. A session that starts
    at the time of an order led to it.
    """
    entry = lambda kind, at, name, source: F.struct(F.col(at).alias("at"), F.lit(kind).alias("kind"), F.col(name).alias("name"), source.alias("source"))
    rows = sessions.select("customer_id", entry(0, "start_time", "session_id", F.col("source")).alias("entry"))
    rows = rows.unionByName(orders.select("customer_id", entry(1, "order_time", "order_id", F.lit(None).cast("string")).alias("entry")))
    rows = rows.where("customer_id IS NOT NULL").withColumn("hour", F.floor(epoch_seconds(F.col("entry.at")) / BUCKET_SECONDS))
    within = Window.partitionBy("customer_id", "hour").orderBy("entry.at", "entry.kind", "entry.name")
    near = rows.select("customer_id", "entry", F.lead("entry").over(within).alias("next")).where("next IS NOT NULL").select("entry", "next")
    hours = rows.groupBy("customer_id", "hour").agg(F.min("entry").alias("first"), F.max("entry").alias("last"))
    across = Window.partitionBy("customer_id").orderBy("hour")
    far = hours.select(F.col("last").alias("entry"), F.lead("first").over(across).alias("next"))
    begin = hours.groupBy("customer_id").agg(F.min("first").alias("next")).select(F.lit(None).cast(hours.schema["first"].dataType).alias("entry"), "next")
    steps = near.unionByName(far).unionByName(begin)
    session = F.coalesce(F.col("entry.kind") == 0, F.lit(False))
    steps = steps.select(
        session.alias("from_session"), F.when(session, F.col("entry.source")).alias("from_source"),
        F.when(F.col("next.kind") == 0, "session").when(F.col("next.kind") == 1, "order").otherwise("exit").alias("to_kind"),
        F.col("next.source").alias("to_source"),
    )
    return steps.where("from_session OR to_kind = 'session'").groupBy(*steps.columns).agg(F.count("*").alias("steps"))


def removal_effects(starts: np.ndarray, moves: np.ndarray, ordered: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Share of orders lost without each source, from the steps that start at it, move between sources and end at it."""
    total = moves.sum(axis=1) + ordered + left
    chance, order = moves / total[:, None], ordered / total
    reach = lambda without: float(starts @ _reaching(chance, order, without))
    whole = reach(None)
    return np.array([1 - reach(k) / whole if whole else 0.0 for k in range(len(starts))])


def _reaching(chance: np.ndarray, order: np.ndarray, without: int | None) -> np.ndarray:
    chance, order = chance.copy(), order.copy()
    if without is not None:
        chance[without], order[without] = 0, 0
    return np.linalg.solve(np.eye(len(order)) - chance, order)


def order_credit(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per traffic source (NULL is one): its ``removal_effect`` and the orders credited to it.

    Credits add up to the orders that any session led to. Only step counts, one for each two sources,
    reach the driver.
    """
    found = source_steps(orders, sessions).collect()
    names = [r[0] for r in sessions.where("customer_id IS NOT NULL").select("source").distinct().collect()]
    place = {name: k for k, name in enumerate(names)}
    starts, moves, ordered, left = np.zeros(len(names)), np.zeros((len(names), len(names))), np.zeros(len(names)), np.zeros(len(names))
    for r in found:
        if not r["from_session"]:
            starts[place[r["to_source"]]] += r["steps"]
        elif r["to_kind"] == "session":
            moves[place[r["from_source"]], place[r["to_source"]]] += r["steps"]
        else:
            (ordered if r["to_kind"] == "order" else left)[place[r["from_source"]]] += r["steps"]
    effects = removal_effects(starts, moves, ordered, left) if names else np.zeros(0)
    credits = effects / (effects.sum() or 1) * ordered.sum()
    rows = [(name, float(e), float(c)) for name, e, c in zip(names, effects, credits, strict=True)]
    return orders.sparkSession.createDataFrame(rows, "source string, removal_effect double, credited_orders double")
