"""Credit for orders against a plain walk over every customer's path."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from cartwright import jobs
from cartwright.plans.attribution import order_credit
from cartwright.plans.star import Star


def plain_credit(orders, sessions):
    """Paths built order by order; the chance of an order found by letting all visitors move until none is left."""
    by_customer, steps = defaultdict(lambda: ([], [])), Counter()
    for customer, order, at in orders:
        by_customer[customer][0].append((at, order))
    for customer, session, source, at in sessions:
        by_customer[customer][1].append((at, session, source))
    reached = 0
    for placed, visits in by_customer.values():
        paths = defaultdict(list)
        for at, _, source in sorted(visits, key=lambda v: v[:2]):
            paths[min((o for o in placed if o[0] >= at), default=None)].append(source)
        for order, path in paths.items():
            reached += order is not None
            walk = ["START", *((s,) for s in path), "ORDER" if order else "EXIT"]
            steps.update(zip(walk, walk[1:], strict=False))
    out = Counter()
    for (a, _), n in steps.items():
        out[a] += n

    def chance(removed=None):
        here, done = {"START": 1.0}, 0.0
        while sum(here.values()) > 1e-13:
            there = defaultdict(float)
            for (a, b), n in steps.items():
                if a in here and b != removed:
                    there[b] += here[a] * n / out[a]
            done += there.pop("ORDER", 0.0)
            there.pop("EXIT", None)
            here = there
        return done

    sources, whole = {s for _, _, s, _ in sessions}, chance()
    effect = {s: 1 - chance((s,)) / whole if whole else 0.0 for s in sources}
    total = sum(effect.values())
    return {s: (e, e / total * reached if total else 0.0) for s, e in effect.items()}, reached


def check(got, orders, sessions):
    want, reached = plain_credit(orders, sessions)
    assert set(got) == set(want)
    for source, values in want.items():
        assert got[source] == pytest.approx(values, abs=1e-6)
    assert sum(c for _, c in got.values()) == pytest.approx(reached, abs=1e-6)


def test_credit_of_loaded_orders(spark, odd):
    star = Star.from_raw(spark, odd)
    orders = star.table("fact_orders", "customer_id", "order_id", "order_time").collect()
    sessions = star.table("fact_sessions", "customer_id", "session_id", "source", "start_time").select("customer_id", "session_id", "source", "start_time").collect()
    check({r[0]: tuple(r[1:]) for r in jobs.order_credit_by_source(spark, odd).collect()}, map(tuple, orders), [*map(tuple, sessions)])


@pytest.mark.parametrize("with_orders", [True, False])
def test_credit_with_ties(spark, with_orders):
    at = lambda minutes: datetime(2024, 5, 1) + timedelta(minutes=minutes)
    sessions = [("a", "1", "email", at(0)), ("a", "2", None, at(0)), ("a", "3", "paid", at(50)), ("a", "4", "paid", at(300)), ("b", "5", "email", at(9)), ("b", "6", "paid", at(9)), ("c", "7", "direct", at(1))]
    orders = [("a", "y", at(50)), ("a", "x", at(50)), ("b", "z", at(70)), ("d", "w", at(5))] if with_orders else []
    got = order_credit(
        spark.createDataFrame(orders, "customer_id string, order_id string, order_time timestamp_ntz"),
        spark.createDataFrame(sessions, "customer_id string, session_id string, source string, start_time timestamp_ntz"),
    )
    check({r[0]: tuple(r[1:]) for r in got.collect()}, orders, sessions)
