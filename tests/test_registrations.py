"""Matching of registrations with typing errors, over people made up for the test."""

from __future__ import annotations

import random

import pytest
from cartwright.plans.registrations import _profiles, match_registrations, near_profiles

PERSON = "name string, email string, age int, country string, extra string"


def mistyped(text, rng):
    """The text with one made-up typing error."""
    k, letter = rng.randrange(len(text)), rng.choice("abcdefghij")
    swapped = text[:k] + text[k + 1 : k + 2] + text[k] + text[k + 2 :]
    return rng.choice([text[:k] + text[k + 1 :], text[:k] + letter + text[k:], text[:k] + letter + text[k + 1 :], swapped])


@pytest.fixture(scope="module")
def people():
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("bdklmnrst") + rng.choice("aeiouø") for _ in range(n))
    return [(f"{word(2)} {word(3)}", f"{word(2)}.{k}@shop.test", rng.choice([None, 20 + k % 50]), rng.choice(["DE", "FR", None]), "x") for k in range(400)]


def test_mistyped_registrations_find_their_customer(spark, people):
    rng = random.Random(5)
    customers = [(f"c{k}", *p) for k, p in enumerate(people)] + [("blank", " ", "a@b", 1, "DE", "x"), ("none", None, None, None, None, None)]
    again = [(f"r{k}", mistyped(p[0], rng), mistyped(p[1], rng).upper() + "\t", *p[2:]) for k, p in enumerate(people)]
    strangers = [("s1", "someone else", people[0][1], 99, "US", "x"), ("s2", "", "a@b", 1, "DE", "x"), ("s3", None, None, None, None, None)]
    registered = spark.createDataFrame(again + strangers, "registration_id string, " + PERSON)
    known = spark.createDataFrame(customers, "customer_id string, " + PERSON)
    found = match_registrations(registered, known).collect()
    right = [r for r in found if r["registration_id"][1:] == r["customer_id"][1:]]
    assert len(right) >= 0.95 * len(people) and len(right) >= 0.98 * len(found)
    assert not {r["registration_id"] for r in found} & {"s1", "s2", "s3"}
    assert all(0.5 <= r["match_probability"] <= 1 for r in found)
    assert match_registrations(registered.limit(0), known).count() == 0


def test_everyone_who_shares_a_profile_is_found(spark):
    same = spark.createDataFrame([(f"c{k}", "Ann Example", "ann@shop.test", None, None, None) for k in range(30)], "customer_id string, " + PERSON)
    one = spark.createDataFrame([("r", "Ann Exmaple", "an@shop.test", 30, "DE", None)], "registration_id string, " + PERSON)
    assert {r["customer_id"] for r in match_registrations(one, same).collect()} == {f"c{k}" for k in range(30)}


def test_keys_of_few_people_are_not_broadcast(spark, people):
    known = _profiles(spark.createDataFrame([(f"c{k}", *p) for k, p in enumerate(people)], "customer_id string, " + PERSON))
    near = near_profiles(known, known)
    near.collect()
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
