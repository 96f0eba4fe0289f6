"""Customers who register again with typing errors in their name and email.

Two texts that are one typing error apart (a character lost, added or replaced, or two neighbours
swapped) become equal when one character is left out of each. So registrations and customers meet by
their emails with any one character left out, together with either end of the name, since one error
spares one of the ends. How much each agreement says is learned from the pairs that meet.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.operators.components import materialise

#: Letters at either end of a name, edits told apart, and the least probability of a match.
END, EDITS, LIKELY = 3, 2, 0.5
#: Levels of each comparison: 0, 1, 2 or more edits of name and email; age and country equal or not.
LEVELS = {"name": EDITS + 2, "email": EDITS + 2, "age": 2, "country": 2}


def _profiles(people: DataFrame) -> DataFrame:
    """People with their name and email in lower case and without outer white space, and a hash of both; blank ones are left out."""
    plain = [F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")).alias(c) for c in ("name", "email")]
    known = people.withColumns({f"plain_{c}": p for c, p in zip(("name", "email"), plain, strict=True)}).where("plain_name <> '' AND plain_email <> ''")
    return known.withColumn("profile", F.xxhash64("plain_name", "plain_email"))


def _keys(name: Column, email: Column) -> Column:
    """Hashes by which a profile is found: each end of the name with the email less any one character."""
    size = F.length(email)
    shorter = F.transform(F.sequence(F.lit(0), size), lambda k: F.concat(F.substr(email, F.lit(1), k), F.substr(email, k + 2)))
    ends = [F.substr(name, F.lit(1), F.lit(END)), F.right(name, F.lit(END))]
    return F.array_distinct(F.flatten(F.transform(shorter, lambda s: F.array(*(F.xxhash64(F.lit(k), end, s) for k, end in enumerate(ends))))))


def near_profiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of profiles (``left_profile``, ``right_profile``) that share a key.

    A profile has some fifty keys, so hashes travel in place of texts, and neither side is broadcast
    however small its people look.
    """
    sides = []
    for side, people in (("left", left), ("right", right)):
        own = people.select("profile", "plain_name", "plain_email").distinct()
        sides.append(own.select(F.col("profile").alias(f"{side}_profile"), F.explode(_keys(F.col("plain_name"), F.col("plain_email"))).alias("key")))
    return sides[0].hint("merge").join(sides[1].hint("merge"), "key").drop("key").distinct()


def learn_weights(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance of a match for each pattern of levels (-1: not known), from how often the patterns occur.

    Expectation maximisation, with comparisons independent of one another among matches and among
    others. It begins with pairs whose names are at most two edits apart as likely matches.
    """
    match = np.where(patterns[:, 0] <= EDITS, 0.9, 0.1)
    for _ in range(rounds):
        odds = np.log((match @ counts + 1) / ((1 - match) @ counts + 1)) * np.ones(len(counts))
        for k, levels in enumerate(LEVELS.values()):
            known = patterns[:, k] >= 0
            place = patterns[known, k]
            shares = [np.bincount(place, (w * counts)[known], levels) + 0.5 for w in (match, 1 - match)]
            odds[known] += np.log(shares[0] / shares[0].sum())[place] - np.log(shares[1] / shares[1].sum())[place]
        match = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return match


def match_registrations(registrations: DataFrame, customers: DataFrame) -> DataFrame:
    """Pairs judged to be the same person: ``registration_id``, ``customer_id`` and ``match_probability``.

    Both tables hold ``name``, ``email``, ``age`` and ``country`` beside their id. Case and outer white
    space don't count, and a NULL age or country says nothing. People without a name or an email match
    nobody. Ids are never compared.

    Equal profiles are searched for once, however many people share them. Only the counts of patterns
    of agreement, at most 144, reach the driver.
    """
    left, right = _profiles(registrations), _profiles(customers)
    own = lambda people, side, name: people.select(name, *(F.col(c).alias(f"{side}_{c.removeprefix('plain_')}") for c in ("profile", "plain_name", "plain_email", "age", "country"))).hint("merge")
    near = materialise(near_profiles(left, right))
    pairs = near.join(own(left, "left", "registration_id"), "left_profile").join(own(right, "right", "customer_id"), "right_profile")
    edits = lambda c: F.levenshtein(f"left_{c}", f"right_{c}", EDITS)
    level = lambda c: F.when(edits(c) < 0, EDITS + 1).otherwise(edits(c)).alias(f"{c}_level")
    same = lambda c: F.coalesce((F.col(f"left_{c}") != F.col(f"right_{c}")).cast("int"), F.lit(-1)).alias(f"{c}_level")
    levels = [f"{c}_level" for c in LEVELS]
    pairs = pairs.select("registration_id", "customer_id", level("name"), level("email"), same("age"), same("country"))
    found = pairs.groupBy(*levels).count().collect()
    patterns = np.array([r[:-1] for r in found], int).reshape(-1, len(LEVELS))
    chances = learn_weights(patterns, np.array([r["count"] for r in found], float))
    rows = [(*map(int, p), float(c)) for p, c in zip(patterns, chances, strict=True) if c >= LIKELY]
    weights = registrations.sparkSession.createDataFrame(rows, ", ".join(f"{c} int" for c in levels) + ", match_probability double")
    return pairs.join(F.broadcast(weights), levels).select("registration_id", "customer_id", "match_probability")
