"""Accounts linked by shared email addresses, against a row-by-row grouping."""

from __future__ import annotations

from cartwright import jobs
from cartwright.plans.customers import linked_customer_accounts


def groups_of(rows):
    group = {i: {i} for i, _ in rows if i is not None}
    owner = {}
    for i, email in rows:
        key = (email or "").strip().lower()
        if i is None or not key:
            continue
        other = owner.setdefault(key, i)
        if group[i] is not group[other]:
            merged = group[i] | group[other]
            for member in merged:
                group[member] = merged
    return {(i, min(g), len(g)) for i, g in group.items()}


def test_chains_and_accounts_without_links(spark):
    # Made-up accounts: a chain over three addresses, blanks, a repeated row and a missing id.
    chain = [(f"{k}", f"user{k + d}@example.com") for k in range(30, 60) for d in (0, 1)]
    rows = [*chain, ("7", " Shared@example.com"), ("07", "shared@EXAMPLE.com\t"), ("8", " "), ("9", ""), ("10", None), ("10", None), (None, "user31@example.com")]
    got = linked_customer_accounts(spark.createDataFrame(rows, "customer_id string, email string")).collect()
    assert sorted(map(tuple, got)) == sorted(groups_of(rows))


def test_exports_match_row_by_row_grouping(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/raw_customer_extracts.parquet").select("customer_id", "email").collect()
    got = [tuple(r) for r in jobs.linked_customer_accounts(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == groups_of(rows)


def test_no_exports(spark):
    assert linked_customer_accounts(spark.createDataFrame([], "customer_id string, email string")).count() == 0
