"""Scalar conversions, with ANSI mode on and off."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cartwright.functions import convert


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(request, spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_int_truncates_toward_zero(session):
    values = [" 7 ", "+4", "3.0", "12.7", "-0.5", ".5", "-3.9", "5.", "1e2", "1_000", "0x10", "abc", "", ".",
              "2147483648", "2147483647", None, "  -12  "]
    assert apply(session, convert.to_int, values) == [
        7, 4, 3, 12, 0, 0, -3, 5, None, None, None, None, None, None, None, 2147483647, None, -12]


def test_double(session):
    got = apply(session, convert.to_double, ["1e2", "$5", "1,000", " 2.5 ", "-0.01", None, "ten"])
    assert got == [100.0, None, None, 2.5, -0.01, None, None]
    nan = apply(session, convert.to_double, ["NaN"])[0]
    assert nan != nan


def test_nothing_may_follow_a_number_or_time(session):
    assert apply(session, convert.to_int, ["5\n", "5"]) == [None, 5]
    assert apply(session, convert.to_double, ["5\n", "5d", "5f", "0x1p3", "1e", "5D", ".5e-1"]) == [None] * 6 + [0.05]
    assert apply(session, convert.to_timestamp_ntz, ["2024-01-02T03:04:05\n"]) == [None]
    assert apply(session, convert.to_date_mdy, ["1/2/2024\n"]) == [None]


def test_flag(session):
    assert apply(session, convert.to_flag, ["true", "T", "yes", "Y", "1", " TRUE ", "False", "f", "no", "n", "0",
                                            "2", "on", "1.0", "maybe", None]) == [
        True, True, True, True, True, True, False, False, False, False, False, None, None, None, None, None]


def test_month_first_date(session):
    got = apply(session, convert.to_date_mdy, ["1/5/2024", "01/05/2024", "2024-01-05", "2/30/2024", "1/5/24",
                                               " 1/5/2024", None])
    assert got == [date(2024, 1, 5), date(2024, 1, 5), None, None, None, None, None]


def test_timestamp_is_zone_free_and_strict(session):
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = apply(session, convert.to_timestamp_ntz, [
            "2025-03-09T02:30:00", "2025-01-31 10:00:00", "2025-01-31T10:00:00Z", "2025-01-31T10:00:00.250",
            "2025-01-31", " 2025-01-31T10:00:00 ", "2025-1-3T1:2:3", "2024-02-30T10:00:00", "not a time", None])
    finally:
        session.conf.unset("spark.sql.session.timeZone")
    assert got == [datetime(2025, 3, 9, 2, 30)] + [None] * 9


def test_trims_spaces_only(session):
    assert apply(session, convert.trim_spaces, ["  a b  ", "\ta\t", "   ", "\u00a0x"]) == ["a b", "\ta\t", "", "\u00a0x"]
    assert apply(session, convert.upper_code, [" es "]) == ["ES"]
    assert apply(session, convert.lower_code, [" Mobile\t"]) == ["mobile\t"]


def test_money_rounds_half_up_from_shortest_form(session):
    df = session.createDataFrame([(1.005,), (2.675,), (0.285,), (1e9,), (float("nan"),), (float("inf"),), (None,)],
                                 "v double")
    got = df.select(convert.to_decimal("v").cast("string"), convert.decimal_misfit("v")).collect()
    assert [tuple(r) for r in got] == [
        ("1.01", False), ("2.68", False), ("0.29", False), (None, True), (None, True), (None, True), (None, False)]
