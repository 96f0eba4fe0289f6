"""Scalar column functions: text normalisation and dirt-tolerant type conversions."""

from cartwright.functions.convert import (
    calendar_month,
    decimal_misfit,
    is_nonfinite,
    lower_code,
    to_date_mdy,
    to_decimal,
    to_double,
    to_flag,
    to_int,
    to_timestamp_ntz,
    trim_spaces,
    upper_code,
)

__all__ = [
    "calendar_month",
    "decimal_misfit",
    "is_nonfinite",
    "lower_code",
    "to_date_mdy",
    "to_decimal",
    "to_double",
    "to_flag",
    "to_int",
    "to_timestamp_ntz",
    "trim_spaces",
    "upper_code",
]
