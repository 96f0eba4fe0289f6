"""Column conversions used by the curation jobs.

Every function takes and returns a ``Column`` built from Spark's own
expressions, so conversions run inside whole-stage code generation and never
leave the JVM. None of them throws on dirty input, whatever the session's ANSI
setting: bad values become NULL, and the keep rules of the jobs decide what to
do with a NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All patterns end in \z: $ would also accept a line feed after the value.
# Text that may become an int: outer spaces, a sign, digits, an optional
# fraction. At least one digit must appear on either side of the point.
INT_SHAPE = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"
# Keeps the sign and the whole part, drops the fraction (truncation toward
# zero). The literal 0 keeps an empty whole part ('.5', '-.5') a number.
INT_WHOLE_PART = r"^ *([+-]?)([0-9]*)(\.[0-9]*)? *\z"
INT_WHOLE_REPLACEMENT = r"$1\0$2"

# Text that may become a double: outer spaces or tabs, a decimal with an
# optional exponent, NaN or an infinity. A cast alone also takes '5d' and '0x1p3'.
DOUBLE_SHAPE = r"^[ \t]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t]*\z"

# The only timestamp layout the raw extracts are meant to hold.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Month-first dates with a four digit year, one or two digit month and day.
DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_FORMAT = "M/d/yyyy"

# Spellings accepted for the marketing opt-in flag, compared after trimming
# spaces and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

MONEY_TYPE = "decimal(10,2)"
PERCENT_TYPE = "decimal(5,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip outer U+0020 spaces only; tabs and other white space stay."""
    return F.trim(_col(c))


def upper_code(c: Column | str) -> Column:
    """Normalise a coded value such as a country to trimmed upper case."""
    return F.upper(F.trim(_col(c)))


def lower_code(c: Column | str) -> Column:
    """Normalise a coded value such as a device to trimmed lower case."""
    return F.lower(F.trim(_col(c)))


def to_int(c: Column | str) -> Column:
    """Text to int, dropping any fraction toward zero ('12.7' -> 12, '-0.5' -> 0).

    Anything else, including exponents and values beyond the int range,
    becomes NULL.
    """
    c = _col(c)
    whole = F.regexp_replace(c, INT_WHOLE_PART, INT_WHOLE_REPLACEMENT)
    return F.when(c.rlike(INT_SHAPE), whole.try_cast("int"))


def to_double(c: Column | str) -> Column:
    """Text to double: decimals, exponents, NaN and infinities parse; '$5' and '1,000' do not."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_SHAPE), c.try_cast("double"))


def to_flag(c: Column | str) -> Column:
    """Text to boolean from the accepted yes/no spellings, else NULL."""
    word = F.lower(F.trim(_col(c)))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def to_date_mdy(c: Column | str) -> Column:
    """Text in M/d/yyyy to a date; impossible calendar dates become NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, DATE_FORMAT))


def to_timestamp_ntz(c: Column | str) -> Column:
    """Text in yyyy-MM-dd'T'HH:mm:ss to a zone-free timestamp, kept as written.

    The time is never shifted by the session time zone, so the calendar day of
    an order is the day written in the extract.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))


def is_nonfinite(c: Column | str) -> Column:
    """True for NaN and the infinities."""
    c = _col(c)
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def to_decimal(c: Column | str, dtype: str = MONEY_TYPE) -> Column:
    """A number to a fixed-point decimal, rounding half up from the shortest decimal form.

    NULL when the value is NaN, infinite or too large; ``decimal_misfit``
    tells such values apart from a NULL input.
    """
    return _col(c).try_cast(dtype)


def decimal_misfit(c: Column | str, dtype: str = MONEY_TYPE) -> Column:
    """True when a non-NULL number cannot be stored in ``dtype``."""
    c = _col(c)
    return c.isNotNull() & to_decimal(c, dtype).isNull()


def calendar_month(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")
