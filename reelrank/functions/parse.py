"""Column expressions that turn raw landing text into typed values.

Landing lines are read with every field as text.  User ids and ratings are
then parsed with strict rules so that malformed text becomes null instead of
failing the job (Spark 4 runs with ANSI casts, which raise on bad text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed from both ends before parsing: space, tab,
# line feed, carriage return, form feed and vertical tab.
ASCII_WHITESPACE = " \t\n\r\f\v"

# A plain decimal number: optional sign, digits, optional point and digits.
# \z anchors at the very end (Java's $ would accept a trailing line break).
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A plain decimal whose fractional digits, if any, are all zero.
WHOLE_DECIMAL = r"^[+-]?[0-9]+(\.0+)?\z"

# Ratings accepted by validation, inclusive (half-star scale).
MIN_RATING = 0.5
MAX_RATING = 5.0


def ascii_trim(col: Column | str) -> Column:
    """Trim ASCII white space at both ends, keeping null as null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(ASCII_WHITESPACE))


def parse_user_id(col: Column | str) -> Column:
    """Parse a user reference into a non-negative bigint, or null.

    Accepts plain whole decimals such as ``17``, ``0017``, ``+17`` or
    ``17.0`` after trimming; anything else (``u17``, ``17,5``, words, empty
    text, negative or over 2^63-1 values) yields null.
    """
    text = ascii_trim(col)
    digits = F.regexp_extract(text, r"^[+-]?([0-9]+)", 1)
    value = digits.try_cast("bigint")
    negative = text.startswith("-")
    ok = text.rlike(WHOLE_DECIMAL) & value.isNotNull() & (~negative | (value == 0))
    return F.when(ok, value).cast("bigint")


def parse_rating(col: Column | str) -> Column:
    """Parse star text into a double, or null when it is not a plain decimal.

    Out-of-range numbers (``10``, ``-1``) are kept; validation is separate.
    """
    text = ascii_trim(col)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double")).cast("double")


def rating_in_range(col: Column | str) -> Column:
    """True when a parsed rating lies on the accepted star scale."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(MIN_RATING), F.lit(MAX_RATING))
