"""Strict parsers for string columns. Malformed values are parsed as null.

Spark's casts accept more than the feeds allow ('2021-1-5', '1e3') and are slow to reject a
value, so each parser validates the format with a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, as_column

# Placeholder strings that represent a missing value.
NULL_TEXT = "null"
BLANK_TEXTS = ("", NULL_TEXT)

# Patterns stripped from a measurement to extract its numeric value.
DISTANCE_UNITS = "[a-zA-Z]+"
DURATION_UNITS = "[^0-9]+"

# Accepted formats. Year 0000 is not a valid calendar year.
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
_INTEGER = "[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the value is exactly '' or 'null'. Returns null for null input."""
    return as_column(text).isin(*BLANK_TEXTS)


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace the strings '' and 'null' with null."""
    return F.when(~is_blank(text), as_column(text))


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer as `data_type`, returning null on overflow."""
    return _cast_if_matches(text, _INTEGER, data_type)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd string as a date."""
    return _cast_if_matches(text, _DATE, "date")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss string as a `timestamp_ntz`."""
    return _cast_if_matches(text, _TIMESTAMP, "timestamp_ntz")


def parse_km(text: ColumnOrName) -> Column:
    """Parse a distance such as '5.5km' or '7 KM' as decimal(12,2). '3,5 km' yields null."""
    # Fast path: one regex match handles the common case of a number with an optional unit suffix.
    leading_number = F.regexp_substr(text, F.lit(rf"\A{_DECIMAL}(?=[a-zA-Z ]*+\z)"))
    stripped = F.trim(F.regexp_replace(text, DISTANCE_UNITS, ""))
    fallback_number = F.regexp_substr(stripped, F.lit(rf"\A{_DECIMAL}\z"))
    return F.coalesce(leading_number, fallback_number).try_cast("decimal(12,2)")


def parse_minutes(text: ColumnOrName) -> Column:
    """Parse a duration by stripping non-digits: '24 mins' yields 24, and '8.5 mins' yields 85."""
    digits = F.regexp_replace(text, DURATION_UNITS, "")
    return F.nullif(digits, F.lit("")).try_cast("bigint")
