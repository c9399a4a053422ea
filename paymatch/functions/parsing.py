"""Strict parsers for the text values the feeds deliver.

Every parser returns NULL for text it does not accept instead of failing, so
one dirty cell never stops a job.  All of them are built-in expressions and
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amount text: optional '-', digits, optionally '.' with one or two digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# Plain decimal text: optional '-', digits, optional fraction of any length.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Surrounding white space.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"

AMOUNT_TYPE = "decimal(18,2)"

# Stands for a missing retrieval reference number on many unrelated rows.
PLACEHOLDER_RRN = "000000000000"


def _c(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def amount(column: Column | str) -> Column:
    """Parse an amount as decimal(18,2); NULL unless it matches AMOUNT_PATTERN."""
    c = _c(column)
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast(AMOUNT_TYPE))


def plain_decimal(column: Column | str, data_type: str = AMOUNT_TYPE) -> Column:
    """Parse a plain decimal (no exponent, no grouping) into ``data_type``."""
    c = _c(column)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast(data_type))


def compact_date(column: Column | str) -> Column:
    """YYYYMMDD text -> DATE when it is a real calendar date, else NULL."""
    c = _c(column)
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))


def iso_date(column: Column | str) -> Column:
    """YYYY-MM-DD text -> DATE when it is a real calendar date, else NULL."""
    c = _c(column)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(c, "yyyy-MM-dd"))


def seconds_of_day(column: Column | str) -> Column:
    """HHMMSS text -> seconds since midnight when valid (hour below 24)."""
    c = _c(column)
    h = F.substring(c, 1, 2).cast("int")
    m = F.substring(c, 3, 2).cast("int")
    s = F.substring(c, 5, 2).cast("int")
    ok = c.rlike(r"^[0-9]{6}\z") & (h < 24) & (m < 60) & (s < 60)
    return F.when(ok, h * 3600 + m * 60 + s)


def event_time(date_column: Column | str = "gateway_local_date",
               time_column: Column | str = "gateway_local_time") -> Column:
    """Gateway local date and time as a UTC timestamp; NULL if either is invalid."""
    d = compact_date(date_column)
    s = seconds_of_day(time_column)
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * 86400 + s)


def strip_space(column: Column | str) -> Column:
    """Remove surrounding white space (any kind, not only blanks)."""
    return F.regexp_replace(_c(column), EDGE_SPACE_PATTERN, "")


def card_ending(column: Column | str) -> Column:
    """The last four characters of a card number; NULL for shorter ones."""
    c = _c(column)
    return F.when(F.length(c) >= 4, F.substring(c, -4, 4))


def is_blank(column: Column | str) -> Column:
    """True for NULL or text made only of white space."""
    c = _c(column)
    return c.isNull() | c.rlike(r"^\s*$")


def valid_rrn(column: Column | str) -> Column:
    """Exactly 12 digits and not the all-zero placeholder."""
    c = _c(column)
    return F.coalesce(c.rlike(r"^[0-9]{12}\z") & (c != PLACEHOLDER_RRN), F.lit(False))
