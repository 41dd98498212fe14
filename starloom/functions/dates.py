"""Expressions for parsing source date formats, building date keys and handling UTC timestamps.

All are independent of the session time zone and time parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import (
    ColumnOrName,
    as_column,
    require_converted,
    record,
)
from starloom.functions.text import if_matches

_YEAR = r"(?!0000)\d{4}"
_SLASH_DATE = rf"\d\d?/\d\d?/{_YEAR}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO = rf"{_ISO_DATE}(?:[ T]{_TIME})?"
_ISO_TIMESTAMP = rf"{_ISO_DATE}T{_TIME}(?:\.\d++)?(?:Z|[+-]\d\d(?::?\d\d)?)"
_MILLISECONDS_PER_DAY = 86_400_000


def try_day_first(text: ColumnOrName) -> Column:
    """Parse a ``day/month/year`` date, allowing single-digit days and months."""
    day, month, year = _split_slash_date(text)
    return if_matches(text, _SLASH_DATE, F.concat_ws("-", year, month, day)).try_cast(
        "date"
    )


def parse_day_first(text: ColumnOrName) -> Column:
    """Like :func:`try_day_first`, but raise an error on malformed input."""
    return require_converted(text, try_day_first(text), "a day-first date")


def try_month_first(text: ColumnOrName) -> Column:
    """Parse a ``month/day/year`` date, allowing single-digit days and months."""
    month, day, year = _split_slash_date(text)
    return if_matches(text, _SLASH_DATE, F.concat_ws("-", year, month, day)).try_cast(
        "date"
    )


def try_iso_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date. A valid trailing time is accepted and discarded."""
    return if_matches(text, _ISO, as_column(text)).try_cast("date")


def try_default_date(text: ColumnOrName) -> Column:
    """Parse a date using common format inference: ISO, then month first, then day first.

    As a result, ``01/03/2017`` is 3 January while ``13/03/2017`` is 13 March.
    """
    return F.coalesce(try_iso_date(text), try_month_first(text), try_day_first(text))


def try_default_datetime(text: ColumnOrName) -> Column:
    """Like :func:`try_default_date`, but return a ``timestamp_ntz`` that preserves the time."""
    iso_timestamp = if_matches(text, _ISO, as_column(text)).try_cast("timestamp_ntz")
    return F.coalesce(iso_timestamp, try_default_date(text).cast("timestamp_ntz"))


def parse_default_datetime(text: ColumnOrName) -> Column:
    """Like :func:`try_default_datetime`, but raise an error on malformed input."""
    return require_converted(text, try_default_datetime(text), "a date")


def try_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with seconds and ``Z`` or an offset; truncate to milliseconds."""
    truncated = F.regexp_replace(text, r"(\.\d{3})\d+", "$1")
    return if_matches(text, _ISO_TIMESTAMP, truncated).try_cast("timestamp")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_millis(timestamp) / _MILLISECONDS_PER_DAY)
    )


def date_parts(date: ColumnOrName) -> Column:
    """Split a date into a struct of ``day``, ``month`` and ``year``."""
    return record(day=F.dayofmonth(date), month=F.month(date), year=F.year(date))


def date_key(date: ColumnOrName) -> Column:
    """Convert a date to a ``yyyymmdd`` integer key."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def month_number(date: ColumnOrName) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Return the first day of the month identified by a :func:`month_number` value."""
    month_index = as_column(month_index)
    return F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))


def _split_slash_date(text: ColumnOrName) -> tuple[Column, Column, Column]:
    middle = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    return F.substring_index(text, "/", 1), middle, F.substring_index(text, "/", -1)
