"""String checks, splitting, normalization and null sentinel handling."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import ColumnOrName, as_column

# Null sentinel used in pandas exports.
NULL_TEXT = "<NA>"


def if_matches(text: ColumnOrName, pattern: str, value: Column) -> Column:
    """Return ``value`` if ``text`` fully matches the pattern, otherwise null."""
    return F.when(F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z")), value)


def is_longer_than(text: ColumnOrName, limit: int) -> Column:
    """Check whether the text has more than ``limit`` code points.

    Byte length is checked first because it needs no string scan and rules out nearly every value.
    """
    return F.when(F.octet_length(text) > limit, F.length(text) > limit).otherwise(False)


def has_non_ascii(text: ColumnOrName) -> Column:
    """Check for characters above U+007F, which take more than one byte in UTF-8."""
    return F.octet_length(text) > F.length(text)


def split_element(text: ColumnOrName, separator: str, index: int) -> Column:
    """Split on a literal separator; return element ``index`` (0-based), or null if out of range."""
    return F.get(F.split(text, re.escape(separator), index + 2), index)


def text_after(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the first separator, or null if the separator is absent."""
    position = F.instr(text, separator)
    return F.when(position > 0, F.substr(text, position + len(separator)))


def to_text(value: ColumnOrName, null_text: str = NULL_TEXT) -> Column:
    """Cast to string and replace nulls with ``null_text``, for non-nullable targets."""
    return F.coalesce(as_column(value).cast("string"), F.lit(null_text))


def restore_nulls(text: ColumnOrName, sentinel: str = NULL_TEXT) -> Column:
    """Replace values equal to the sentinel with null; the inverse of :func:`to_text`."""
    return F.nullif(text, F.lit(sentinel))


def normalize_case_and_padding(text: ColumnOrName) -> Column:
    """Lowercase and trim trailing spaces to mimic a case-insensitive, PAD SPACE collation."""
    return F.lower(F.rtrim(text))
