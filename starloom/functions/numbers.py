"""Integer and decimal-comma parsing, and null-aware integer conversions."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import ColumnOrName, as_column, require_converted
from starloom.functions.text import if_matches

AMOUNT = "decimal(18,4)"
TOTAL = "decimal(28,4)"

# Validate with a regex first, since Spark's casts also accept exponents, tabs and non-ASCII digits.
_WHOLE_NUMBER = r" *+[+-]?\d{1,18} *+"
_DECIMAL = r" *+[+-]?(?:\d++[.,]?\d*+|[.,]\d++) *+"


def try_int(text: ColumnOrName) -> Column:
    """Parse a bigint from an optional sign and up to 18 digits, ignoring surrounding spaces."""
    return if_matches(text, _WHOLE_NUMBER, F.trim(text)).try_cast("bigint")


def parse_int(text: ColumnOrName) -> Column:
    """Like :func:`try_int`, but raise an error on malformed input."""
    return require_converted(text, try_int(text), "a whole number")


def try_decimal_comma(text: ColumnOrName, data_type: str = AMOUNT) -> Column:
    """Parse a number with a comma or point as decimal separator, rounding half away from zero.

    Thousands separators and exponents are unsupported, so ``1.234,56`` and ``1e3`` return null.
    """
    normalized = F.replace(text, F.lit(","), F.lit("."))
    return if_matches(text, _DECIMAL, normalized).try_cast(data_type)


def parse_decimal_comma(text: ColumnOrName, data_type: str = AMOUNT) -> Column:
    """Like :func:`try_decimal_comma`, but raise an error on malformed input."""
    return require_converted(text, try_decimal_comma(text, data_type), "a decimal")


def try_exact_int(number: ColumnOrName) -> Column:
    """Cast to bigint if the conversion is lossless; otherwise return null."""
    number = as_column(number)
    integer = number.try_cast("bigint")
    # Without the range check, the double 2**63 would be accepted as the maximum bigint.
    return F.when((integer == number) & (number < Decimal(2**63)), integer)


def to_int_nullable(number: ColumnOrName) -> Column:
    """Cast to bigint, returning null for null or NaN and raising an error on fractional values."""
    cleaned = _nan_to_null(number)
    return require_converted(
        cleaned.cast("string"), try_exact_int(cleaned), "an integer"
    )


def to_int_strict(number: ColumnOrName) -> Column:
    """As :func:`to_int_nullable`, but a missing value is an error too."""
    return F.coalesce(
        to_int_nullable(number), F.raise_error("missing value in an integer column")
    )


def fill_null_int(number: ColumnOrName, default: int = 0) -> Column:
    """Truncate toward zero, replacing null and NaN with ``default``."""
    return F.coalesce(_nan_to_null(number).cast("bigint"), F.lit(default))


def total(amount: ColumnOrName) -> Column:
    """Aggregate a decimal column to its exact sum, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null on division by zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def _nan_to_null(number: ColumnOrName) -> Column:
    return F.when(~F.isnan(number), as_column(number))
