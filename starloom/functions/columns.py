"""Shared helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Parsers = Mapping[str, Callable[[ColumnOrName], Column]]


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Escape a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )


def first_matching_label_guarded(
    conditions: Mapping[str, Column], only_if: Column
) -> Column:
    """Like :func:`first_matching_label`, but evaluated only where ``only_if`` is true.

    Intended for dozens of conditions that apply to few rows. Whole-stage codegen would fuse the
    branches with the scan into one method too large for the JVM to compile efficiently.
    ``array_compact`` keeps them out of the generated code.
    """
    labels = F.array(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )
    return F.when(only_if, F.get(F.array_compact(labels), 0))


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    args = [arg for name, value in fields.items() for arg in (F.lit(name), value)]
    return F.named_struct(*args)


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 64-bit row hash. Null flags are included because Spark's hashes skip nulls."""
    values = ", ".join(f"{name}, isnull({name})" for name in map(quoted, columns))
    return F.expr(f"xxhash64({values})")


def require_converted(text: ColumnOrName, converted: Column, expected: str) -> Column:
    """Return ``converted``, raising an error quoting any non-null input that converted to null."""
    message = F.concat(F.lit(f"not {expected}: "), text)
    return F.coalesce(converted, F.when(F.isnotnull(text), F.raise_error(message)))
