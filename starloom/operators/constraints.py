"""Database-style constraint checks, implemented as queries that return violations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import Parsers, any_of, first_matching_label, quoted
from starloom.functions.text import has_non_ascii, is_longer_than
from starloom.operators.reshape import unpivot_cases, union_all

# Maximum length of a warehouse string column, in characters.
TEXT_LIMIT = 255


@dataclass(frozen=True)
class Constraints:
    """Not-null, unique key and maximum length constraints for a table."""

    required: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    limited: tuple[str, ...] = ()


class ConstraintError(ValueError):
    """Raised when rows violate a constraint. The target table is left unchanged."""


def row_rules(constraints: Constraints) -> dict[str, Column]:
    """Map each row-level rule name to a condition that is true when the rule is violated."""
    missing = {
        f"missing {name}": f"{quoted(name)} IS NULL" for name in constraints.required
    }
    too_long = {
        f"{name} over {TEXT_LIMIT} characters": f"length({quoted(name)}) > {TEXT_LIMIT}"
        for name in constraints.limited
    }
    return {rule: F.expr(condition) for rule, condition in (missing | too_long).items()}


def first_violated_row_rule(constraints: Constraints) -> Column:
    """Return the name of the first rule in :func:`row_rules` that a row violates, or null."""
    rules = row_rules(constraints)
    return first_matching_label(rules) if rules else F.lit(None).cast("string")


def count_rule_violations(
    df: DataFrame, rule: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per non-null ``rule``, returning ``(*by, rule, violations)``."""
    labelled = df.select(*by, rule.alias("rule")).where("rule IS NOT NULL")
    return labelled.groupBy(*by, "rule").agg(F.count("*").alias("violations"))


def count_unique_key_violations(
    df: DataFrame, key: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the values of ``key`` that have duplicates, returning ``(*by, rule, violations)``."""
    duplicates = duplicate_keys(df.dropna(subset=list(key)), [*by, *key])
    return count_rule_violations(duplicates, F.lit(unique_key_rule_name(key)), by)


def unique_key_rule_name(key: Sequence[str]) -> str:
    """Return the rule name used to report a unique key violation."""
    return f"repeated ({', '.join(key)})"


def audit(df: DataFrame, constraints: Constraints, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, rule, violations)`` for each violated constraint in each group."""
    row_violations = count_rule_violations(df, first_violated_row_rule(constraints), by)
    return union_all(
        [
            row_violations,
            *[count_unique_key_violations(df, key, by) for key in constraints.unique],
        ]
    )


def enforce(violations: DataFrame, table: str) -> None:
    """Raise :class:`ConstraintError` if an audit reported any violations."""
    messages = sorted(f"{row.rule} ({row.violations})" for row in violations.collect())
    if messages:
        raise ConstraintError(f"{table}: {'; '.join(messages)}")


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(*keys, row_count)`` for each duplicate key. Nulls are grouped together."""
    return key_counts(df, keys).where("row_count > 1")


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(*keys, row_count)`` for each key. Nulls are grouped together."""
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def null_violations(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, column_name, row_count, null_count)`` per column, using one aggregation."""
    null_counts = F.array(*[F.count_if(F.isnull(name)) for name in columns])
    counts = df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.map_from_arrays(F.lit(list(columns)), null_counts).alias("nulls"),
    )
    counts = counts.select("*", F.explode("nulls").alias("column_name", "null_count"))
    return counts.select(*by, "column_name", "row_count", "null_count")


def foreign_key_violations(
    child: DataFrame,
    parent: DataFrame,
    on: Mapping[str, str],
    by: Sequence[str] = (),
    extra_condition: str = "true",
) -> DataFrame:
    """Return ``(*by, *on, row_count)`` for orphaned foreign keys. Nulls are not checked.

    ``on`` maps child columns to parent columns. The SQL predicate ``extra_condition`` restricts
    which parent rows match, and may use the aliases ``child`` and ``parent``. Keys are aggregated
    before the join, so a skewed key is looked up only once.
    """
    child_keys = key_counts(child.dropna(subset=list(on)), [*by, *on])
    key_conditions = [
        f"child.{column} = parent.{target}" for column, target in on.items()
    ]
    join_conditions = [
        F.expr(condition) for condition in (*key_conditions, extra_condition)
    ]
    return child_keys.alias("child").join(
        parent.alias("parent"), join_conditions, "left_anti"
    )


def conversion_failures(
    df: DataFrame, parsers: Parsers, keep: Sequence[str]
) -> DataFrame:
    """Return ``(*keep, column_name, raw_value)`` for each non-null string that parses to null."""
    failed = {
        name: F.when(F.isnull(parse(name)), F.col(name))
        for name, parse in parsers.items()
    }
    return _findings_per_column(df, failed, keep, "raw_value")


def length_violations(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str], limit: int = TEXT_LIMIT
) -> DataFrame:
    """Return ``(*keep, column_name, value_length)`` for each string over ``limit`` code points."""
    lengths = {
        name: F.when(is_longer_than(name, limit), F.length(name)) for name in columns
    }
    return _findings_per_column(df, lengths, keep, "value_length")


def text_mismatches(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    source_column: str,
    target_column: str,
) -> DataFrame:
    """Join on ``keys`` and return the rows whose source and target strings differ.

    ``non_ascii`` flags non-ASCII characters in either string, which a lossy code page can corrupt.
    """
    mismatches = source.join(target, list(keys)).where(
        ~F.equal_null(source_column, target_column)
    )
    combined_text = F.concat_ws("", source_column, target_column)
    return mismatches.withColumn("non_ascii", has_non_ascii(combined_text))


def _findings_per_column(
    df: DataFrame, checks: Mapping[str, Column], keep: Sequence[str], value_name: str
) -> DataFrame:
    """Return one row per non-null check result. Valid rows are filtered out before the unpivot."""
    invalid = df.where(any_of(F.isnotnull(check) for check in checks.values()))
    cases = {column: {value_name: check} for column, check in checks.items()}
    return invalid.select(*keep, unpivot_cases("column_name", cases)).where(
        F.isnotnull(value_name)
    )
