"""Functional dependency profiling for choosing natural keys.

Key columns *determine* another column if each key value has at most one distinct non-null value
in that column. Null keys are grouped together.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.reshape import unpivot_cases


def dependency_violations(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``(*keys, value_count)`` for keys with conflicting non-null values of ``column``."""
    counts = df.groupBy(*keys).agg(F.count_distinct(column).alias("value_count"))
    return counts.where("value_count > 1")


def verify_natural_key(
    df: DataFrame, key: Sequence[str], attributes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Check whether ``key`` determines each attribute.

    Returns ``(*by, attribute, key_count, violations, holds)``.
    """
    deduplicated = df.select(*by, *key, *attributes).distinct()
    per_key = deduplicated.groupBy(*by, *key).agg(
        *[_has_multiple_values(name).alias(name) for name in attributes]
    )
    counts = per_key.groupBy(*by).agg(
        F.count("*").alias("key_count"),
        *[F.count_if(name).alias(name) for name in attributes]
    )
    cases = {
        name: {"key_count": "key_count", "violations": name} for name in attributes
    }
    results = counts.select(*by, unpivot_cases("attribute", cases))
    return results.withColumn("holds", F.col("violations") == 0)


def minimal_determinants(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, determined, determinant, key_count)`` for each minimal determinant.

    A set determines a column if and only if adding that column leaves the number of groups with a
    non-null value unchanged. All subsets of ``columns`` are counted in one aggregation, so the cost
    doubles with each column. ``determinant`` is a sorted array of column names.
    """
    counts = _group_counts(df, sorted(columns), by)
    determinant = F.array_remove("subset", F.col("column")).alias("determinant")
    dependencies = (
        counts.groupBy(*by, F.col("column").alias("determined"), determinant)
        .agg(
            F.min("groups").alias("key_count"),
            F.expr("min(filled) = max(filled) AS holds"),
        )
        .where("holds AND size(determinant) > 0")
    )

    def is_minimal(candidate: Column) -> Column:
        def is_subset(other: Column) -> Column:
            return (
                F.size(F.array_except(other["determinant"], candidate["determinant"]))
                == 0
            )

        return F.size(F.filter("found", is_subset)) == 1

    # The collected list is bounded: at most one element per column subset.
    candidates = F.collect_list(F.struct("determinant", "key_count")).alias("found")
    grouped = dependencies.groupBy(*by, "determined").agg(candidates)
    return grouped.select(*by, "determined", F.inline(F.filter("found", is_minimal)))


def _group_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count ``groups`` per ``subset``, and those with a non-null ``column`` value (``filled``)."""
    subsets = [
        cols for size in range(len(columns)) for cols in combinations(columns, size + 1)
    ]
    non_null_mask = sum(
        F.isnotnull(name).cast("int") * 2**bit for bit, name in enumerate(columns)
    )
    deduplicated = (
        df.select(*by, *columns).distinct().withColumn("filled_bits", non_null_mask)
    )
    groups = deduplicated.groupingSets(
        [[*by, *subset] for subset in subsets], *by, *columns
    ).agg(
        F.grouping_id().alias("left_out_bits"),
        F.bit_or("filled_bits").alias("filled_bits"),
    )
    non_null_counts = [
        F.sum(F.getbit("filled_bits", F.lit(bit))) for bit in range(len(columns))
    ]
    counts = groups.groupBy(*by, "left_out_bits").agg(
        F.count("*").alias("groups"),
        F.map_from_arrays(F.lit(list(columns)), F.array(*non_null_counts)).alias(
            "filled"
        ),
    )
    # grouping_id() sets a bit for each excluded column, with the last column in the lowest bit.
    subset = F.filter(
        F.lit(list(columns)),
        lambda _, index: F.getbit("left_out_bits", len(columns) - 1 - index) == 0,
    )
    per_column = F.explode("filled").alias("column", "filled")
    return counts.select(*by, subset.alias("subset"), "groups", per_column)


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that is true if a group has multiple distinct non-null values."""
    return ~F.equal_null(F.min(column), F.max(column))
