"""Column profiling: completeness, value counts and type inference for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import (
    ColumnOrName,
    Parsers,
    first_matching_label,
    quoted,
)
from starloom.functions.dates import try_day_first
from starloom.functions.numbers import try_decimal_comma, try_int
from starloom.operators.reshape import unpivot_cases

NUMBER_TYPES: Parsers = {"whole": try_int, "decimal": try_decimal_comma}
NUMBER_AND_DATE_TYPES: Parsers = {**NUMBER_TYPES, "date": try_day_first}


def inferred_type(column: ColumnOrName, parsers: Parsers) -> Column:
    """Build an aggregate expression that infers the type of a string column.

    The result is ``empty`` if there are no non-null values, otherwise the first type that parses
    all of them, falling back to ``text``.
    """
    checks = {
        name: F.bool_and(F.isnull(column) | F.isnotnull(parse(column)))
        for name, parse in parsers.items()
    }
    return first_matching_label(
        {"empty": F.count(column) == 0, **checks, "text": F.lit(True)}
    )


def profile(df: DataFrame) -> DataFrame:
    """Return ``(column_name, column_no, data_type, row_count, filled)`` per column, in one scan."""
    non_null_counts = F.array(*[F.count(quoted(name)) for name in df.columns])
    counts = df.agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
    cases = {
        name: {
            "column_no": F.lit(index + 1),
            "data_type": F.lit(data_type),
            "row_count": "row_count",
            "filled": F.get("filled", index),
        }
        for index, (name, data_type) in enumerate(df.dtypes)
    }
    return counts.select(unpivot_cases("column_name", cases))


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, column_name, value, row_count)`` per distinct value of same-typed columns."""
    values = df.select(*by, F.posexplode(F.array(*columns)).alias("place", "value"))
    column_name = F.lit(list(columns))[F.col("place")].alias("column_name")
    counts = values.groupBy(*by, "place", "value").agg(F.count("*").alias("row_count"))
    return counts.select(*by, column_name, "value", "row_count")


def profile_text(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return exact counts, maximum length and inferred type for string columns.

    Type inference runs once per distinct value, regardless of how often the value occurs.
    """
    return (
        value_counts(df, columns, by)
        .groupBy(*by, "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(F.nvl2("value", "row_count", F.lit(0))).alias("filled"),
            F.count("value").alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
            inferred_type("value", NUMBER_AND_DATE_TYPES).alias("inferred_type"),
        )
    )
