"""Reshaping operators: union, unpivot, flatten and nest."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from starloom.functions.columns import ColumnOrName, quoted, record
from starloom.operators.execution import prepare_skewed_join


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_cases(
    label_col: str, cases: Mapping[str, Mapping[str, ColumnOrName]]
) -> Column:
    """Build a generator that emits a row per case: its name in ``label_col``, then its columns."""
    structs = [
        record(**{label_col: F.lit(name)}, **columns) for name, columns in cases.items()
    ]
    return F.inline(F.array(*structs))


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs to one column per leaf, named by path. Arrays are left intact."""

    def iter_leaf_paths(
        schema: StructType, prefix: tuple[str, ...]
    ) -> Iterator[tuple[str, ...]]:
        for field in schema:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_paths(field.dataType, (*prefix, field.name))
            else:
                yield (*prefix, field.name)

    paths = iter_leaf_paths(df.schema, ())
    return df.select(
        [F.col(".".join(map(quoted, p))).alias(separator.join(p)) for p in paths]
    )


def explode_list(
    df: DataFrame, column: str, position_col: str, element_col: str
) -> DataFrame:
    """Explode an array to one row per element with a 1-based position, keeping other columns."""
    other_cols = [quoted(name) for name in df.columns if name != column]
    exploded = df.select(
        *other_cols, F.posexplode(column).alias(position_col, element_col)
    )
    return exploded.withColumn(position_col, F.col(position_col) + 1)


def project_nested(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Select only the dotted ``paths``, preserving their enclosing structs and arrays."""

    def group_by_root(paths: Sequence[list[str]]) -> dict[str, list[list[str]]]:
        return {
            name: [rest for head, *rest in paths if head == name] for name, *_ in paths
        }

    def project(
        value: Column, data_type: DataType, paths: Sequence[list[str]]
    ) -> Column:
        if [] in paths:
            return value
        if isinstance(data_type, ArrayType):
            return F.transform(
                value, lambda item: project(item, data_type.elementType, paths)
            )
        fields = {
            name: project(value[name], data_type[name].dataType, subpaths)
            for name, subpaths in group_by_root(paths).items()
        }
        return F.when(F.isnotnull(value), record(**fields))

    return df.select(
        [
            project(F.col(quoted(name)), df.schema[name].dataType, subpaths).alias(name)
            for name, subpaths in group_by_root(
                [path.split(".") for path in paths]
            ).items()
        ]
    )


def lookup_nested(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, as_: str
) -> DataFrame:
    """Add to each left row a sorted array of the right rows matching its join key.

    The join is null-safe, and unmatched rows get an empty array. Elements contain all non-key
    columns of ``right``, so pass only the columns needed. Each array must fit in a single row.
    Before arrays are built, duplicate elements are collapsed into one row with a count, and keys
    absent from ``left`` are filtered out.
    """
    element = F.struct(*[quoted(name) for name in right.columns if name != right_key])
    counts = right.groupBy(
        F.col(right_key).alias("_key"), element.alias("element")
    ).count()
    distinct_keys = left.select(F.col(left_key).alias("_wanted")).distinct()
    counts = counts.join(distinct_keys, F.equal_null("_key", "_wanted"), "left_semi")
    sorted_counts = F.sort_array(F.collect_list(F.struct("element", "count")))
    repeated = F.transform(
        sorted_counts,
        lambda entry: F.array_repeat(entry["element"], entry["count"].cast("int")),
    )
    arrays = counts.groupBy("_key").agg(F.flatten(repeated).alias("_list"))
    joined = left.join(
        prepare_skewed_join(arrays), F.equal_null(left_key, "_key"), "left"
    )
    return joined.withColumn(as_, F.coalesce("_list", F.array())).drop("_key", "_list")
