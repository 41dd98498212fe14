"""Subtotals with exact distinct counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.reshape import unpivot_cases


def rollup_with_distinct(
    df: DataFrame,
    levels: Sequence[str],
    sums: Sequence[str],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Return ``(*levels, depth, *sums, *distinct)`` for every prefix of ``levels``.

    ``distinct`` maps output names to id columns of the same type. A standard rollup would expand
    each row once per depth and id column before the shuffle. Instead, at every depth, each id is
    counted only in the first cell of a group in which it occurs, which makes distinct counts
    additive. An id has at most one row per cell, which bounds the window partition size.
    """
    # Attach the amounts to the first id column only, to avoid double counting.
    cases = {
        name: {
            "_id": column,
            **{amount: amount if index == 0 else F.lit(None) for amount in sums},
        }
        for index, (name, column) in enumerate(distinct.items())
    }
    totals = [F.sum(amount).alias(amount) for amount in sums]
    occurrences = (
        df.select(*levels, unpivot_cases("counted_in", cases))
        .groupBy("_id", "counted_in", *levels)
        .agg(*totals)
    )
    id_window = Window.partitionBy("_id", "counted_in").orderBy(*levels)
    cells = (
        occurrences.withColumn("previous", F.lag(F.struct(*levels)).over(id_window))
        .groupBy(*levels, "counted_in", _first_changed_depth(levels).alias("new_from"))
        .agg(F.count("_id").alias("ids"), *totals)
    )

    depth = F.col("depth")
    group_cols = [
        F.when(depth > i, F.col(name)).alias(name) for i, name in enumerate(levels)
    ]
    distinct_counts = [
        F.expr(
            f"sum(if(counted_in = '{name}' AND new_from <= depth, ids, 0)) AS {name}"
        )
        for name in distinct
    ]
    expanded = cells.withColumn("depth", F.explode(F.lit(list(range(len(levels) + 1)))))
    return expanded.groupBy(*group_cols, depth).agg(*totals, *distinct_counts)


def _first_changed_depth(levels: Sequence[str]) -> Column:
    """Return the minimum depth at which a cell and the id's ``previous`` cell differ in group."""
    depth = F.when(F.isnull("previous"), 0)
    for level_depth, name in enumerate(levels, start=1):
        depth = depth.when(~F.equal_null(name, f"previous.{name}"), level_depth)
    return depth
