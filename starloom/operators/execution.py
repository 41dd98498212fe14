"""Helpers that tune expression evaluation, joins and parallelism without changing results."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import record

Result = TypeVar("Result")

_SMALL_TABLE_PARTITIONS = 8
# Under a megabyte of keys, small enough for the driver to broadcast again for every batch.
_BROADCAST_ROW_THRESHOLD = 2**15


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    The optimizer inlines a regular column's expression into every filter and lambda that uses it,
    so a parsed file would be parsed again for each record. A generator prevents this inlining.
    """
    return rows.select("*", F.inline(F.array(record(**columns))))


def prepare_skewed_join(lookup_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping key when the other side may be skewed.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. The aggregate is already partitioned by the join key and would not be shuffled, so a
    generator is used to hide its partitioning from the planner.
    """
    return lookup_df.selectExpr("inline(array(struct(*)))")


def prepare_repeated_join(lookup_df: DataFrame, row_count: int) -> DataFrame:
    """Prepare a lookup table of about ``row_count`` rows for a join that runs in every batch.

    Spark decides on each broadcast independently and by compressed size, so it would collect even
    a million rows on the driver every time. Hint a sort-merge join unless the table is small.
    """
    return (
        lookup_df if row_count <= _BROADCAST_ROW_THRESHOLD else lookup_df.hint("merge")
    )


def repartition_if_small(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a table with few input splits to parallelize expensive per-row work.

    The shuffle cost is negligible for such a small table. Larger tables and streaming DataFrames
    are returned unchanged.
    """
    if df.isStreaming:
        return df
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, _SMALL_TABLE_PARTITIONS
    )
    has_few_splits = df.select().rdd.getNumPartitions() * 2 <= num_partitions
    return df.repartition(num_partitions, unique_key) if has_few_splits else df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
