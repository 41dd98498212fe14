"""Gapless numbering and running totals over a whole table, without a single-partition window.

Rows are split into blocks. Each block is numbered independently and offset by the total size of
the preceding blocks. Only one row per block is collected to the driver.
"""

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from starloom.storage import stage

# Keeps the list of blocks short while splitting a billion rows into blocks of under a million.
_MAX_BUCKETS = 2048


class KeyAssignment(NamedTuple):
    """Rows with their surrogate keys, and the highest key assigned so far."""

    rows: DataFrame
    last_key: int


def assign_keys(
    df: DataFrame,
    key: str,
    natural_key: Sequence[str],
    after: int = 0,
    ascending_in: str | None = None,
) -> KeyAssignment:
    """Add the surrogate ``key`` column, with consecutive values starting at ``after + 1``.

    ``natural_key`` must be unique. Rows are bucketed by its hash, so blocks are balanced for any
    data and a retried task assigns the same keys. ``ascending_in`` names a low-cardinality
    integer column, such as a batch id: rows with a higher value get higher keys.
    """
    if any(_is_collated(df.schema[name].dataType) for name in natural_key):
        # The value representing strings that collate as equal can change between evaluations.
        df = stage(df)
    n_buckets = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS
    )
    blocks = df.withColumns(
        {
            "_group": F.col(ascending_in) if ascending_in else F.lit(0),
            "_bucket": F.pmod(F.xxhash64(*natural_key), F.lit(n_buckets)),
        }
    )
    sizes = {
        (g, b): size
        for g, b, size in blocks.groupBy("_group", "_bucket").count().collect()
    }
    groups = sorted({group for group, _ in sizes})
    block_sizes = [
        sizes.get((group, bucket), 0) for group in groups for bucket in range(n_buckets)
    ]
    offsets = list(accumulate(block_sizes, initial=after))

    group_index = (
        F.array_position(_array_literal(groups, "bigint"), F.col("_group")) - 1
    )
    offset = _array_literal(offsets, "bigint")[
        group_index * n_buckets + F.col("_bucket")
    ]
    row_num = F.row_number().over(
        Window.partitionBy("_group", "_bucket").orderBy(*natural_key)
    )
    return KeyAssignment(
        blocks.withColumn(key, offset + row_num).drop("_group", "_bucket"), offsets[-1]
    )


def number_staged_rows(
    df: DataFrame, key: str, after: int, ascending_in: str
) -> KeyAssignment:
    """Assign keys like :func:`assign_keys`, without shuffling, to rows staged by ``ascending_in``.

    Each file is a block, numbered by its Parquet row index. Staged files are immutable, so a
    retried task assigns the same keys.
    """
    indexed = df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _place"
    )
    block_key = [ascending_in, "_file"]
    sizes = indexed.groupBy(*block_key).agg(
        F.expr("count(*) AS rows"), F.expr("max(_place) AS last")
    )
    files = sizes.toArrow().sort_by([(name, "ascending") for name in block_key])
    if not files["rows"].equals(pc.add(files["last"], 1)):
        raise ValueError(
            "only whole files can be numbered; stage the rows after filtering them"
        )
    last_keys = pc.cumulative_sum(files["rows"], start=after)
    offsets = files.select(block_key).append_column(
        "_first", pc.subtract(last_keys, files["last"])
    )
    joined = indexed.join(df.sparkSession.createDataFrame(offsets), block_key)
    return KeyAssignment(
        joined.selectExpr(f"_first + _place AS {key}", *df.columns),
        last_keys[-1].as_py() if len(files) else after,
    )


def running_total(
    df: DataFrame, order_by: Sequence[Column], amount_col: str
) -> DataFrame:
    """Add each row's ``rank`` in a total order, the ``running`` sum of a decimal column up to
    that row, and the column's ``overall`` sum.

    Blocks are range partitions. Their boundaries are sampled and can vary between evaluations,
    so the blocks are staged before their counts and sums are computed.
    """
    blocks = stage(
        df.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id())
    )
    stats_df = blocks.groupBy("_block").agg(
        F.count("*"), F.sum(amount_col).alias("sum")
    )
    stats = {
        block: (size, block_sum or 0) for block, size, block_sum in stats_df.collect()
    }
    ordered_stats = [
        stats.get(block, (0, 0)) for block in range(max(stats, default=0) + 1)
    ]
    offsets, prefix_sums = (
        list(accumulate(values, initial=0)) for values in zip(*ordered_stats)
    )

    sum_before = _array_literal(
        prefix_sums, stats_df.schema["sum"].dataType.simpleString()
    )
    block = F.col("_block")
    window = (
        Window.partitionBy(block)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocks.select(
        *df.columns,
        (_array_literal(offsets, "bigint")[block] + F.row_number().over(window)).alias(
            "rank"
        ),
        (
            sum_before[block] + F.coalesce(F.sum(amount_col).over(window), F.lit(0))
        ).alias("running"),
        F.element_at(sum_before, -1).alias("overall"),
    )


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array that is a single plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(values, default=str)), f"array<{element_type}>")


def _is_collated(data_type: DataType) -> bool:
    return isinstance(data_type, StringType) and data_type != StringType()
