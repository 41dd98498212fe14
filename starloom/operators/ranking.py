"""Skew-tolerant deduplication and top-N selection per key.

A plain window would send all rows of a key to one task. These operators aggregate, or limit the
window's row number, so even a hot key holding a third of the table is reduced within each input
partition before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import all_of
from starloom.storage import stage


def keep_top_ranked(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the rows with the highest ``order_by`` for each key, including ties.

    Nulls rank lowest, and null keys are grouped together. Only duplicate keys take part in the
    join. They are staged so that Spark knows their size and, if it is small, broadcasts them
    instead of shuffling ``df``.
    """
    duplicate_keys = stage(
        df.groupBy(*keys)
        .agg(F.max(order_by).alias("_best"), F.count("*").alias("_rows"))
        .where("_rows > 1")
        .selectExpr("_best", *[f"{key} AS _{key}" for key in keys])
    )
    same_key = all_of(F.equal_null(key, f"_{key}") for key in keys)
    return df.join(
        duplicate_keys, same_key & ~F.equal_null(order_by, "_best"), "left_anti"
    )


def keep_top_with_tie_marker(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key, plus a second row on a tie.

    The second row is flagged ``is_rival``. Only one is kept, regardless of how many rows tie.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc(order_by))
    rank_cols = {"_place": F.row_number().over(window), "_rank": F.rank().over(window)}
    top_rows = df.withColumns(rank_cols).where("_place <= 2 AND _rank = 1")
    return top_rows.withColumn("is_rival", F.expr("_place = 2")).drop(*rank_cols)


def deduplicate_with_tie_flag(
    df: DataFrame, keys: Sequence[str], order_by: str, id_col: str
) -> DataFrame:
    """Return one row per key, with the highest ``order_by``, and add a ``tied`` flag.

    A row is tied if another has the same ``order_by`` but a different integer ``id_col``. A single
    aggregation selects the row and detects ties by taking the top rows' maximum and minimum ids.
    """
    other_cols = [name for name in df.columns if name not in (*keys, order_by, id_col)]
    aggregated = df.groupBy(*keys).agg(
        F.max(F.struct(order_by, id_col, *other_cols)).alias("_top"),
        F.max(F.struct(order_by, F.bitwise_not(id_col).alias("flipped"))).alias(
            "_rival"
        ),
    )
    tied_expr = f"_top.{id_col} != ~_rival.flipped AS tied"
    return aggregated.selectExpr(*keys, "_top.*", tied_expr).drop(id_col)


def deduplicate_by_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per key: the highest by ``order_by``, breaking ties on the other columns."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    top_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_best")
    )
    return top_rows.select(*keys, "_best.*").select(*df.columns)


def aggregate_max_by_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each column's non-null maximum per key, or distinct keys if ``columns`` is empty."""
    if not columns:
        return df.select(*keys).distinct()
    # max() on strings uses a sort-based aggregate, so deduplicate first to sort far fewer rows.
    distinct_rows = df.select(*keys, *columns).distinct()
    return distinct_rows.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in columns]
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_col``.

    For a small ``n``, Spark applies the rank limit within each partition before the shuffle.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_num).where(F.col(rank_col) <= n)
