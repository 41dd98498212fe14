"""Permissive load that quarantines invalid rows and skips replays instead of rejecting batches.

Within a batch, returned orders are dropped and rows are deduplicated by order and product, keeping
the lexicographically highest ``row_id``. Exact duplicates count as one row. The retained row is
quarantined if it ties with a different row or fails validation for the star schema. If a valid
line appears in several batches, the earliest is kept and the later ones are skipped as replays.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import fingerprint
from starloom.operators.execution import prepare_skewed_join
from starloom.operators.matching import prune_by_key_ranges
from starloom.operators.ranking import deduplicate_with_tie_flag
from starloom.plans.inputs import ORDER_FIELDS, read_bronze, string_columns_ddl
from starloom.plans.warehouse.batches import read_new_batches
from starloom.plans.warehouse.conversion import convert_types
from starloom.plans.warehouse.model import BATCH_LINE_KEY, LINE_KEY, SILVER_SCHEMA
from starloom.plans.warehouse.silver import exclude_returns
from starloom.storage import Table, job_root, stage


def convert_and_fingerprint(orders: DataFrame) -> DataFrame:
    """Convert types and add a ``fingerprint`` of the raw fields to identify exact duplicates."""
    return convert_types(
        orders.withColumn("fingerprint", fingerprint(ORDER_FIELDS)), "gold"
    )


def clean_lines(
    orders: DataFrame,
    returns: DataFrame,
    fields: Sequence[str] = ORDER_FIELDS,
    cutoffs: DataFrame | None = None,
) -> DataFrame:
    """Return one typed row per order and product, with ``batch_id`` and the requested ``fields``.

    All fields are validated during the scan, but only the requested ones are shuffled.

    ``cutoffs`` has one row per ``order_id``, and limits the result to those orders' lines from
    batches before their ``cutoff_batch_id``. Other orders and later batches cannot affect whether
    a line is kept, so their rows are filtered out before ranking.
    """
    deduped_df = _exclude_returns_and_replays(
        _deduplicate_lines(orders, fields, cutoffs), returns
    )
    return deduped_df.where("reason IS NULL").selectExpr("batch_id", *fields)


def get_quarantined_rows(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Return the distinct top-ranked bronze rows that cannot be loaded, with the ``reason``."""
    invalid_df = exclude_returns(_deduplicate_lines(orders, []), returns).where(
        "reason IS NOT NULL"
    )
    return _get_source_rows(stage(invalid_df), orders)


class SalesLines:
    """Manages the sales lines table and its quarantine table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.lines = Table(
            spark, f"{root}/sales_lines", SILVER_SCHEMA, sorted_by="order_id"
        )
        quarantine_schema = (
            f"batch_id bigint, {string_columns_ddl(*ORDER_FIELDS, 'reason')}"
        )
        self.quarantine = Table(spark, f"{root}/quarantine", quarantine_schema)

    def load(self, orders: DataFrame, returns: DataFrame, **progress: int) -> None:
        """Idempotently append new rows from complete batches to the lines and quarantine tables."""
        deduped_df = _exclude_returns_and_replays(
            _deduplicate_lines(orders, ORDER_FIELDS), returns
        )
        existing_df = prune_by_key_ranges(self.lines.read(), orders, "order_id")
        is_loaded = [
            F.isnull("reason"),
            *[deduped_df[name] == existing_df[name] for name in LINE_KEY],
        ]
        new_df = deduped_df.join(existing_df, is_loaded, "left_anti")
        valid, invalid = self.lines.sift(new_df, fault="reason", notes=["row_text"])
        if invalid.folders:
            quarantine_df = _get_source_rows(invalid.read(), orders)
            self.quarantine.append(quarantine_df.subtract(self.quarantine.read()))
        self.lines.append(valid, **progress)


def sales_lines_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load all new batches, quarantining invalid rows, and return the sales lines table."""
    store = SalesLines(spark, job_root(spark, "sales-lines", root))
    orders, returns, batch_ids = read_new_batches(spark, data_dir, store.lines)
    if batch_ids:
        store.load(orders, returns, load_id=batch_ids[-1])
    return store.lines.read()


def read_sales_lines(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    fields: Sequence[str],
    cutoffs: DataFrame | None = None,
) -> DataFrame:
    """Return ``batch_id`` and the requested ``fields`` of all clean lines, for reports and models.

    Reports that share a ``root`` clean each batch once and then read only the columns they need.
    Without a ``root``, the full history is cleaned on read and nothing is persisted. ``cutoffs``
    filters the result, as in :func:`clean_lines`, and never affects what is persisted.
    """
    if root is None:
        return clean_lines(*read_bronze(spark, data_dir), fields, cutoffs)
    lines_df = sales_lines_load(spark, data_dir, root)
    if cutoffs is not None:
        lines_df = _filter_before_cutoffs(lines_df, cutoffs)
    return lines_df.select("batch_id", *fields)


def _filter_before_cutoffs(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    # Avoid a semi join: Spark would push it below the type conversion and shuffle every raw field.
    joined_df = df.join(prepare_skewed_join(cutoffs), "order_id")
    return joined_df.where("batch_id < cutoff_batch_id").select(df.columns)


def _deduplicate_lines(
    orders: DataFrame, fields: Sequence[str], cutoffs: DataFrame | None = None
) -> DataFrame:
    """Keep the top-ranked row per batch and line, with a ``reason`` if it is invalid or tied."""
    required_columns = dict.fromkeys(
        [*BATCH_LINE_KEY, "row_text", "fingerprint", "fault", *fields]
    )
    typed_df = convert_and_fingerprint(orders).selectExpr(*required_columns)
    if cutoffs is not None:
        # The result is used twice; without staging, each use would convert and join all history.
        typed_df = stage(_filter_before_cutoffs(typed_df, cutoffs))
    deduped_df = deduplicate_with_tie_flag(
        typed_df, BATCH_LINE_KEY, "row_text", "fingerprint"
    )
    return deduped_df.selectExpr(
        "*", "if(tied, 'tied with a different row', fault) AS reason"
    )


def _exclude_returns_and_replays(
    deduped_df: DataFrame, returns: DataFrame
) -> DataFrame:
    """Drop returned orders, then drop each line's valid rows other than the earliest.

    Replays are detected on the key columns alone, in a window with one row per batch. The input is
    already partitioned by the anti join's keys, so removing replays does not shuffle full rows.
    """
    # The generator blocks predicate pushdown, so both uses of deduped_df share one shuffle.
    keys_df = prepare_skewed_join(deduped_df.select(*BATCH_LINE_KEY, "reason")).where(
        "reason IS NULL"
    )
    first_batch_id = F.min("batch_id").over(Window.partitionBy(*LINE_KEY))
    replays_df = (
        exclude_returns(keys_df, returns)
        .withColumn("first", first_batch_id)
        .where("batch_id > first")
    )
    return exclude_returns(
        deduped_df.join(replays_df, list(BATCH_LINE_KEY), "left_anti"), returns
    )


def _get_source_rows(invalid_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the distinct bronze source rows for ``invalid_df``, including tied rows."""
    join_keys = [*BATCH_LINE_KEY, "row_text"]
    invalid_keys_df = invalid_df.selectExpr(
        "reason", *[f"{name} AS bad_{name}" for name in join_keys]
    )
    join_condition = [F.equal_null(name, f"bad_{name}") for name in join_keys]
    source_df = orders.withColumn("row_text", F.col("row_id")).join(
        invalid_keys_df, join_condition
    )
    return source_df.select("batch_id", *ORDER_FIELDS, "reason").distinct()
