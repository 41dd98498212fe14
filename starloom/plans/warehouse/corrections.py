"""Maintain the current sales table: upsert redelivered order lines and delete returned orders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.execution import run_concurrently, prepare_skewed_join
from starloom.operators.matching import prune_by_key_ranges
from starloom.operators.ranking import deduplicate_by_order
from starloom.plans.inputs import read_bronze
from starloom.plans.warehouse.batches import (
    filter_after_batch,
    batch_ids_of,
    first_then_rest,
    filter_batches,
    report_rejections,
)
from starloom.plans.warehouse.model import LINE_KEY, MEASURES, typed_columns_ddl
from starloom.plans.warehouse.silver import clean_history
from starloom.storage import Table, job_root

_VALUE_COLUMNS = ("order_date", "customer_id", *MEASURES)


def current_sales_table(spark: SparkSession, root: str) -> Table:
    schema = f"{typed_columns_ddl(*LINE_KEY)}, batch_id bigint, {typed_columns_ddl(*_VALUE_COLUMNS)}"
    return Table(spark, f"{root}/current_sales", schema, sorted_by="order_id")


def merge_corrections(
    table: Table, silver: DataFrame, returns: DataFrame, load_id: int
) -> None:
    """Merge silver rows and returns for the batches up to ``load_id``.

    Within a batch, upserts apply before deletes, so an order line is retained if and only if its
    latest write is later than its order's latest return. The table is partitioned by the batch
    of the latest write, and only partitions containing an affected order are rewritten.
    """
    if table.has_applied(load_id):
        return
    affected_orders = (
        silver.select("order_id").union(returns.select("order_id")).distinct()
    )
    existing_df = prune_by_key_ranges(table.read(), affected_orders, "order_id")
    affected_partitions = batch_ids_of(
        existing_df.join(prepare_skewed_join(affected_orders), "order_id", "left_semi")
    )

    writes = table.read_parts(affected_partitions).unionByName(
        silver.select(*existing_df.columns)
    )
    latest_writes = deduplicate_by_order(writes, LINE_KEY, ["batch_id"])
    latest_returns = returns.groupBy(F.col("order_id").alias("returned_order")).agg(
        F.max("batch_id").alias("return_batch_id")
    )
    delete_condition = F.expr(
        "order_id = returned_order AND batch_id <= return_batch_id"
    )
    merged_df = latest_writes.join(
        prepare_skewed_join(latest_returns), delete_condition, "left_anti"
    )
    table.replace_parts(
        affected_partitions, table.draft(merged_df, by="batch_id"), load_id=load_id
    )


def sales_corrections_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge every new batch into the current sales table, and return it.

    A batch's returns delete order lines even if silver validation rejects its orders.
    """
    root = job_root(spark, "current-sales", root)
    table = current_sales_table(spark, root)
    orders, returns = (
        filter_after_batch(df, table.version.load_id)
        for df in read_bronze(spark, data_dir)
    )
    clean_task = partial(clean_history, orders, returns, [*LINE_KEY, *_VALUE_COLUMNS])
    silver, return_batch_ids = run_concurrently(
        spark, [clean_task, partial(batch_ids_of, returns)]
    )
    report_rejections(spark, root, silver.rejections)
    for batch_ids in first_then_rest({*silver.batch_ids, *return_batch_ids}):
        batch_lines = filter_batches(silver.rows, batch_ids)
        batch_returns = filter_batches(returns, batch_ids)
        merge_corrections(table, batch_lines, batch_returns, load_id=batch_ids[-1])
    return table.read()
