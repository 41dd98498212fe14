"""Reports on return rates and on returned orders that remain in the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import ratio, total, try_decimal_comma
from starloom.functions.text import normalize_case_and_padding
from starloom.plans.inputs import read_bronze, read_returns
from starloom.plans.warehouse.sales_lines import read_sales_lines
from starloom.plans.warehouse.silver import exclude_returns


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates per product group from bronze, since silver drops returned orders."""
    orders, returns = read_bronze(spark, data_dir)
    group_keys = ["category", "sub_category"]
    group_orders = (
        orders.where("order_id IS NOT NULL").select(*group_keys, "order_id").distinct()
    )
    returned_orders = returns.selectExpr("order_id", "true AS returned").distinct()
    counts = (
        group_orders.join(returned_orders, "order_id", "left")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("order_count"),
            F.count("returned").alias("returned_orders"),
        )
    )
    return counts.withColumn("return_rate", ratio("returned_orders", "order_count"))


def late_return_exposure(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Measure the sales that remain loaded although their order was returned in a later batch."""
    amounts = [total("sales").alias("sales"), total("profit").alias("profit")]
    returns = read_returns(spark, data_dir)
    latest_returns = returns.groupBy("order_id").agg(
        F.max("batch_id").alias("cutoff_batch_id")
    )
    lines = read_sales_lines(
        spark, data_dir, root, ["order_id", "sales", "profit"], latest_returns
    )
    orders = lines.groupBy("order_id", "batch_id").agg(
        F.count("*").alias("lines"), *amounts
    )
    # collect_set deduplicates batch ids when an order is returned more than once in a batch.
    batch_ids = F.collect_set("batch_id").alias("batches")
    return_batches = returns.groupBy("order_id").agg(batch_ids)
    next_return_batch = F.expr("array_min(filter(batches, batch -> batch > batch_id))")
    return (
        orders.join(return_batches, "order_id")
        .withColumn("return_batch_id", next_return_batch)
        .where("return_batch_id IS NOT NULL")
        .groupBy("batch_id", "return_batch_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("lines").alias("line_count"),
            *amounts
        )
    )


def misspelled_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that remain loaded only because the returned order id differs in case or padding.

    A database whose collation ignores case and trailing spaces would drop these orders, so they
    explain discrepancies between its totals and this warehouse's.
    """
    orders, returns = read_bronze(spark, data_dir)
    normalized_id = normalize_case_and_padding("order_id").alias("folded")
    normalized_returns = returns.groupBy("batch_id", normalized_id).agg(
        F.min("order_id").alias("returned_as")
    )
    order_totals = orders.groupBy("batch_id", "order_id").agg(
        F.count("*").alias("row_count"),
        total(try_decimal_comma("sales")).alias("sales"),
    )
    retained_orders = exclude_returns(order_totals, returns).select("*", normalized_id)
    return retained_orders.join(normalized_returns, ["batch_id", "folded"]).select(
        "batch_id", "order_id", "returned_as", "row_count", "sales"
    )
