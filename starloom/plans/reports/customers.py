"""Customer cohort retention and sales concentration reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_number, month_start
from starloom.functions.numbers import TOTAL, ratio, total
from starloom.operators.numbering import running_total
from starloom.plans.warehouse.sales_lines import read_sales_lines


def customer_cohorts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts, defined by first order month.

    Both windows run over monthly aggregates, so the calendar range bounds their partition size.
    """
    lines = read_sales_lines(
        spark, data_dir, root, ["customer_id", "order_date", "sales"]
    )
    monthly_sales = (
        lines.groupBy("customer_id", month_number("order_date").alias("month"))
        .agg(total("sales").alias("sales"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_activity = monthly_sales.groupBy("cohort", "month").agg(
        F.count("*").alias("active_customers"), total("sales").alias("sales")
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_activity.select(
        month_start("cohort").alias("cohort_month"),
        F.expr("month - cohort AS months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        ratio("active_customers", cohort_size).alias("retention"),
        "sales",
    )


def customer_sales_concentration(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rank all customers by lifetime sales, with their cumulative share of total sales."""
    lines = read_sales_lines(
        spark, data_dir, root, ["customer_id", "order_id", "sales", "profit"]
    )
    customers = lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        total("sales").alias("sales"),
        total("profit").alias("profit"),
    )
    ranked = running_total(customers, [F.desc("sales"), F.asc("customer_id")], "sales")
    return ranked.select(
        *customers.columns,
        F.col("rank").alias("sales_rank"),
        F.col("running").cast(TOTAL).alias("running_sales"),
        ratio("running", "overall").alias("running_share"),
    )
