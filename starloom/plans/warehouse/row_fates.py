"""Reconcile every source row to its outcome under the tolerant load rules.

Rows are aggregated by distinct row, then by row id, then by order line. Each level carries the
row count and sales total of its input, and outcomes are derived from the differences between
levels. No step collects all rows of an order line, so heavily duplicated lines do not cause skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label
from starloom.functions.numbers import total
from starloom.operators.reshape import unpivot_cases
from starloom.plans.inputs import read_bronze
from starloom.plans.warehouse.model import BATCH_LINE_KEY, LINE_KEY
from starloom.plans.warehouse.sales_lines import convert_and_fingerprint
from starloom.plans.warehouse.silver import returned_orders

# Row count and sales expressions for the three categories of rows in an aggregated order line.
_OUTCOME_EXPRESSIONS = {
    "superseded": ("rows - top.rows", "sales - top.sales"),
    "repeated": ("top.rows - top.distinct_rows", "top.sales - top.distinct_sales"),
    "kept": ("top.distinct_rows", "top.distinct_sales"),
}


def summarize_row_outcomes(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Summarize the tolerant load's row outcomes as ``(batch_id, fate, row_count, sales)``."""
    returned_df = returned_orders(returns).withColumn("returned", F.lit(True))
    lines = _aggregate_by_line(orders).join(
        returned_df, ["batch_id", "order_id"], "left"
    )
    cases = {
        category: {"rows": F.expr(count_expr), "sales": F.expr(sales_expr)}
        for category, (count_expr, sales_expr) in _OUTCOME_EXPRESSIONS.items()
    }
    unpivoted_df = lines.withColumn("outcome", _classify_retained_rows()).select(
        "batch_id", "returned", "outcome", unpivot_cases("share", cases)
    )
    outcome_expr = "CASE WHEN returned THEN 'returned' WHEN share = 'kept' THEN outcome ELSE share END"
    return (
        unpivoted_df.where("rows > 0")
        .groupBy("batch_id", F.expr(outcome_expr).alias("fate"))
        .agg(F.sum("rows").alias("row_count"), total("sales").alias("sales"))
    )


def order_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source row counts and sales by outcome: loaded, or dropped by a specific rule."""
    return summarize_row_outcomes(*read_bronze(spark, data_dir))


def _aggregate_by_line(orders: DataFrame) -> DataFrame:
    """Sum ``rows`` and ``sales`` per line and batch; ``top`` has the top-ranked row id's totals."""
    sum_exprs = [F.sum("rows").alias("rows"), total("sales").alias("sales")]
    distinct_rows = (
        convert_and_fingerprint(orders)
        .selectExpr("*", "1L AS rows", "fault IS NULL AS valid")
        .groupBy(*BATCH_LINE_KEY, "row_text", "fingerprint", "valid")
        .agg(*sum_exprs, F.max("sales").alias("sales_of_one"))
    )
    row_id_totals = distinct_rows.groupBy(*BATCH_LINE_KEY, "row_text").agg(
        *sum_exprs,
        F.count("*").alias("distinct_rows"),
        total("sales_of_one").alias("distinct_sales"),
        F.bool_and("valid").alias("valid"),
    )
    row_id_struct = F.struct(
        "row_text", "rows", "sales", "distinct_rows", "distinct_sales", "valid"
    )
    return row_id_totals.groupBy(*BATCH_LINE_KEY).agg(
        *sum_exprs, F.max(row_id_struct).alias("top")
    )


def _classify_retained_rows() -> Column:
    """Label the rows retained after deduplication as tied, invalid, replayed or loaded.

    An aggregated order line has one row per batch, so the replay detection window stays small.
    """
    is_loadable = "returned IS NULL AND top.distinct_rows = 1 AND top.valid"
    first_loaded_batch = F.expr(f"min(if({is_loadable}, batch_id, NULL))").over(
        Window.partitionBy(*LINE_KEY)
    )
    return first_matching_label(
        {
            "tied": F.expr("top.distinct_rows > 1"),
            "invalid": F.expr("NOT top.valid"),
            "replayed": F.col("batch_id") > first_loaded_batch,
            "loaded": F.lit(True),
        }
    )
