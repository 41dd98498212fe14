"""Daily expense totals from exports that contain duplicate and late-arriving documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import utc_date
from starloom.functions.numbers import TOTAL, total
from starloom.operators.matching import prune_by_key_ranges
from starloom.plans.imports.documents import EXPENSES, SCHEMAS
from starloom.plans.inputs import read_stream
from starloom.sources.documents import decode_documents
from starloom.storage import Table, job_root, stage
from starloom.streaming.run import run_available_now


def daily_expenses_table(spark: SparkSession, root: str) -> Table:
    schema = f"expense_day date, categoria string, expense_count bigint, amount {TOTAL}"
    return Table(spark, f"{root}/daily_expenses", schema)


def parse_dated_expenses(lines: DataFrame) -> DataFrame:
    """Parse the expense documents that have a timestamp, dropping the export's line numbers."""
    lines = lines.where(F.col("collection_name") == EXPENSES)
    expenses = decode_documents(lines, SCHEMAS[EXPENSES])
    return expenses.rows.where("data_spesa IS NOT NULL").drop(*expenses.origin)


def add_expenses(root: str, expenses: DataFrame, micro_batch: int) -> None:
    """Deduplicate expenses against history, store the new ones and add them to the daily totals."""
    spark = expenses.sparkSession
    history = Table(spark, f"{root}/expenses", expenses.schema, sorted_by="data_spesa")
    totals = daily_expenses_table(spark, root)
    if not history.has_applied(micro_batch):
        expenses = stage(expenses)
        new_rows = expenses.subtract(
            prune_by_key_ranges(history.read(), expenses, "data_spesa")
        )
        history.append(
            history.draft(new_rows, by=F.lit(micro_batch)), load_id=micro_batch
        )
    if not totals.has_applied(micro_batch):
        increments = history.read_parts([micro_batch]).select(
            utc_date("data_spesa").alias("expense_day"),
            "categoria",
            F.lit(1).alias("expense_count"),
            F.col("importo").try_cast(TOTAL).alias("amount"),
        )
        updated_totals = (
            totals.read()
            .unionByName(increments)
            .groupBy("expense_day", "categoria")
            .agg(
                F.sum("expense_count").alias("expense_count"),
                total("amount").alias("amount"),
            )
        )
        totals.replace(updated_totals, load_id=micro_batch)


def stream_daily_expenses(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate a stream of expenses and aggregate it by UTC day and category."""
    root = job_root(spark, "expense-stream", root)
    run_available_now(
        parse_dated_expenses(read_stream(spark, data_dir, "collection_docs")),
        add_expenses,
        root,
    )
    return daily_expenses_table(spark, root).read()
