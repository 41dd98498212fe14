"""Streaming ingestion of deliveries into the bronze and sales lines tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.execution import run_concurrently
from starloom.operators.reshape import union_all
from starloom.plans.inputs import read_returns, read_stream
from starloom.plans.warehouse.bronze import bronze_table, decode_deliveries
from starloom.plans.warehouse.model import FIELDS_BY_KIND
from starloom.plans.warehouse.sales_lines import SalesLines
from starloom.storage import Table, job_root
from starloom.streaming.run import Sink, run_available_now


def arrivals_table(spark: SparkSession, root: str) -> Table:
    """Return the table that logs each received orders or returns file and any rejection reason."""
    schema = (
        "file_id bigint, batch_id bigint, kind string, file_name string, refusal string"
    )
    return Table(spark, f"{root}/arrivals", schema)


def ingest_files(root: str, files: DataFrame, micro_batch: int) -> None:
    """Append records from accepted files to bronze and log each file's arrival."""
    spark = files.sparkSession
    arrivals = arrivals_table(spark, root)
    if arrivals.has_applied(micro_batch):
        return

    def ingest_kind(kind: str) -> DataFrame:
        table = bronze_table(spark, root, kind)
        accepted, rejected = table.sift(decode_deliveries(files, kind).frame, "refusal")
        if not table.has_applied(micro_batch):
            table.append(accepted, load_id=micro_batch)
        return rejected.read().select("file_id", "refusal")

    rejections = union_all(
        run_concurrently(spark, [partial(ingest_kind, kind) for kind in FIELDS_BY_KIND])
    )
    received_files = files.where(F.col("kind").isin(*FIELDS_BY_KIND))
    arrivals.append(
        received_files.join(rejections, "file_id", "left"), load_id=micro_batch
    )


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count loaded and rejected files, bronze records and distinct orders per batch and kind."""
    group_keys = ["batch_id", "kind"]
    arrivals = arrivals_table(spark, root).read()
    file_counts = arrivals.groupBy(*group_keys).agg(
        F.count_if(F.isnull("refusal")).alias("files_loaded"),
        F.count("refusal").alias("files_refused"),
    )
    bronze = union_all(
        bronze_table(spark, root, kind).read().withColumn("kind", F.lit(kind))
        for kind in FIELDS_BY_KIND
    )
    record_counts = bronze.groupBy(*group_keys).agg(
        F.count("*").alias("records"), F.count_distinct("order_id").alias("order_count")
    )
    return file_counts.join(record_counts, group_keys, "left").fillna(
        0, ["records", "order_count"]
    )


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream each delivered file into bronze exactly once and return the ingestion summary."""
    root = job_root(spark, "bronze-stream", root)
    run_available_now(
        read_stream(spark, data_dir, "delivery_files"), ingest_files, root
    )
    return ingest_summary(spark, root)


def sales_lines_sink(returns: DataFrame) -> Sink:
    """Build a sink that expects complete batches of order rows in ascending ``batch_id`` order."""

    def append_sales_lines(root: str, orders: DataFrame, _: int) -> None:
        SalesLines(orders.sparkSession, root).load(orders, returns)

    return append_sales_lines


def stream_sales_lines(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean batches as they arrive, append their new lines, and return the stored sales lines."""
    root = job_root(spark, "sales-lines-stream", root)
    sink = sales_lines_sink(read_returns(spark, data_dir))
    # A size limit could split a batch, and deduplicating a sales line requires all of its rows.
    orders = read_stream(spark, data_dir, "order_rows", max_bytes=None)
    run_available_now(orders.drop("received_at"), sink, root)
    return SalesLines(spark, root).lines.read()
