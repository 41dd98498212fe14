"""Compact small files and vacuum unused table versions without changing any rows or keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.inputs import read_deliveries
from starloom.plans.warehouse.batches import all_at_once, batch_ids_of, filter_batches
from starloom.plans.warehouse.gold import Gold
from starloom.plans.warehouse.progress import ProgressTracker
from starloom.plans.warehouse.runner import Warehouse
from starloom.storage import Folder, Table, job_root

_TARGET_FILE_BYTES = 2**27
_REPORT_SCHEMA = """
    table_name string, rows_before bigint, rows_after bigint,
    files_before bigint, files_after bigint
"""


def run_maintenance(
    spark: SparkSession, root: str, target_file_bytes: int = _TARGET_FILE_BYTES
) -> list[str]:
    """Compact the fact table's small files and vacuum unused table versions.

    Run between loads; raises if an interrupted batch has not been resumed. Safe to interrupt,
    since new files are committed before old ones are deleted. Only files written by this
    application are removed. Other applications' unused folders are returned for external cleanup.
    """
    ProgressTracker(spark, root).require_all_ended()
    warehouse = Warehouse(spark, root)
    compact_facts(warehouse.gold.facts, target_file_bytes)
    return [path for table in warehouse.tables for path in table.release_unused()]


def compact_facts(facts: Table, target_file_bytes: int = _TARGET_FILE_BYTES) -> None:
    """Compact small-file partitions into the latest of them, range-partitioning files by order.

    Loads only check which partitions precede their batches, so completed batches can share one.
    """
    while True:
        sizes = facts.part_sizes()
        small_parts = [
            part
            for part, (file_count, size) in sizes.items()
            if 2 * size < file_count * target_file_bytes
        ]
        target_file_count = (
            sum(sizes[part][1] for part in small_parts) // target_file_bytes + 1
        )
        if target_file_count >= sum(sizes[part][0] for part in small_parts):
            return
        compacted_df = facts.read_parts(small_parts).repartitionByRange(
            target_file_count, "order_id", "product_id"
        )
        facts.replace_parts(
            small_parts, facts.draft(compacted_df, by=F.lit(max(small_parts)))
        )


def warehouse_maintenance(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load all deliveries, running maintenance before and after the last batch.

    Returns each gold table's row and file counts before and after the final maintenance run.
    """
    root = job_root(spark, "warehouse", root)
    deliveries = read_deliveries(spark, data_dir)
    Warehouse(spark, root).load(
        filter_batches(deliveries, batch_ids_of(deliveries)[:-1]), all_at_once
    )
    run_maintenance(spark, root)
    Warehouse(spark, root).load(deliveries, all_at_once)
    before = _collect_table_stats(Gold(spark, root))
    run_maintenance(spark, root)
    after = _collect_table_stats(Gold(spark, root))
    report = [
        (name, rows, after[name][0], files, after[name][1])
        for name, (rows, files) in before.items()
    ]
    return spark.createDataFrame(report, _REPORT_SCHEMA)


def _collect_table_stats(gold: Gold) -> dict[str, tuple[int, int]]:
    """Return each table's current row count and data file count, including superseded files."""
    dimensions = {dimension.name: table for dimension, table in gold.dimensions.items()}
    tables = {"calendar": gold.calendar, **dimensions, "fact": gold.facts}
    return {
        name: (
            table.read().count(),
            len(Folder(gold.spark, table.path).parquet_sizes("data")),
        )
        for name, table in tables.items()
    }
