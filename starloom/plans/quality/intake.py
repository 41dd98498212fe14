"""Ingestion reports: source table profiles, quarantined rows, and rejected batches and inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.profiling import profile
from starloom.operators.reshape import union_all
from starloom.plans.imports.customer_csv import decode_customer_files
from starloom.plans.imports.documents import decode_collections
from starloom.plans.imports.invoices import decode_invoice_files
from starloom.plans.imports.repositories import decode_repositories
from starloom.plans.inputs import (
    read_bronze,
    read_document_lines,
    read_files,
    read_table,
)
from starloom.plans.warehouse.batches import read_rejections
from starloom.plans.warehouse.facts import maintain_star
from starloom.plans.warehouse.sales_lines import get_quarantined_rows
from starloom.sources.json_text import read_json_records
from starloom.sources.workbooks import read_excel_sheets
from starloom.storage import job_root

_ROW_TABLES = (
    "order_rows",
    "return_rows",
    "customer_registry",
    "api_responses",
    "collection_docs",
)


def source_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw row tables: data type, row count and completeness."""
    return union_all(
        profile(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in _ROW_TABLES
    )


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order rows quarantined by the permissive load, with raw values and the reason."""
    return get_quarantined_rows(*read_bronze(spark, data_dir))


def batch_rejections(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh the star schema and list each rule that caused a stage to reject a batch."""
    root = job_root(spark, "star", root)
    maintain_star(*read_bronze(spark, data_dir), root)
    return read_rejections(spark, root)


def import_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file, API response and document line rejected by an import, with the reason."""
    file_decoders = {
        "customer_files": decode_customer_files,
        "invoice_files": decode_invoice_files,
        "json_files": read_json_records,
        "workbook_files": read_excel_sheets,
    }
    rejections = {
        name: decode(read_files(spark, data_dir, name)).refusals
        for name, decode in file_decoders.items()
    }
    responses = decode_repositories(read_table(spark, data_dir, "api_responses"))
    documents = decode_collections(read_document_lines(spark, data_dir))
    rejections["api_responses"] = responses.refusals.select("response_id", "refusal")
    rejections["collection_docs"] = documents.refusals.select("line_id", "refusal")
    return union_all(
        df.select(F.lit(name), "*").toDF("source", "input_id", "reason")
        for name, df in rejections.items()
    )
