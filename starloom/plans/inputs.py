"""Schemas and readers for the raw tables, each a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.execution import repartition_if_small

# Fields of the delivered order and return files, in file order.
ORDER_FIELDS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
)
RETURN_FIELDS = ("returned", "order_id")


def string_columns_ddl(*fields: str) -> str:
    return ", ".join(f"{name} string" for name in fields)


_TEXT_FILE_SCHEMA = "file_id bigint, file_name string, content string"
RAW_SCHEMAS = {
    "order_rows": f"batch_id bigint, received_at timestamp, {string_columns_ddl(*ORDER_FIELDS)}",
    "return_rows": f"batch_id bigint, received_at timestamp, {string_columns_ddl(*RETURN_FIELDS)}",
    "delivery_files": f"{_TEXT_FILE_SCHEMA}, batch_id bigint, kind string",
    "customer_files": _TEXT_FILE_SCHEMA,
    "invoice_files": _TEXT_FILE_SCHEMA,
    "json_files": _TEXT_FILE_SCHEMA,
    "fasta_files": _TEXT_FILE_SCHEMA,
    "genbank_files": _TEXT_FILE_SCHEMA,
    "workbook_files": "file_id bigint, file_name string, content binary",
    "api_responses": """
        response_id bigint, url string, fetched_at timestamp, status_code int, body string
    """,
    "customer_registry": """
        numero_cliente bigint, nome string, cognome string, data_nascita string,
        regione_residenza string
    """,
    "collection_docs": "line_id bigint, collection_name string, body string",
}
# Large enough to saturate a thousand executors, while bounding reprocessing after a restart.
_MICRO_BATCH_BYTES = 2**39


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its schema from :data:`RAW_SCHEMAS` to avoid a schema inference job."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a file table's ``(file_id, content)``, repartitioned if small for parallel decoding."""
    return repartition_if_small(
        read_table(spark, data_dir, name).select("file_id", "content"), "file_id"
    )


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes: int | None = _MICRO_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving Parquet files.

    A backlog is split into micro-batches of ``max_bytes``; ``None`` reads it in a single batch.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # The file source requires a directory or glob; the braces make a single file a valid glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document database export, repartitioned if small for parallel parsing."""
    return repartition_if_small(
        read_table(spark, data_dir, "collection_docs"), "line_id"
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered files, each with its ``batch_id`` and ``kind``."""
    return read_table(spark, data_dir, "delivery_files")


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze order line history: ``batch_id`` and the 21 string fields."""
    return read_table(spark, data_dir, "order_rows").drop("received_at")


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze returns history: ``batch_id``, ``returned`` and ``order_id``."""
    return read_table(spark, data_dir, "return_rows").drop("received_at")


def read_bronze(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the bronze history as ``(orders, returns)``."""
    return read_orders(spark, data_dir), read_returns(spark, data_dir)
