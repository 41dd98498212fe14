"""Import customer files that each contain a JSON array of nested objects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.variants import json_fields
from starloom.operators.reshape import flatten_structs
from starloom.plans.inputs import read_files
from starloom.sources.decoded import DecodeResult
from starloom.sources.json_text import count_leaves, read_json_records
from starloom.storage import job_root

# The customer schema with source field names, and the same schema with table column names.
_FILE_SCHEMA = """
    NumeroCliente bigint, Nome string, Cognome string, DataNascita string,
    Residenza struct<Regione: string, Indirizzo: struct<Comune: string, Cap: string>>,
    Email array<string>
"""
_TABLE_SCHEMA = """
    numero_cliente bigint, nome string, cognome string, data_nascita string,
    residenza struct<regione: string, indirizzo: struct<comune: string, cap: string>>,
    email array<string>
"""


def decode_json_customers(files: DataFrame) -> DecodeResult:
    """Parse each JSON object into a nested row. A type mismatch nulls only the affected value."""
    values = json_fields("record", StructType.fromDDL(_FILE_SCHEMA)).values()
    columns = {
        field.name: value.cast(field.dataType)
        for field, value in zip(StructType.fromDDL(_TABLE_SCHEMA), values, strict=True)
    }
    return read_json_records(files).select("record_no", **columns)


def read_json_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customers from all valid JSON files for use by other jobs, without storing them."""
    return decode_json_customers(read_files(spark, data_dir, "json_files")).rows


def json_customers_import(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import the JSON customers, preserving nested structs and arrays."""
    decoded = decode_json_customers(read_files(spark, data_dir, "json_files"))
    return decoded.store(f"{job_root(spark, 'import', root)}/json_customers").rows


def json_customers_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON customers to one column per leaf field, leaving the email array intact."""
    return flatten_structs(read_json_customers(spark, data_dir), separator="_")


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON files without a schema, counting values and files per leaf path and type."""
    records = read_json_records(read_files(spark, data_dir, "json_files")).rows
    return (
        count_leaves(records, by="file_id")
        .groupBy("path", "value_kind")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
    )
