"""Import customer CSV files, matching columns by header name regardless of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label
from starloom.functions.dates import try_default_date
from starloom.functions.numbers import try_int
from starloom.operators.profiling import NUMBER_TYPES, inferred_type
from starloom.plans.inputs import read_files
from starloom.sources.decoded import DecodeResult
from starloom.sources.delimited import (
    map_fields_by_header,
    split_csv,
    build_parse_error_checks,
)
from starloom.storage import job_root

# Maps each output column name to its CSV header.
HEADERS = {
    "numero_cliente": "NumeroCliente",
    "nome": "Nome",
    "data_nascita": "DataNascita",
    "regione": "Regione",
}
_PARSERS = {"NumeroCliente": try_int, "DataNascita": try_default_date}


def decode_customer_files(files: DataFrame) -> DecodeResult:
    """Parse customer files into typed rows.

    A file is rejected if it is malformed, is missing a column or has an unparseable value.
    """
    files = map_fields_by_header(split_csv(files), list(HEADERS.values()))
    reject_reason = first_matching_label(
        {
            "malformed": F.isnull("records"),
            **{
                f"no column {h}": F.array_contains("missing_columns", h)
                for h in HEADERS.values()
            },
            **build_parse_error_checks("records", _PARSERS),
        }
    )
    birth_date = try_default_date("record.DataNascita")
    return DecodeResult.from_lists(files, ["file_id"], "records", reject_reason).select(
        numero_cliente=try_int("record.NumeroCliente"),
        nome=F.col("record.Nome"),
        data_nascita=birth_date,
        birth_year=F.year(birth_date),
        regione=F.col("record.Regione"),
    )


def customer_records(
    files: DataFrame, headers: dict[str, str], skip: int = 0, take: int | None = None
) -> DataFrame:
    """Return ``record_no`` and the raw string values for ``headers`` from well-formed files."""
    files = map_fields_by_header(split_csv(files), list(headers.values()), skip, take)
    reject_reason = F.when(F.isnull("records"), "malformed")
    columns = {name: F.col("record")[header] for name, header in headers.items()}
    decoded = DecodeResult.from_lists(files, ["file_id"], "records", reject_reason)
    return decoded.select("record_no", **columns).rows


def column_types(files: DataFrame) -> DataFrame:
    """Return the row count, non-null count and inferred numeric type per file and column."""
    records = split_csv(files).select(
        "file_id",
        F.expr("bigint(array_size(records) - 1) AS row_count"),
        F.array_size(F.get("records", 0)).alias("width"),
        F.posexplode("records").alias("record_no", "fields"),
    )
    exploded_fields = F.posexplode(F.slice("fields", 1, F.col("width"))).alias(
        "place", "text"
    )
    fields = records.select(
        "file_id", "row_count", "record_no", exploded_fields
    ).selectExpr(
        "file_id",
        "row_count",
        "place + 1 AS column_no",
        "if(record_no = 0, text, NULL) AS name",
        "if(record_no > 0, text, NULL) AS value",
    )
    column_stats = fields.groupBy("file_id", "column_no", "row_count").agg(
        F.max("name").alias("column_name"),
        inferred_type("value", NUMBER_TYPES).alias("inferred_type"),
        F.count("value").alias("filled"),
    )
    return column_stats.select(
        "file_id", "column_no", "column_name", "inferred_type", "row_count", "filled"
    )


def customer_csv_import(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import four customer columns by header name, parsing the customer number and birth date.

    Birth dates have no declared format, so parsing tries ISO, then month-first, then day-first.
    """
    decoded = decode_customer_files(read_files(spark, data_dir, "customer_files"))
    return decoded.store(f"{job_root(spark, 'import', root)}/csv_customers").rows


def customer_file_preview(
    spark: SparkSession, data_dir: str, skip: int = 0, take: int = 10
) -> DataFrame:
    """Preview each customer file: skip ``skip`` records, read the header, return ``take`` rows."""
    return customer_records(
        read_files(spark, data_dir, "customer_files"), HEADERS, skip, take
    )


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each customer file to detect schema drift before importing."""
    return column_types(read_files(spark, data_dir, "customer_files"))
