"""Import headerless invoice CSV files with decimal commas, day-first dates and null markers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label, record
from starloom.functions.dates import try_day_first, try_default_date
from starloom.functions.numbers import (
    fill_null_int,
    to_int_strict,
    try_decimal_comma,
    try_int,
)
from starloom.functions.text import restore_nulls, to_text
from starloom.operators.execution import with_columns_evaluated_once
from starloom.plans.inputs import read_files
from starloom.sources.decoded import DecodeResult, log_rejected_inputs
from starloom.sources.delimited import (
    map_fields_by_position,
    split_csv,
    build_parse_error_checks,
)
from starloom.storage import Table, job_root

# The fields of an invoice file, in file order.
FIELDS = (
    "numero_fattura",
    "tipologia",
    "importo",
    "iva",
    "id_cliente",
    "residenza_cliente",
    "data_fattura",
    "numero_fornitore",
)
_PARSERS = {
    "numero_fattura": try_int,
    "importo": try_decimal_comma,
    "iva": try_decimal_comma,
    "id_cliente": try_int,
    "data_fattura": try_day_first,
    "numero_fornitore": try_int,
}


def decode_invoice_files(files: DataFrame) -> DecodeResult:
    """Parse invoice files into typed rows.

    A file is rejected if it is malformed, or if any record has too many fields or an unparseable
    value. The tax rate ``iva`` is truncated to an integer and defaults to 0 when missing.
    """

    def to_struct(fields: Column) -> Column:
        raw_values = map_fields_by_position(fields, FIELDS)
        return record(
            **{name: restore_nulls(value) for name, value in raw_values.items()}
        )

    files = with_columns_evaluated_once(
        split_csv(files), invoices=F.transform("records", to_struct)
    )
    reject_reason = first_matching_label(
        {
            "malformed": F.isnull("records"),
            "too many fields": F.exists(
                "records", lambda row: F.array_size(row) > len(FIELDS)
            ),
            **build_parse_error_checks("invoices", _PARSERS),
        }
    )
    columns = {name: _PARSERS.get(name, F.col)(f"record.{name}") for name in FIELDS}
    columns["iva"] = fill_null_int(columns["iva"])
    return DecodeResult.from_lists(
        files, ["file_id"], "invoices", reject_reason
    ).select(**columns)


def read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read invoices from all accepted files for use by other jobs, without storing them."""
    return decode_invoice_files(read_files(spark, data_dir, "invoice_files")).rows


def invoice_csv_import(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import the invoice files: one typed row per record of every accepted file."""
    decoded = decode_invoice_files(read_files(spark, data_dir, "invoice_files"))
    return decoded.store(f"{job_root(spark, 'import', root)}/invoices").rows


def invoice_date_misreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and count the invoice dates for which default parsing differs from day-first parsing."""
    files = split_csv(read_files(spark, data_dir, "invoice_files"))
    date_text = map_fields_by_position("fields", FIELDS)["data_fattura"].alias(
        "date_text"
    )
    counts = (
        files.select(F.explode("records").alias("fields")).groupBy(date_text).count()
    )
    parsed = with_columns_evaluated_once(
        counts,
        day_first=try_day_first("date_text"),
        default_date=try_default_date("date_text"),
    )
    return parsed.where(~F.equal_null("day_first", "default_date")).selectExpr(
        "date_text", "day_first", "default_date", "count AS record_count"
    )


def invoice_null_conversions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Convert the nullable supplier number using four null-handling strategies.

    The outputs are a strict integer, an integer with a default, a string, and a string with nulls
    restored. The strict conversion fails for a whole file if any supplier number is missing.
    Those files are reported, and their strict values are null.
    """
    root = job_root(spark, "import", root)
    invoices = invoice_csv_import(spark, data_dir, root)
    failures = Table(
        spark, f"{root}/strict_supplier_failures", "file_id bigint, refusal string"
    )
    files_with_nulls = (
        invoices.where("numero_fornitore IS NULL").select("file_id").distinct()
    )
    failures.replace(
        files_with_nulls.withColumn("refusal", F.lit("missing numero_fornitore"))
    )
    log_rejected_inputs(failures.read(), failures.path)

    supplier_col = "numero_fornitore"
    return invoices.join(failures.read(), "file_id", "left").select(
        "file_id",
        "numero_fattura",
        F.when(F.isnull("refusal"), to_int_strict(supplier_col)).alias(
            "supplier_strict"
        ),
        fill_null_int(supplier_col).alias("supplier_filled"),
        to_text(supplier_col).alias("supplier_text"),
        restore_nulls(to_text(supplier_col)).alias("supplier_restored"),
    )
