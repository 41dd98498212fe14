"""Import Excel workbooks of invoice lines, invoices and suppliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import try_exact_int
from starloom.plans.inputs import read_files
from starloom.sources.decoded import DecodeResult
from starloom.sources.sheet_tables import SheetTables, infer_column_types
from starloom.sources.workbooks import (
    read_excel_sheet,
    read_excel_sheets,
    explode_sheet_cells,
    count_sheet_rows,
)
from starloom.storage import Table, job_root


def decode_invoice_lines(
    files: DataFrame, sheet: str = "Tabelle1", letters: str = "A:D,F"
) -> DecodeResult:
    """Parse invoice lines from five sheet columns: number, date, item, quantity and amount.

    A cell that does not match its column's expected type becomes null.
    """
    invoice_no, line_date, item, quantity, amount = (
        F.get("cells", index) for index in range(5)
    )
    return read_excel_sheet(files, sheet, letters).select(
        "row_no",
        numero_fattura=try_exact_int(invoice_no["number_value"]),
        data_riga=line_date["date_value"],
        articolo=item["text_value"],
        quantita=quantity["number_value"],
        importo=amount["number_value"],
    )


def workbook_detail_import(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    sheet: str = "Tabelle1",
    letters: str = "A:D,F",
) -> DataFrame:
    """Import invoice lines from the given sheet and column range of each workbook."""
    decoded = decode_invoice_lines(
        read_files(spark, data_dir, "workbook_files"), sheet, letters
    )
    return decoded.store(f"{job_root(spark, 'import', root)}/invoice_lines").rows


def workbook_sheets_import(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    sheet: str | None = None,
) -> DataFrame:
    """Import all sheets of all workbooks, or the one named ``sheet``, as a table of typed cells."""
    rows = _import_rows(spark, data_dir, job_root(spark, "import", root), sheet)
    return explode_sheet_cells(rows).drop("name")


def workbook_sheet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data rows in each sheet of every workbook."""
    return count_sheet_rows(
        read_excel_sheets(read_files(spark, data_dir, "workbook_files")).rows
    )


def workbook_typed_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store one table per sheet name, inferring its schema from the headers and cell values.

    Schemas differ between tables, so each result row holds its table's column names and types,
    and its values as JSON. Use :func:`stored_sheet_tables` to read the individual tables.
    """
    root = job_root(spark, "import", root)
    column_types = infer_column_types(_import_rows(spark, data_dir, root))
    Table(spark, f"{root}/sheet_columns", column_types.schema).replace(column_types)
    return stored_sheet_tables(spark, root).listing()


def stored_sheet_tables(spark: SparkSession, root: str) -> SheetTables:
    """Read the tables :func:`workbook_typed_tables` stored under ``root``, keyed by sheet name."""
    tables = (
        Table(spark, f"{root}/sheet_{suffix}", "sheet_name string")
        for suffix in ("rows", "columns")
    )
    return SheetTables(*(table.read() for table in tables))


def _import_rows(
    spark: SparkSession, data_dir: str, root: str, sheet: str | None = None
) -> DataFrame:
    decoded = read_excel_sheets(read_files(spark, data_dir, "workbook_files"), sheet)
    return decoded.store(f"{root}/sheet_rows").rows
