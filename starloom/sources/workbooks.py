"""Read Excel workbooks from a DataFrame of ``(file_id, content)``. Row 1 of a sheet is its header.

A cell is text, a number or a date; formulas use their cached result, and any other cell is treated
as empty. Files are unpacked in parallel, and all later steps are DataFrame operations.
"""

import re
from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.sources import xlsx
from starloom.sources.decoded import DecodeResult

cloudpickle.register_pickle_by_value(xlsx)

_ROW_SCHEMA = """
    file_id bigint, sheet_no int, sheet_name string, row_no int,
    cells array<struct<
        column_no: int, text_value: string, number_value: double, date_value: date,
        header: string, header_repeats: boolean
    >>,
    refusal string
"""
_COLUMN_RANGE = re.compile(r"\s*([A-Za-z]{1,3})(?::([A-Za-z]{1,3}))?\s*")


def parse_column_selection(column_selection: str) -> list[int]:
    """Parse a selection such as ``A:D,F`` into 1-based column numbers."""
    column_numbers = []
    for part in column_selection.split(","):
        match = _COLUMN_RANGE.fullmatch(part)
        if not match:
            raise ValueError(f"not a column or a range of columns: {part!r}")
        first = xlsx.column_number(match[1])
        last = xlsx.column_number(match[2] or match[1])
        column_numbers.extend(range(first, last + 1))
    return column_numbers


def read_excel_sheets(
    files: DataFrame, sheet: str | None = None, columns: Sequence[int] | None = None
) -> DecodeResult:
    """Read ``(sheet_no, sheet_name, row_no, cells)`` for each non-empty row, and always for row 1.

    Spark cannot push filters down into Python, so ``sheet`` and ``columns`` are passed explicitly.
    Files that cannot be opened or lack the requested sheet are rejected.
    """
    schema = StructType.fromDDL(_ROW_SCHEMA)
    selected_columns = None if columns is None else frozenset(columns)
    unpack = partial(
        xlsx.unpack,
        schema=to_arrow_schema(schema),
        sheet=sheet,
        columns=selected_columns,
    )
    return DecodeResult(
        files.select("file_id", "content").mapInArrow(unpack, schema), ("file_id",)
    )


def read_excel_sheet(
    files: DataFrame, sheet: str, column_selection: str
) -> DecodeResult:
    """Read one sheet's data rows as ``row_no`` and ``cells``, with one element per selected column.

    Empty cells are null. Rows with no value in the selected columns are dropped.
    """
    column_numbers = parse_column_selection(column_selection)

    def get_cell(column_no: Column) -> Column:
        return F.get(F.filter("cells", lambda cell: cell["column_no"] == column_no), 0)

    rows = read_excel_sheets(files, sheet, column_numbers).where(F.col("row_no") > 1)
    return rows.select("row_no", cells=F.transform(F.lit(column_numbers), get_cell))


def explode_sheet_cells(rows: DataFrame) -> DataFrame:
    """Return one row per data cell, with its column's ``header`` text and derived ``name``."""
    row_key = ["file_id", "sheet_name", "row_no"]
    cells = rows.where("row_no > 1").select(*row_key, F.explode("cells").alias("cell"))
    value_cols = [
        f"cell.{value_type}_value" for value_type in ("text", "number", "date")
    ]
    name = column_name(F.col("cell")).alias("name")
    return cells.select(*row_key, "cell.column_no", "cell.header", name, *value_cols)


def count_sheet_rows(rows: DataFrame) -> DataFrame:
    """Count the ``data_rows`` of each sheet; 0 for an empty or header-only sheet."""
    sheets = rows.groupBy("file_id", "sheet_no", "sheet_name")
    return sheets.agg(F.count_if(F.col("row_no") > 1).alias("data_rows"))


def column_name(cell: Column) -> Column:
    """Name a cell's column by its header, adding the column number if it is missing or duplicated."""
    header = F.when(cell["header"] != "", cell["header"])
    suffixed_name = F.concat_ws(
        "_", F.coalesce(header, F.lit("column")), cell["column_no"]
    )
    return F.coalesce(F.when(~cell["header_repeats"], header), suffixed_name)
