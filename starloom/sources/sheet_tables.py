"""Combine sheets from multiple workbooks into typed tables, one per sheet name.

Columns are matched across files by header, and their types are inferred from the cell values.
Numeric columns often contain hand-typed notes, so inference tolerates a few mismatched cells.
These go to the table's ``unfit`` column, a map from column name to text, so no data is lost.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label
from starloom.functions.numbers import try_exact_int
from starloom.operators.execution import prepare_skewed_join
from starloom.sources.workbooks import column_name
from starloom.storage import stage

# Minimum fraction of a column's cells that must be dates or numbers to infer that type.
_TYPE_INFERENCE_THRESHOLD = 0.9


def infer_column_types(rows: DataFrame) -> DataFrame:
    """Infer column types across all files as ``(sheet_name, name, column_no, data_type)``.

    A header-only column is typed as string. A sheet with no cells yields one row of nulls.
    """
    cells = rows.select("sheet_name", "row_no", F.explode_outer("cells").alias("cell"))
    cells = cells.withColumn("value", F.when(F.col("row_no") > 1, F.col("cell")))
    min_count = F.count("value") * _TYPE_INFERENCE_THRESHOLD
    numeric_count = F.count("value.number_value")
    type_checks = {
        "date": F.count("value.date_value") >= min_count,
        "bigint": (numeric_count >= min_count)
        & (F.count(try_exact_int("value.number_value")) == numeric_count),
        "double": numeric_count >= min_count,
    }
    name = F.when(F.isnotnull("cell"), column_name(F.col("cell"))).alias("name")
    return cells.groupBy("sheet_name", name).agg(
        F.min("cell.column_no").alias("column_no"),
        F.coalesce(
            F.when(min_count > 0, first_matching_label(type_checks)), F.lit("string")
        ).alias("data_type"),
    )


@dataclass(frozen=True)
class SheetTables:
    """The ``rows`` and inferred ``columns`` of all sheets. Wide tables are built on demand."""

    rows: DataFrame
    columns: DataFrame

    def __getitem__(self, sheet_name: str) -> DataFrame:
        """Return a sheet as ``file_id``, ``row_no``, one typed column per header, and ``unfit``."""
        sheet_filter = F.col("sheet_name") == sheet_name
        columns = (
            self.columns.where(sheet_filter).orderBy("column_no", "name").collect()
        )
        if not columns:
            raise KeyError(sheet_name)
        column_types = {
            column.name: column.data_type for column in columns if column.name
        }
        return _build_wide_table(
            self.rows.where(sheet_filter & (F.col("row_no") > 1)), column_types
        )

    def listing(self) -> DataFrame:
        """List the rows of all tables, each as a JSON ``record`` with its ``table_columns``.

        An empty table is listed once, with nulls. Cells that do not match their column's type are
        serialized as strings.
        """
        column = F.when(F.isnotnull("name"), F.struct("column_no", "name", "data_type"))
        schemas = self.columns.groupBy("sheet_name").agg(
            F.sort_array(F.collect_list(column)).alias("all")
        )
        schemas = schemas.selectExpr(
            "sheet_name",
            "map_from_arrays(all.name, all.data_type) AS types",
            "array_join(transform(all, c -> c.name || ' ' || c.data_type), ', ') AS table_columns",
        )

        def serialize_cell(cell: Column) -> Column:
            name = column_name(cell)
            casts = _cast_to_each_type(cell)
            typed = [
                F.when(F.col("types")[name] == data_type, v)
                for data_type, v in casts.items()
            ]
            values = [value.cast("variant") for value in (*typed, casts["string"])]
            return F.to_json(F.create_map(name, F.coalesce(*values)))

        members = F.transform(
            F.transform("cells", serialize_cell),
            lambda text: F.substr(text, F.lit(2), F.length(text) - 2),
        )
        record = F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
        rows = self.rows.where("row_no > 1")
        records = rows.join(prepare_skewed_join(schemas), "sheet_name")
        records = records.select(
            "sheet_name", "file_id", "row_no", "table_columns", record.alias("record")
        )
        empty_sheets = schemas.join(
            rows.select("sheet_name").distinct(), "sheet_name", "left_anti"
        )
        return records.unionByName(empty_sheets.drop("types"), allowMissingColumns=True)


def build_typed_tables(rows: DataFrame) -> SheetTables:
    """Build typed tables from workbook rows. Cost does not depend on the number of sheet names."""
    rows = stage(rows.sortWithinPartitions("sheet_name"))
    return SheetTables(rows, stage(infer_column_types(rows)))


def _build_wide_table(rows: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    rows = rows.withColumn("names", F.transform("cells", column_name))
    typed_cols, mismatch_entries = [], []
    for name, alias in zip(
        column_types,
        _deduplicate_column_names(column_types, taken=["file_id", "row_no", "unfit"]),
    ):
        casts = _cast_to_each_type(
            F.get("cells", (F.array_position("names", name) - 1).cast("int"))
        )
        typed_cols.append(casts[column_types[name]].alias(alias))
        mismatch_entries += [
            F.lit(name),
            F.when(F.isnull(casts[column_types[name]]), casts["string"]),
        ]
    mismatches = F.create_map(*mismatch_entries).cast("map<string, string>")
    mismatches = F.map_filter(mismatches, lambda _, text: F.isnotnull(text))
    mismatches = F.when(F.size(mismatches) > 0, mismatches)
    return rows.select("file_id", "row_no", *typed_cols, mismatches.alias("unfit"))


def _cast_to_each_type(cell: Column) -> dict[str, Column]:
    """Cast a cell to each type, with null on a mismatch. Casting to string always succeeds."""
    typed = {
        "date": cell["date_value"],
        "bigint": try_exact_int(cell["number_value"]),
        "double": cell["number_value"],
    }
    string_values = [value.cast("string") for value in typed.values()]
    return {**typed, "string": F.coalesce(cell["text_value"], *string_values)}


def _deduplicate_column_names(names: Iterable[str], taken: Iterable[str]) -> list[str]:
    """Append underscores to names that would collide under Spark's case-insensitive resolution."""
    seen, unique_names = set(taken), []
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names
