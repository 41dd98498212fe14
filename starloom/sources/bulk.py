"""Path-based file readers. CSV files of any size are split across tasks, even with quoted newlines.

:func:`read_csv` supports all options and reports rejected files. The convenience readers cover
common use cases and fail the job if any file is rejected.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starloom.functions.columns import first_matching_label
from starloom.functions.dates import try_day_first, try_default_datetime
from starloom.functions.numbers import try_decimal_comma, try_int
from starloom.functions.text import is_longer_than
from starloom.operators.profiling import inferred_type
from starloom.sources.decoded import DecodeResult
from starloom.sources.delimited import map_fields_by_position
from starloom.sources.large_csv import read_records
from starloom.storage import stage

_POSITION_COLUMNS = ("file_name", "record_no")


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    *,
    sep: str = ";",
    names: Sequence[str] | None = None,
    usecols: Collection[str] | None = None,
    dtype: Mapping[str, str] | None = None,
    infer_numbers: bool = False,
    decimal: str = ",.",
    dayfirst: bool = False,
    na_values: Collection[str] = (),
    skiprows: int = 0,
    nrows: int | None = None,
) -> DecodeResult:
    """Read CSV files into rows of ``file_name``, ``record_no`` (1-based) and the selected columns.

    The first ``skiprows`` records of each file are skipped. The next record is the header, unless
    ``names`` supplies the column names by position. At most ``nrows`` data records are read per
    file. Missing trailing fields and values in ``na_values`` become null. ``usecols`` selects
    columns, which keep the order of ``names`` or of the first file's header.

    Columns are strings unless ``dtype`` specifies a Spark type or ``infer_numbers`` finds them to
    be entirely numeric. ``decimal`` lists the allowed decimal separators. Dates are parsed as
    day-first if ``dayfirst`` is set; otherwise ISO, month-first and day-first are tried in order.

    An entire file is rejected if it is malformed or not UTF-8, if its header lacks a selected
    column, or if a data record has too many fields or an unparseable value in a selected column.
    """
    records_df = read_records(spark, path, sep)
    record_offset = skiprows + (names is None)
    record_no = F.col("record_no") - record_offset
    is_data = record_no > 0 if nrows is None else record_no.between(1, nrows)
    data_df = records_df.where(is_data | F.isnotnull("fault")).withColumn(
        "record_no", record_no
    )
    error_checks = _build_text_error_checks()
    if names is None:
        headers_df = records_df.where((record_no == 0) & F.isnull("fault"))
        headers_df = stage(headers_df.selectExpr("file_name", "fields AS header"))
        first_header = headers_df.agg(F.min_by("header", "file_name")).first()[0] or []
        selected_names = _select_column_names(
            [*filter(None, first_header), *(usecols or ())], usecols
        )
        # Add a placeholder row per header so that files with no data rows are also validated.
        data_df = data_df.unionByName(
            headers_df.select("file_name"), allowMissingColumns=True
        )
        data_df, header = data_df.join(headers_df, "file_name", "left"), F.col("header")
        column_indices = {
            name: (F.array_position(header, name) - 1).cast("int")
            for name in selected_names
        }
        error_checks |= {
            f"no column {name}": index < 0 for name, index in column_indices.items()
        }
    else:
        header = F.lit(list(names))
        column_indices = {
            name: names.index(name) for name in _select_column_names(names, usecols)
        }
    if unknown_columns := {*(usecols or ()), *(dtype or ())} - set(column_indices):
        raise ValueError(
            f"{path} has no column {', '.join(sorted(unknown_columns))} to keep"
        )

    raw_columns = {
        name: F.get("fields", index) for name, index in column_indices.items()
    }
    if na_values:
        raw_columns = {
            name: F.when(~text.isin(*na_values), text)
            for name, text in raw_columns.items()
        }
    types = (
        _infer_numeric_types(data_df, raw_columns, decimal) if infer_numbers else {}
    ) | dict(dtype or {})
    typed_columns = {
        n: _converted(t, types[n], decimal, dayfirst)
        for n, t in raw_columns.items()
        if n in types
    }
    error_checks["too many fields"] = F.array_size("fields") > F.array_size(header)
    for name, value in typed_columns.items():
        error_checks[f"unreadable {name}"] = F.isnotnull(raw_columns[name]) & F.isnull(
            value
        )
    # Append an underscore to source column names that collide with the metadata columns.
    columns = {
        name + "_" * (name.lower() in (*_POSITION_COLUMNS, "refusal")): column
        for name, column in (raw_columns | typed_columns).items()
    }
    return _reject_invalid_files(data_df, columns, error_checks)


def decode_positional(
    spark: SparkSession,
    path: str | list[str],
    columns: Sequence[str],
    max_field_length: int | None = None,
    sep: str = ";",
    quoted_fields: bool = True,
) -> DecodeResult:
    """Read string fields by position with strict validation, skipping the header.

    Files are rejected as in :func:`read_csv`, and also if a record has too few fields or a field
    longer than ``max_field_length`` characters.
    """
    data_df = read_records(spark, path, sep, quoted_fields).where(
        "record_no > 1 OR fault IS NOT NULL"
    )
    error_checks = _build_text_error_checks() | {
        "wrong_width": F.array_size("fields") != len(columns)
    }
    if max_field_length is not None:
        error_checks["too_long"] = F.exists(
            "fields", lambda text: is_longer_than(text, max_field_length)
        )
    return _reject_invalid_files(
        data_df, map_fields_by_position("fields", columns), error_checks
    )


def read_delimited(
    spark: SparkSession, path: str, columns: Sequence[str], sep: str = ";"
) -> DataFrame:
    """Read string fields by position, skipping the header line.

    Quotes are treated as literal characters. A malformed line fails the job.
    """
    schema = StructType([StructField(name, StringType()) for name in columns])
    # With column pruning, Spark misses wrong field counts when a query reads only some columns.
    reader = spark.read.options(quote="", columnPruning=False)
    return reader.csv(path, schema, sep, header=True, mode="FAILFAST")


def read_quoted_csv(
    spark: SparkSession, path: str, columns: Sequence[str], sep: str = ";"
) -> DataFrame:
    """Like :func:`read_delimited`, but supports quoted fields."""
    return (
        decode_positional(spark, path, columns, sep=sep)
        .all_rows()
        .drop(*_POSITION_COLUMNS)
    )


def read_csv_columns(
    spark: SparkSession, path: str, usecols: Sequence[str], **options
) -> DataFrame:
    """Read the ``usecols`` columns by header name, in file order, inferring numeric types."""
    decoded = read_csv(spark, path, usecols=usecols, infer_numbers=True, **options)
    return decoded.all_rows().drop(*_POSITION_COLUMNS)


def read_csv_headerless(
    spark: SparkSession, path: str, names: Sequence[str], **options
) -> DataFrame:
    """Read headerless CSV files using the given column names, inferring numeric types."""
    decoded = read_csv(spark, path, names=names, infer_numbers=True, **options)
    return decoded.all_rows().drop(*_POSITION_COLUMNS)


def read_csv_typed(
    spark: SparkSession,
    path: str,
    parse_dates: Sequence[str] = (),
    dayfirst: bool = False,
    dtype: Mapping[str, str] | None = None,
    **options,
) -> DataFrame:
    """Read CSV files with explicit types. Without ``dayfirst``, ``01/03/2017`` is 3 January."""
    types = dict.fromkeys(parse_dates, "timestamp_ntz") | dict(dtype or {})
    return (
        read_csv(spark, path, dtype=types, dayfirst=dayfirst, **options)
        .all_rows()
        .drop(*_POSITION_COLUMNS)
    )


def read_csv_rows(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    skiprows: int,
    nrows: int,
    **options,
) -> DataFrame:
    """Read ``nrows`` records per file after ``skiprows``, with ``file_name`` and ``line_no``."""
    df = read_csv(
        spark, path, names=names, skiprows=skiprows, nrows=nrows, **options
    ).all_rows()
    df = df.withColumn("record_no", F.col("record_no") + skiprows)
    return df.withColumnRenamed("record_no", "line_no")


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read files that each contain a JSON array of objects, preserving nested fields.

    Without a ``schema``, one is inferred from all files, with its fields in alphabetical order.
    JSON arrays are not splittable, so each file is read by one task. Malformed files fail the job.
    """
    return spark.read.json(path, schema, multiLine=True, mode="FAILFAST")


def head_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first rows of a file-backed DataFrame, ordered by file path and then position."""
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return (
        df.withColumn("_place", sort_key)
        .orderBy("_place")
        .limit(num_rows)
        .drop("_place")
    )


def _select_column_names(
    names: Sequence[str], usecols: Collection[str] | None
) -> list[str]:
    return [name for name in dict.fromkeys(names) if usecols is None or name in usecols]


def _build_text_error_checks() -> dict[str, Column]:
    return {error: F.col("fault") == error for error in ("not UTF-8", "malformed")}


def _converted(
    text: Column, type_name: str, marks: str, dayfirst: bool = False
) -> Column:
    """Convert a string column to the given Spark type, returning null for unparseable values."""
    match DataType.fromDDL(type_name):
        case IntegralType():
            return try_int(text).try_cast(type_name)
        case FractionalType():
            for disallowed_mark in set(",.") - set(marks):
                text = F.when(~text.contains(disallowed_mark), text)
            return try_decimal_comma(text, type_name)
        case DateType() | TimestampNTZType():
            return (try_day_first if dayfirst else try_default_datetime)(text).cast(
                type_name
            )
    return text.try_cast(type_name)


def _infer_numeric_types(
    df: DataFrame, raw_columns: Mapping[str, Column], marks: str
) -> dict[str, str]:
    """Infer types for all-numeric columns. Spark's own inference does not handle decimal commas."""
    parsers = {
        name: partial(_converted, type_name=name, marks=marks)
        for name in ("long", "double")
    }
    _, *type_names = df.agg(
        F.count("*"), *[inferred_type(t, parsers) for t in raw_columns.values()]
    ).first()
    return {
        name: type_name
        for name, type_name in zip(raw_columns, type_names)
        if type_name in parsers
    }


def _reject_invalid_files(
    records_df: DataFrame,
    columns: Mapping[str, Column],
    error_checks: Mapping[str, Column],
) -> DecodeResult:
    """Return the rows of valid files and, for each invalid file, the first check it fails."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    validated_df = stage(
        records_df.select(
            *_POSITION_COLUMNS,
            *aliased_columns,
            first_matching_label(error_checks).alias("refusal"),
        )
    )
    precedence = F.array_position(F.lit(list(error_checks)), F.col("refusal"))
    errors_by_file = validated_df.where("refusal IS NOT NULL").groupBy("file_name")
    rejected_df = stage(
        errors_by_file.agg(F.min_by("refusal", precedence).alias("refusal"))
    )
    accepted_df = validated_df.where("record_no IS NOT NULL").join(
        rejected_df, "file_name", "left_anti"
    )
    return DecodeResult(
        accepted_df.unionByName(rejected_df, allowMissingColumns=True), ("file_name",)
    )
