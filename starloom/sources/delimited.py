"""Parse delimited text from a DataFrame with one row per file.

Spark's CSV reader works on paths, assumes one header for all files and silently repairs broken
quoting. Here each file has its own header and is validated as a whole, so the text is split
with regular expressions instead. They never backtrack, so run time is linear in the file size.

A leading byte order mark and empty lines are skipped, LF or CRLF ends a record, and an empty
field is null.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import ColumnOrName, Parsers, as_column, record
from starloom.operators.execution import with_columns_evaluated_once

_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = f'{_UNCLOSED_FIELD_PATTERN}"'


def split_csv(files: DataFrame, separator: str = ";") -> DataFrame:
    """Replace ``content`` with ``records``, an array of field arrays; null for a malformed file.

    A field that starts with a quote runs to its closing quote and may contain separators, line
    breaks and doubled quotes; other quotes are literal. A file is malformed if a quoted field is
    never closed or other text follows its closing quote.
    """
    escaped_sep = re.escape(separator)
    record_pattern = _record_pattern(escaped_sep)
    # If no record matches, capture the rest of the file as the last element, which fails validation.
    line_pattern = rf"\G(?:\r?\n)*+(?!\z)({record_pattern}(?=\r?\n|\z)|(?s:.++))"
    files = with_columns_evaluated_once(
        files, _lines=F.regexp_extract_all(_text(), F.lit(line_pattern), 1)
    )

    def unquote(text: Column) -> Column:
        inner = F.substr(text, F.lit(2), F.length(text) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(F.startswith(text, F.lit('"')), unescaped).otherwise(text)

    def split_fields(line: Column) -> Column:
        field_pattern = F.lit(
            rf"\G({_QUOTED_FIELD_PATTERN}|[^{escaped_sep}]*+){escaped_sep}"
        )
        raw_fields = F.regexp_extract_all(
            F.concat(line, F.lit(separator)), field_pattern, 1
        )
        unquoted_fields = F.when(
            F.contains(line, F.lit('"')), F.transform(raw_fields, unquote)
        )
        return _empty_to_null(unquoted_fields.otherwise(F.split(line, escaped_sep)))

    last_line = F.coalesce(F.try_element_at("_lines", F.lit(-1)), F.lit(""))
    is_well_formed = F.regexp_like(last_line, F.lit(rf"\A{record_pattern}\z"))
    records = F.when(is_well_formed, F.transform("_lines", split_fields))
    return with_columns_evaluated_once(files, records=records).drop("content", "_lines")


def split_plain(files: DataFrame, separator: str = ";") -> DataFrame:
    """Split like :func:`split_csv`, but treat quotes as literal, so no file is malformed."""
    escaped_sep = re.escape(separator)
    lines = F.array_remove(F.split(_text(), r"\r?\n"), "")
    records = F.transform(
        lines, lambda line: _empty_to_null(F.split(line, escaped_sep))
    )
    return with_columns_evaluated_once(files, records=records).drop("content")


def is_complete_record(line: ColumnOrName, separator: str) -> Column:
    """Check whether a line, without its line feed, is exactly one well-formed record."""
    return F.regexp_like(
        line, F.lit(rf"\A{_record_pattern(re.escape(separator))}\r?\z")
    )


def ends_within_quotes(line: ColumnOrName, separator: str) -> Column:
    """Check whether a line is a well-formed start of a record and ends inside a quoted field."""
    escaped_sep = re.escape(separator)
    return F.regexp_like(
        line,
        F.lit(
            rf"\A(?:{_field_pattern(escaped_sep)}{escaped_sep})*+{_UNCLOSED_FIELD_PATTERN}\z"
        ),
    )


def slice_records(offset: int, limit: int | None = None) -> Column:
    """Return at most ``limit`` of a file's ``records``, skipping the first ``offset``."""
    return F.slice(
        "records", offset + 1, F.array_size("records") if limit is None else limit
    )


def map_fields_by_position(
    fields: ColumnOrName, names: Sequence[str]
) -> dict[str, Column]:
    """Map ``names`` to a record's fields by position. Missing trailing fields are null."""
    return {name: F.get(fields, index) for index, name in enumerate(names)}


def map_fields_by_header(
    files: DataFrame, names: Sequence[str], offset: int = 0, limit: int | None = None
) -> DataFrame:
    """Convert ``records`` to an array of structs by looking up ``names`` in each file's header.

    The header is the record at index ``offset``; a duplicate name resolves to its first occurrence.
    A missing field or column is null; ``missing_columns`` lists the names absent from the header.
    """
    header = F.coalesce(F.get("records", offset), F.array())
    positions = F.array(*[F.array_position(header, name) for name in names])
    files = with_columns_evaluated_once(
        files, _places=F.transform(positions, lambda pos: (pos - 1).cast("int"))
    )

    def to_struct(fields: Column) -> Column:
        return record(
            **{name: F.get(fields, F.get("_places", i)) for i, name in enumerate(names)}
        )

    missing = F.filter(F.lit(list(names)), lambda _, i: F.get("_places", i) < 0)
    structs = F.transform(slice_records(offset + 1, limit), to_struct)
    return files.withColumns({"records": structs, "missing_columns": missing}).drop(
        "_places"
    )


def build_parse_error_checks(
    records: ColumnOrName, parsers: Parsers
) -> dict[str, Column]:
    """Build a labeled check per field of an array of structs, true if any value fails to parse."""

    def has_parse_error(name: str) -> Column:
        def is_unparseable(text: Column) -> Column:
            return F.isnotnull(text) & F.isnull(parsers[name](text))

        return F.exists(as_column(records)[name], is_unparseable)

    return {f"unreadable {name}": has_parse_error(name) for name in parsers}


def _field_pattern(escaped_sep: str) -> str:
    return rf'(?:{_QUOTED_FIELD_PATTERN}|(?!")(?:[^{escaped_sep}\r\n]++|\r(?!\n))*+)'


def _record_pattern(escaped_sep: str) -> str:
    return rf"{_field_pattern(escaped_sep)}(?:{escaped_sep}{_field_pattern(escaped_sep)})*+"


def _text() -> Column:
    has_bom = F.startswith("content", F.lit("\ufeff"))
    return F.when(has_bom, F.substr("content", F.lit(2))).otherwise(F.col("content"))


def _empty_to_null(fields: Column) -> Column:
    return F.transform(fields, lambda text: F.when(F.octet_length(text) > 0, text))
