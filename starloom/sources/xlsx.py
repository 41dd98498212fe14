"""Parse xlsx files inside Spark tasks, as it is the only source format Spark cannot read natively.

This module is shipped to the executors with the job, so it imports nothing from the package.
"""

import datetime
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

# IDs of the built-in date formats: general, East Asian and Thai.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 22, 27, 28, 29, 30, 31, 36, 50, 51, 54, 57, 58}
_DATE_FORMAT_IDS |= {71, 72, 73, 74, 77, 81}
_FORMAT_LITERALS = r'"[^"]*"|\[[^\]]*\]|[\\_*].'
_EXCEL_EPOCH = datetime.date(1899, 12, 30)
_MAX_DATE_SERIAL = (datetime.date.max - _EXCEL_EPOCH).days
# Excel's row and column limits per worksheet.
_LAST_ROW, _LAST_COLUMN = 1_048_576, 16_384
_SUPPORTED_COMPRESSIONS = {zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED}
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)
_ROWS_PER_BATCH = 5_000


class _Cell(NamedTuple):
    column_no: int
    text: str | None = None
    number: float | None = None
    date: datetime.date | None = None


def column_number(letters: str) -> int:
    """Convert column letters to a 1-based index, e.g. ``A`` to 1 and ``AA`` to 27."""
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def unpack(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    sheet: str | None,
    columns: Collection[int] | None,
) -> Iterator[pa.RecordBatch]:
    """Parse ``(file_id, content)`` batches into sheet rows, or one error row per rejected file."""
    buffer: list[dict] = []
    for batch in batches:
        for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
            try:
                rows = list(_Workbook(content.as_py()).rows(sheet, columns))
            except _CORRUPT_FILE_ERRORS:
                rows = [{"refusal": "cannot be opened"}]
            rows = rows or [{"refusal": "lacks the sheet"}]
            buffer.extend({"file_id": file_id, **row} for row in rows)
            if len(buffer) >= _ROWS_PER_BATCH:
                yield from pa.Table.from_pylist(buffer, schema).to_batches(
                    _ROWS_PER_BATCH
                )
                buffer = []
    yield from pa.Table.from_pylist(buffer, schema).to_batches()


class _Workbook:
    """An open xlsx archive, with the shared strings and styles that its cells reference."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        if any(
            part.compress_type not in _SUPPORTED_COMPRESSIONS
            for part in self._archive.infolist()
        ):
            raise ValueError("not compressed like a workbook")
        self._book = self._links_of("")["officeDocument"]
        self._links = self._links_of(self._book)
        shared_strings = self._elements(self._links.get("sharedStrings"), "{*}si")
        self._texts = [_text(item) for item in shared_strings]
        self._date_styles = self._find_date_styles()

    def rows(
        self, sheet: str | None, columns: Collection[int] | None
    ) -> Iterator[dict]:
        """Yield the non-empty rows of one or all sheets, always including each sheet's row 1."""
        for sheet_no, entry in enumerate(
            self._elements(self._book, "{*}sheets/{*}sheet"), start=1
        ):
            attributes = {
                _strip_namespace(name): value for name, value in entry.items()
            }
            if sheet not in (None, attributes["name"]):
                continue
            elements = self._row_elements(self._links[attributes["id"]])
            rows = {1: []} | {
                row_no: list(self._cells(row, columns)) for row_no, row in elements
            }
            headers = _parse_headers(rows[1])
            sheet_metadata = {"sheet_no": sheet_no, "sheet_name": attributes["name"]}
            for row_no, cells in rows.items():
                if cells or row_no == 1:
                    labelled = [
                        cell + headers.get(cell.column_no, (None, False))
                        for cell in cells
                    ]
                    yield {**sheet_metadata, "row_no": row_no, "cells": labelled}

    def _row_elements(self, part: str) -> Iterator[tuple[int, Element]]:
        row_no = 0
        for _, element in ElementTree.iterparse(self._archive.open(part)):
            if element.tag.endswith("}row"):
                row_no = _check_sheet_bounds(
                    int(element.get("r", row_no + 1)), _LAST_ROW
                )
                yield row_no, element
                element.clear()

    def _cells(self, row: Element, columns: Collection[int] | None) -> Iterator[_Cell]:
        namespace = row.tag.removesuffix("row")
        column_no = 0
        for cell in row.findall(f"{namespace}c"):
            letters = cell.get("r", "").rstrip("0123456789")
            column_no = _check_sheet_bounds(
                column_number(letters) or column_no + 1, _LAST_COLUMN
            )
            if columns is not None and column_no not in columns:
                continue
            cell_type = cell.get("t", "n")
            value = cell.findtext(f"{namespace}v")
            if cell_type == "n" and value:
                date = (
                    _serial_to_date(float(value))
                    if cell.get("s", "0") in self._date_styles
                    else None
                )
                yield (
                    _Cell(column_no, date=date)
                    if date
                    else _Cell(column_no, number=float(value))
                )
            elif cell_type == "s" and value:
                yield _Cell(column_no, text=self._texts[int(value)])
            elif cell_type == "str" and value is not None:
                yield _Cell(column_no, text=value)
            elif (
                cell_type == "inlineStr"
                and (inline := cell.find(f"{namespace}is")) is not None
            ):
                yield _Cell(column_no, text=_text(inline))

    def _find_date_styles(self) -> set[str]:
        styles = self._links.get("styles")
        date_formats = set(_DATE_FORMAT_IDS)
        for custom_format in self._elements(styles, "{*}numFmts/{*}numFmt"):
            placeholders = re.sub(
                _FORMAT_LITERALS, "", custom_format.attrib["formatCode"]
            )
            if re.search("[dy]|mmm", placeholders.lower()):
                date_formats.add(int(custom_format.attrib["numFmtId"]))
        return {
            str(index)
            for index, style in enumerate(self._elements(styles, "{*}cellXfs/{*}xf"))
            if int(style.get("numFmtId", 0)) in date_formats
        }

    def _links_of(self, part: str) -> dict[str, str]:
        """Return the target paths of ``part``'s relationships, keyed by both ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in self._elements(posixpath.join(folder, "_rels", f"{name}.rels"), "*"):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return targets

    def _elements(self, part: str | None, path: str) -> list[Element]:
        return (
            ElementTree.fromstring(self._archive.read(part)).findall(path)
            if part
            else []
        )


def _check_sheet_bounds(number: int, limit: int) -> int:
    if not 1 <= number <= limit:
        raise ValueError(f"no sheet has row or column {number}")
    return number


def _parse_headers(header_row: list[_Cell]) -> dict[int, tuple[str | None, bool]]:
    """Map each column number to its header text and whether it duplicates an earlier header."""
    first_column_by_text = {cell.text: cell.column_no for cell in reversed(header_row)}
    return {
        c.column_no: (c.text, first_column_by_text[c.text] != c.column_no)
        for c in header_row
    }


def _serial_to_date(serial: float) -> datetime.date | None:
    """Convert a serial number in Excel's 1900 date system, which treats 1900 as a leap year."""
    if not 1 <= serial < _MAX_DATE_SERIAL + 1:
        return None
    return _EXCEL_EPOCH + datetime.timedelta(days=int(serial) + (serial < 60))


def _text(item: Element) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
    nodes = [
        node
        for child in item
        if _strip_namespace(child.tag) != "rPh"
        for node in child.iter()
    ]
    return "".join(
        node.text or "" for node in nodes if _strip_namespace(node.tag) == "t"
    )


def _strip_namespace(tag: str) -> str:
    return tag.rpartition("}")[2]
