"""Readers for the multiline nucleotide sequence formats FASTA and GenBank."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import ColumnOrName
from starloom.functions.text import split_element, text_after
from starloom.operators.execution import with_columns_evaluated_once
from starloom.operators.reshape import explode_list
from starloom.sources.folders import read_pieces, read_splits, with_preceding_count

# Make ^ and $ match on every line, with line feed as the only line terminator.
_MULTILINE_FLAGS = "(?dm)"


def read_fasta(files: DataFrame, full_sequence: bool = False) -> DataFrame:
    """Parse FASTA records into ``record_no``, ``accessid``, ``title`` and ``sequenza``.

    Every ``>`` starts a record, even within a line, and text before the first is dropped. The
    sequence is the line after the title, or all following lines concatenated if ``full_sequence``
    is set. It is null if the record has no line break.
    """
    chunks = with_columns_evaluated_once(
        files, pieces=F.split(_strip_carriage_returns(), ">")
    ).drop("content")
    chunks = chunks.withColumn("pieces", F.slice("pieces", 2, F.array_size("pieces")))
    records = explode_list(chunks, "pieces", "record_no", "record")
    header = F.substring_index("record", "\n", 1)
    if full_sequence:
        sequence = F.replace(text_after("record", "\n"), F.lit("\n"))
    else:
        sequence = split_element("record", "\n", 1)
    return records.withColumns(
        {
            "accessid": F.substring_index(header, " ", 1),
            "title": text_after(header, " "),
            "sequenza": sequence,
        }
    ).drop("record")


def read_genbank(files: DataFrame) -> DataFrame:
    """Parse GenBank records into ``record_no``, ``record``, ``accession`` and ``description``.

    A record runs from a line that starts with ``LOCUS`` through the next ``//`` line. Text outside
    records and an unterminated last record are dropped. Keywords match only at the start of a
    line. The definition is unwrapped onto one line and its trailing period is removed.
    """
    chunks = F.split(_strip_carriage_returns(), f"{_MULTILINE_FLAGS}^//$")
    chunks = with_columns_evaluated_once(files, pieces=chunks).drop("content")
    terminated_chunks = F.slice("pieces", 1, F.array_size("pieces") - 1)
    records = F.transform(
        terminated_chunks,
        lambda chunk: F.concat(
            _extract_first_match(chunk, "^LOCUS(?s:.*+)"), F.lit("//")
        ),
    )
    records = with_columns_evaluated_once(
        chunks, records=F.array_compact(records)
    ).drop("pieces")
    records = explode_list(records, "records", "record_no", "record")

    accession = _extract_first_match(
        text_after(_extract_first_match("record", "^ACCESSION.*+"), "ACCESSION"),
        "[^ ]++",
    )
    definition = text_after(
        _extract_first_match("record", r"^DEFINITION.*+(?:\n .*+)*+"), "DEFINITION"
    )
    unwrapped = F.array_join(
        F.transform(F.split(definition, "\n"), lambda line: F.trim(line)), " "
    )
    return records.withColumns(
        {
            "accession": accession,
            "description": F.regexp_replace(unwrapped, r"\.\z", ""),
        }
    )


def read_large_fasta(
    spark: SparkSession, path: str, full_sequence: bool = False
) -> DataFrame:
    """Read files of any size like :func:`read_fasta`. Only one record has to fit in memory."""
    records = read_fasta(_split_before_marker(spark, path, ">"), full_sequence)
    return records.withColumn("record_no", F.col("piece_no")).drop("piece_no")


def read_large_genbank(spark: SparkSession, path: str) -> DataFrame:
    """Read files of any size like :func:`read_genbank`, splitting after each ``//`` line.

    Only one record, with any text before it, has to fit in memory.
    """
    is_terminator = _strip_carriage_returns() == "//"
    scan = read_splits(spark, path, "\n")
    lines = with_preceding_count(scan, "piece_no", is_terminator)
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("split", "serial", "content"))
    ).alias("lines")
    chunks = lines.groupBy("file_name", "piece_no").agg(sorted_lines)
    chunks = chunks.selectExpr(
        "file_name",
        "lines[0].split AS split",
        "lines[0].serial AS serial",
        "array_join(lines.content, '\\n') AS content",
    )
    records = with_preceding_count(read_genbank(chunks), "record_no", F.lit(True), scan)
    return records.withColumn("record_no", F.col("record_no") + 1).drop(
        "split", "serial"
    )


def _split_before_marker(spark: SparkSession, path: str, marker: str) -> DataFrame:
    """Split files into chunks that keep their leading ``marker``, so each parses as its own file."""
    prefix = F.when(F.col("piece_no") > 0, marker)
    return read_pieces(spark, path, marker).withColumn(
        "content", F.concat_ws("", prefix, "content")
    )


def _extract_first_match(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_substr(text, F.lit(_MULTILINE_FLAGS + pattern))


def _strip_carriage_returns() -> Column:
    return F.replace("content", F.lit("\r"))
