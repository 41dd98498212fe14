"""Read CSV files of any size with the same parsing rules as :mod:`starloom.sources.delimited`.

A task reading from the middle of a file cannot know whether it starts inside a quoted field, so
it evaluates both initial quote states for each short block of lines. A one-row summary per block
is then used to resolve the actual state and the number of preceding records. Only the lines of
multiline records are grouped and reassembled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label, record
from starloom.operators.execution import with_columns_evaluated_once
from starloom.sources.delimited import (
    ends_within_quotes,
    is_complete_record,
    split_csv,
    split_plain,
)
from starloom.sources.folders import (
    BLOCK_KEY,
    file_blocks_window,
    partition_into_blocks,
    read_splits,
    block_window,
)
from starloom.storage import stage

_BYTE_ORDER_MARK_BYTES = 3
# Maps each state column to whether it assumes the block starts inside quotes.
_INITIAL_QUOTE_STATES = {"if_outside": False, "if_inside": True}
_RESOLVED_STATE_EXPR = "if(starts_inside, if_inside, if_outside)"
_WITH_LINE_FEED_EXPR = r"if(serial <=> unended_serial, content, content || '\n')"


def read_records(
    spark: SparkSession,
    path: str | list[str],
    separator: str = ";",
    quoted: bool = True,
) -> DataFrame:
    """Read all records, including headers, as ``file_name``, 1-based ``record_no`` and ``fields``.

    A file that is ``malformed`` or ``not UTF-8`` has at least one row with that error in ``fault``.
    If ``quoted`` is false, quotes are treated as literal characters.
    """
    lines = stage(
        _track_quote_states(
            partition_into_blocks(read_splits(spark, path, "\n")), separator, quoted
        )
    )
    blocks = stage(_resolve_block_states(lines))
    lines = lines.join(blocks.where("fault IS NULL"), BLOCK_KEY)
    lines = lines.withColumn("state", F.expr(_RESOLVED_STATE_EXPR)).selectExpr(
        "file_name",
        "records_before + state.records_before + int(NOT state.was_inside) AS record_no",
        "state.was_inside OR state.is_inside AS is_fragment",
        f"struct(split, serial, {_WITH_LINE_FEED_EXPR} AS text) AS line",
    )
    record_key = ["file_name", "record_no"]
    multiline_text = F.array_join(
        F.sort_array(F.collect_list("line"))["text"], ""
    ).alias("text")
    records = lines.where("NOT is_fragment").select(*record_key, "line.text")
    records = records.union(
        lines.where("is_fragment").groupBy(*record_key).agg(multiline_text)
    )
    # Prepend an empty line so a record's first character is never mistaken for a byte order mark.
    single_record_files = records.select(
        *record_key, F.concat(F.lit("\n"), "text").alias("content")
    )
    parsed = (split_csv if quoted else split_plain)(single_record_files, separator)
    parsed = parsed.where("records IS NULL OR size(records) > 0").selectExpr(
        *record_key,
        "get(records, 0) AS fields",
        "if(records IS NULL, 'malformed', NULL) AS fault",
    )
    errors = blocks.where("fault IS NOT NULL").select("file_name", "fault")
    return parsed.unionByName(errors, allowMissingColumns=True)


def _track_quote_states(lines: DataFrame, separator: str, quoted: bool) -> DataFrame:
    """Add each line's start and end quote states and record counts for both initial block states."""
    lines = with_columns_evaluated_once(lines, is_text=F.is_valid_utf8("content"))
    lines = lines.withColumn("content", F.expr("if(is_text, content, '')"))
    has_quote = F.lit(quoted) & F.contains("content", F.lit('"'))
    continuation_line = F.concat(F.lit('"'), "content")
    lines = with_columns_evaluated_once(
        lines,
        opens=has_quote & ends_within_quotes("content", separator),
        closes=has_quote & is_complete_record(continuation_line, separator),
        stays_open=~has_quote | ends_within_quotes(continuation_line, separator),
    )
    columns = lines.drop("opens", "closes", "stays_open").columns
    lines = lines.withColumns(
        {
            n: _starts_within_quotes(block_window(), s)
            for n, s in _INITIAL_QUOTE_STATES.items()
        }
    )

    def build_state(was_inside: Column) -> Column:
        starts_record = (~was_inside & ~F.col("content").isin("", "\r")).cast("long")
        running_window = block_window().rowsBetween(Window.unboundedPreceding, 0)
        record_count = F.sum(starts_record).over(running_window)
        return record(
            was_inside=was_inside,
            is_inside=F.when(was_inside, ~F.col("closes")).otherwise(F.col("opens")),
            is_broken=was_inside & F.expr("NOT closes AND NOT stays_open"),
            records_before=record_count - starts_record,
            records=record_count,
        )

    return lines.select(
        *columns,
        *[build_state(F.col(name)).alias(name) for name in _INITIAL_QUOTE_STATES],
    )


def _resolve_block_states(lines: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state, record offset and any known file-level ``fault``."""
    state_aggs = [
        record(
            is_inside=F.max_by(f"{name}.is_inside", "serial"),
            is_broken=F.max(f"{name}.is_broken"),
            records=F.max(f"{name}.records"),
        ).alias(name)
        for name in _INITIAL_QUOTE_STATES
    ]
    blocks = lines.groupBy(*BLOCK_KEY, "file_size").agg(
        *state_aggs,
        F.min("is_text").alias("is_text"),
        F.max("serial").alias("last_serial"),
        F.sum(F.octet_length("content") + 1).alias("bytes"),
    )
    file_window = Window.partitionBy("file_name")
    ordered_window = file_blocks_window()
    blocks = (
        blocks.selectExpr(
            "*", "if_outside.is_inside AS opens", "NOT if_inside.is_inside AS closes"
        )
        .withColumn("starts_inside", _starts_within_quotes(ordered_window, False))
        .withColumn("outcome", F.expr(_RESOLVED_STATE_EXPR))
        .withColumn("is_last", F.isnull(F.lead("block").over(ordered_window)))
    )
    is_malformed = F.expr("outcome.is_broken OR is_last AND outcome.is_inside")
    error_checks = {
        "not UTF-8": ~F.min("is_text").over(file_window),
        "malformed": F.max(is_malformed).over(file_window),
    }
    # The reader strips line feeds and any byte order mark, so use the file size to detect whether
    # the last line ended with a line feed.
    size_diff = F.col("file_size") - F.sum("bytes").over(file_window)
    is_unterminated = F.col("is_last") & size_diff.isin(-1, _BYTE_ORDER_MARK_BYTES - 1)
    record_count = F.col("outcome.records")
    return blocks.select(
        *BLOCK_KEY,
        "starts_inside",
        (F.sum(record_count).over(ordered_window) - record_count).alias(
            "records_before"
        ),
        F.when(is_unterminated, F.col("last_serial")).alias("unended_serial"),
        first_matching_label(error_checks).alias("fault"),
    )


def _starts_within_quotes(ordered_window: WindowSpec, initial_state: bool) -> Column:
    """Determine from the preceding rows whether a row starts inside quotes.

    ``opens`` applies when a row starts outside quotes, and ``closes`` when it starts inside. A row
    with exactly one flag sets the state regardless of its prior value; a row with both toggles it.
    """
    preceding = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    is_toggled = F.count_if(F.expr("opens AND closes")).over(preceding) % 2 == 1
    base_state = F.when(F.expr("opens != closes"), F.col("opens") != is_toggled)
    return (
        F.coalesce(
            F.last(base_state, ignorenulls=True).over(preceding), F.lit(initial_state)
        )
        != is_toggled
    )
