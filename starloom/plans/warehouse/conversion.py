"""Convert bronze rows to typed columns and find the first rule that each row violates.

Every load and report starts here, so the common case has a fast path. One regex and one length
check identify rows that cannot violate any rule. Only the remaining rows are validated rule by
rule, and fields that a job does not use are never converted for fast-path rows.
"""

from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label_guarded
from starloom.operators.constraints import TEXT_LIMIT, Constraints, row_rules
from starloom.plans.inputs import ORDER_FIELDS
from starloom.plans.warehouse.model import (
    CALENDAR_END,
    CALENDAR_START,
    DATE_FIELDS,
    GOLD_REQUIRED_FIELDS,
    MEASURES,
    PARSERS,
    SILVER_CONSTRAINTS,
)

Layer = Literal["silver", "gold"]

# Formats that are guaranteed to parse. Dates cover the years 2000 to 2049, excluding leap days.
_MONTH_PATTERN = r"(?:0?[1-9]|1[0-2])"
_DAY_MONTH_PATTERN = rf"(?:0?[1-9]|1\d|2[0-8])/{_MONTH_PATTERN}|(?:29|30)/(?!0?2/){_MONTH_PATTERN}|31/(?:0?[13578]|1[02])"
_FAST_PATH_PATTERNS = {
    "row_id": r"\d{1,18}+",
    **dict.fromkeys(DATE_FIELDS, rf"(?:{_DAY_MONTH_PATTERN})/20[0-4]\d"),
    **dict.fromkeys(MEASURES, r"-?\d{1,13}+(?:[.,]\d{1,18}+)?"),
}


def convert_types(rows: DataFrame, layer: Layer) -> DataFrame:
    """Parse bronze fields into their target types, preserving the raw row id in ``row_text``.

    ``fault`` names the first rule of ``layer`` that a row violates, or is null for a valid row.
    Gold applies all silver rules, requires more fields, and needs both dates within its calendar.
    """
    return rows.withColumns(_build_converted_columns(layer))


@cache
def _build_converted_columns(layer: Layer) -> dict[str, Column]:
    parsed_columns = {name: parse(name) for name, parse in PARSERS.items()}
    rules = row_rules(SILVER_CONSTRAINTS)
    rules |= {
        f"unreadable {name}": F.isnull(column)
        for name, column in parsed_columns.items()
    }
    if layer == "gold":
        rules |= row_rules(Constraints(required=GOLD_REQUIRED_FIELDS))
        for name in DATE_FIELDS:
            in_calendar = parsed_columns[name].between(CALENDAR_START, CALENDAR_END)
            rules[f"{name} outside the calendar"] = ~in_calendar
    return {
        **parsed_columns,
        "row_text": F.col("row_id"),
        "fault": first_matching_label_guarded(rules, ~_matches_fast_path()),
    }


def _matches_fast_path() -> Column:
    required = [*SILVER_CONSTRAINTS.required, *GOLD_REQUIRED_FIELDS]
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in required)
    byte_lengths_sql = ", ".join(
        f"octet_length({name})" for name in ORDER_FIELDS if name not in PARSERS
    )
    matches_format = F.concat_ws(";", *_FAST_PATH_PATTERNS).rlike(
        rf"\A{';'.join(_FAST_PATH_PATTERNS.values())}\z"
    )
    return (
        F.expr(f"{not_null_sql} AND greatest({byte_lengths_sql}) <= {TEXT_LIMIT}")
        & matches_format
    )
