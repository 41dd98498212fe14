"""Reference parsers for the text formats, working one character or one value at a time."""

import datetime
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal

INVALID = object()


def round_to_four_places(number):
    return Decimal(str(number)).quantize(
        Decimal("0.0001"), ROUND_HALF_UP, Context(prec=1000)
    )


def whole(text):
    return int(text) if text and re.fullmatch(r" *[+-]?[0-9]{1,18} *", text) else None


def decimal(text):
    normalized = (text or "").strip(" ").replace(",", ".")
    if not re.fullmatch(r"[+-]?[0-9]*\.?[0-9]*", normalized) or not re.search(
        "[0-9]", normalized
    ):
        return None
    value = round_to_four_places(normalized)
    return value if abs(value) < 10**14 else None


def _try_date(year, month, day):
    try:
        return datetime.date(int(year), int(month), int(day))
    except ValueError:
        return None


def day_first(text):
    match = re.fullmatch("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text or "")
    return match and _try_date(match[3], match[2], match[1])


def month_first(text):
    match = re.fullmatch("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text or "")
    return match and _try_date(match[3], match[1], match[2])


def iso_date(text):
    pattern = r"(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d):(\d\d):(\d\d))?"
    match = re.fullmatch(pattern, text or "", re.ASCII)
    if not match or (
        match[4] and (match[4] > "23" or match[5] > "59" or match[6] > "59")
    ):
        return None
    return _try_date(*match.groups()[:3])


def default_date(text):
    return iso_date(text) or month_first(text) or day_first(text)


def csv_records(text):
    """Parse CSV text into lists of fields, or return ``None`` if it is malformed."""
    text = text.removeprefix("\ufeff")
    records, fields, pos = [], [], 0

    def newline_length():
        return 2 if text.startswith("\r\n", pos) else int(text.startswith("\n", pos))

    while pos < len(text) or fields:
        if not fields and newline_length():
            pos += newline_length()
            continue
        value = ""
        if text.startswith('"', pos):
            pos += 1
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos == len(text):
                    return None
                value += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos += 1
        else:
            while pos < len(text) and text[pos] != ";" and not newline_length():
                value += text[pos]
                pos += 1
        fields.append(value or None)
        if text.startswith(";", pos):
            pos += 1
        elif pos == len(text) or newline_length():
            pos += newline_length()
            records.append(fields)
            fields = []
        else:
            return None
    return records


def plain_records(text):
    lines = text.removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
    return [[field or None for field in line.split(";")] for line in lines if line]


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def get_typed_value(value, expected_type, *keys):
    """Return the value at a nested key path if it has the expected type, otherwise ``None``."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    if expected_type is float and type(value) is int:
        return float(value)
    if expected_type is int and type(value) is int and not -(2**63) <= value < 2**63:
        return None
    return value if type(value) is expected_type else None


def texts(value, *keys):
    items = get_typed_value(value, list, *keys)
    return items and [get_typed_value(item, str) for item in items]


def parse_timestamp(value, key):
    text = get_typed_value(value, str, key, "$date") or ""
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)", text
    ):
        return None
    try:
        parsed = datetime.datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed.replace(microsecond=parsed.microsecond // 1000 * 1000).astimezone(
        datetime.UTC
    )


def group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def select_columns(row, *columns):
    return {name: row[name] for name in columns}


def field(record, index):
    return record[index] if index is not None and index < len(record) else None
