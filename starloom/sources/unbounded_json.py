"""Fallback parser for JSON that Spark's parser rejects.

Spark's parser limits nesting depth and the length of strings, keys and numbers, and rejects
duplicate keys. This module is shipped to the executors with the job, so it imports nothing from
the package.
"""

import json
import re
import struct
import sys
from itertools import accumulate

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType

# Header bytes for variant values and metadata, using four-byte sizes.
# PySpark has its own encoder, but it is limited to 16 MB.
_ENCODED_LITERALS = {None: b"\x00", True: b"\x04", False: b"\x08"}
_LONG = 0x18
_DOUBLE = 0x1C
_TEXT = 0x40
_ARRAY = 0x1F
_OBJECT = 0x7E
_METADATA = 0xC1
_RECURSION_LIMIT = 100_000


def parse_refused_json(texts: pa.Array) -> pa.Array:
    """Parse JSON into variants, null if invalid. Nesting too deep even for Python fails the job."""
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(_RECURSION_LIMIT)
    try:
        variants = [
            _parse_to_variant(text) if text else None for text in texts.to_pylist()
        ]
    finally:
        sys.setrecursionlimit(original_limit)
    return pa.array(variants, to_arrow_type(VariantType()))


def _parse_to_variant(text: str) -> dict | None:
    try:
        # NaN and Infinity are not valid JSON; parse_constant=int makes them raise ValueError.
        parsed = json.loads(text, parse_constant=int, parse_int=_parse_number)
    except ValueError:
        return None
    except RecursionError:
        stripped = re.sub(r'"(?:[^"\\]++|\\.)*+"', "", text)
        if stripped.count("[") != stripped.count("]") or stripped.count(
            "{"
        ) != stripped.count("}"):
            return None
        raise
    keys: dict[str, int] = {}
    value = _encode(parsed, keys)
    return {
        "value": value,
        "metadata": _encode_container(_METADATA, [_encode_utf8(key) for key in keys]),
    }


def _parse_number(digits: str) -> int | float:
    fits_int64 = len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
    return int(digits) if fits_int64 else float(digits)


def _encode(value, keys: dict[str, int]) -> bytes:
    match value:
        case None | bool():
            return _ENCODED_LITERALS[value]
        case int():
            return struct.pack("<Bq", _LONG, value)
        case float():
            return struct.pack("<Bd", _DOUBLE, value)
        case str():
            return struct.pack("<BI", _TEXT, len(text := _encode_utf8(value))) + text
        case list():
            return _encode_container(
                _ARRAY, [_encode(element, keys) for element in value]
            )
    # Sort field names by UTF-16 code unit to match JVM string ordering.
    names = sorted(value, key=lambda name: name.encode("utf-16-be", "replace"))
    ids = [keys.setdefault(name, len(keys)) for name in names]
    return _encode_container(
        _OBJECT, [_encode(value[name], keys) for name in names], *ids
    )


def _encode_container(header: int, elements: list[bytes], *ids: int) -> bytes:
    header_fields = [len(elements), *ids, *accumulate(map(len, elements), initial=0)]
    return struct.pack(f"<B{len(header_fields)}I", header, *header_fields) + b"".join(
        elements
    )


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing unpaired surrogates with a question mark as the JVM does."""
    return text.encode(errors="replace")
