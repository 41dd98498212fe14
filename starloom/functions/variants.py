"""Typed access to parsed JSON (Spark's ``variant``) without implicit type coercion.

``from_json`` coerces the number 5 to a string, and ``variant_get`` coerces the string "5" to a
number. Here, a type mismatch returns null for the mismatched value only.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from starloom.functions.columns import ColumnOrName, record
from starloom.functions.dates import try_iso_timestamp


def is_json_object(value: ColumnOrName, *keys: str) -> Column:
    """Check whether the value, or the nested value at the key path, is a JSON object."""
    return F.isnotnull(_get_variant_field(value, keys, "struct<>"))


def json_kind(value: ColumnOrName) -> Column:
    """Return the JSON type: ``object``, ``list``, ``text``, ``number``, ``boolean`` or ``null``."""
    return (
        F.when(F.isnull(value) | F.is_variant_null(value), "null")
        .when(F.isnotnull(json_value(value, StringType())), "text")
        .when(is_json_object(value), "object")
        .when(F.isnotnull(_get_variant_field(value, (), "array<variant>")), "list")
        .when(F.schema_of_variant(value) == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def json_value(value: ColumnOrName, data_type: DataType, *keys: str) -> Column:
    """Extract the value at an exact key path, with null for type mismatches at any depth.

    A bigint accepts only numbers written without a fraction or exponent, a double accepts any
    number, and a timestamp accepts the ``{"$date": text}`` format of document database exports.
    """
    match data_type:
        case StringType():
            # Any JSON type can be cast to string, but only strings can be cast to binary.
            return _get_variant_field(value, keys, "binary").cast("string")
        case LongType() | BooleanType():
            name = data_type.simpleString()
            return F.when(
                _type_name(value, keys) == name.upper(),
                _get_variant_field(value, keys, name),
            )
        case DoubleType():
            is_non_numeric = _type_name(value, keys).isin("STRING", "BOOLEAN")
            return F.when(~is_non_numeric, _get_variant_field(value, keys, "double"))
        case TimestampType():
            return try_iso_timestamp(json_value(value, StringType(), *keys, "$date"))
        case ArrayType(elementType=element_type):
            items = _get_variant_field(value, keys, "array<variant>")
            return F.transform(items, lambda item: json_value(item, element_type))
        case StructType():
            fields = json_fields(value, data_type, *keys)
            return F.when(is_json_object(value, *keys), record(**fields))
        case VariantType():
            return _get_variant_field(value, keys, "variant")
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}")


def json_fields(
    value: ColumnOrName, schema: StructType, *keys: str
) -> dict[str, Column]:
    """Extract one typed column per ``schema`` field from the JSON key of the same name."""
    return {
        field.name: json_value(value, field.dataType, *keys, field.name)
        for field in schema
    }


def _get_variant_field(
    value: ColumnOrName, keys: Sequence[str], type_name: str
) -> Column:
    path = "".join(f"['{key}']" if '"' in key else f'["{key}"]' for key in keys)
    return F.try_variant_get(value, f"${path}", type_name)


def _type_name(value: ColumnOrName, keys: Sequence[str]) -> Column:
    return F.schema_of_variant(_get_variant_field(value, keys, "variant"))
