"""Strict JSON from string columns, parsed once into Spark's ``variant`` type.

Read the parsed values with :mod:`starloom.functions.variants`.
"""

import re

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from starloom.functions.columns import ColumnOrName, as_column
from starloom.functions.variants import is_json_object, json_kind
from starloom.operators.execution import with_columns_evaluated_once
from starloom.operators.reshape import union_all
from starloom.sources import unbounded_json
from starloom.sources.decoded import DecodeResult
from starloom.storage import stage

cloudpickle.register_pickle_by_value(unbounded_json)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LEVELS_PER_PASS = 4


def with_json_array(df: DataFrame, output_col: str, text: ColumnOrName) -> DataFrame:
    """Parse a JSON array into a new ``array<variant>`` column; null for any other input.

    For duplicate keys, the last value is kept. Parsing runs in the JVM. Only input rejected there
    falls back to a Python parser, which is not subject to the same limits.
    """
    # Spark ignores anything after the first complete value. To detect trailing content, wrap the
    # text in an array ending with its hash as a sentinel, and require the parser to reach it.
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(",["), sentinel.cast("string"), F.lit("]]")
    )
    df = with_columns_evaluated_once(
        df,
        _seal=sentinel,
        _sealed=F.from_json(wrapped, "array<array<variant>>", _STRICT_JSON_OPTIONS),
    )
    parsed_sentinel = F.try_variant_get(F.get(F.get("_sealed", 1), 0), "$", "bigint")
    is_fully_parsed = (F.array_size("_sealed") == 2) & F.equal_null(
        parsed_sentinel, "_seal"
    )
    fallback_udf = F.arrow_udf(unbounded_json.parse_refused_json, VariantType())
    fallback_value = fallback_udf(
        F.when(~F.equal_null(is_fully_parsed, F.lit(True)), as_column(text))
    )
    elements = F.when(is_fully_parsed, F.get("_sealed", 0))
    elements = elements.otherwise(
        F.try_variant_get(fallback_value, "$", "array<variant>")
    )
    return with_columns_evaluated_once(df, **{output_col: elements}).drop(
        "_seal", "_sealed"
    )


def with_json_value(df: DataFrame, output_col: str, text: ColumnOrName) -> DataFrame:
    """Parse any JSON value into a new variant column; null unless there is exactly one value."""
    df = with_json_array(df, "_values", wrap_in_brackets(text))
    single_value = F.when(F.array_size("_values") == 1, F.get("_values", 0))
    return with_columns_evaluated_once(df, **{output_col: single_value}).drop("_values")


def wrap_in_brackets(text: ColumnOrName) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def read_json_records(files: DataFrame) -> DecodeResult:
    """Explode each file's JSON array into one row per object, stored as a variant in ``record``.

    ``record_no`` is the object's position among all elements. Files that do not contain exactly
    one JSON array are rejected.
    """
    source_cols = [name for name in files.columns if name != "content"]
    parsed = with_json_array(files, "elements", "content")
    reject_reason = F.when(F.isnull("elements"), "not a JSON array")
    return DecodeResult.from_lists(
        parsed, source_cols, "elements", reject_reason
    ).where(is_json_object("record"))


def with_inferred_columns(records: DataFrame) -> DataFrame:
    """Expand the objects in ``record`` into columns, inferring the schema from all rows.

    Fields with mixed types or only null values become strings.
    """
    records = stage(records)
    variant_schema = records.agg(F.schema_of_variant_agg("record")).first()[0]
    if not variant_schema.startswith("OBJECT"):
        return records.drop("record")
    type_mapping = {"OBJECT<": "STRUCT<", "VARIANT": "STRING", "VOID": "STRING"}
    pattern = r"`[^`]*`|OBJECT<|(?:VARIANT|VOID)(?=[,>])"
    schema = re.sub(
        pattern, lambda match: type_mapping.get(match[0], match[0]), variant_schema
    )
    typed = records.withColumn("record", F.variant_get("record", "$", schema))
    return typed.select(*records.drop("record").columns, "record.*")


def count_leaves(records: DataFrame, by: str) -> DataFrame:
    """Count the leaves of the objects in ``record`` as ``(by, path, value_kind, value_count)``.

    A leaf is any non-object value, and its path is its keys joined by dots. Each pass flattens a
    few nesting levels and counts the leaves, repeating until no objects remain. A leaf's count
    may be split across several rows.
    """
    nodes = records.selectExpr(
        by, "string(NULL) AS path", "record AS value", "1L AS copies"
    )
    leaf_counts = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = _flatten_one_level(nodes, by)
        nested_json = F.when(is_json_object("value"), F.to_json("value")).alias(
            "unopened"
        )
        counts = nodes.groupBy(
            by, "path", json_kind("value").alias("value_kind"), nested_json
        )
        counts = stage(counts.agg(F.sum("copies").alias("value_count")))
        leaf_counts.append(counts.where("unopened IS NULL").drop("unopened"))
        nested_objects = counts.where("unopened IS NOT NULL").withColumnRenamed(
            "value_count", "copies"
        )
        if nested_objects.isEmpty():
            return union_all(leaf_counts)
        nodes = with_json_value(nested_objects, "value", "unopened")


def _flatten_one_level(nodes: DataFrame, by: str) -> DataFrame:
    """Explode each object into one row per member, passing leaves through unchanged."""
    members = F.try_variant_get("value", "$", "map<string,variant>")
    leaf = F.when(~is_json_object("value"), F.col("value")).alias("leaf")
    nodes = nodes.select(by, "path", "copies", leaf, members.alias("members"))
    exploded = nodes.select(by, "path", "copies", "leaf", F.explode_outer("members"))
    return exploded.where("leaf IS NOT NULL OR key IS NOT NULL").selectExpr(
        by,
        "concat_ws('.', path, key) AS path",
        "coalesce(leaf, value, parse_json('null')) AS value",
        "copies",
    )
