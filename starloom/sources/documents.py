"""Read document database collections exported as JSON Lines.

An export is a DataFrame of ``(line_id, collection_name, body)``, where ``line_id`` increases in
export order. A *document* is a body that is a JSON object with a string at ``_id.$oid``.
"""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starloom.functions.columns import ColumnOrName
from starloom.functions.variants import json_fields, json_value
from starloom.operators.ranking import deduplicate_by_order
from starloom.sources.decoded import DecodeResult
from starloom.sources.folders import read_pieces
from starloom.sources.json_text import with_json_value

_EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)


def read_export(spark: SparkSession, path: str, collection: str) -> DataFrame:
    """Read a collection's JSON Lines files as an export. File names must sort in export order."""
    return read_pieces(spark, path).select(
        F.struct("file_name", "piece_no").alias("line_id"),
        F.lit(collection).alias("collection_name"),
        F.col("content").alias("body"),
    )


def decode_documents(lines: DataFrame, schema: str) -> DecodeResult:
    """Parse each exported line into its ``object_id`` and the fields declared in ``schema``."""
    parsed = with_json_value(lines, "document", "body")
    object_id = json_value("document", StringType(), "_id", "$oid")
    reject_reason = F.when(F.isnull("document"), "not JSON").when(
        F.isnull(object_id), "no object id"
    )
    decoded = DecodeResult(
        parsed.withColumn("refusal", reject_reason), ("collection_name", "line_id")
    )
    fields = json_fields("document", StructType.fromDDL(schema))
    return decoded.select(object_id=object_id, **fields)


def get_latest_versions(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by collection and object ID, keeping the last exported version."""
    return deduplicate_by_order(
        documents, ["object_id", "collection_name"], ["line_id"]
    )


def read_documents(lines: DataFrame, collection: str, schema: str) -> DataFrame:
    """Return the latest version of each document in a collection."""
    lines = lines.where(F.col("collection_name") == collection)
    return get_latest_versions(decode_documents(lines, schema).rows)


def is_at_instant(
    timestamp: ColumnOrName, target_times: Iterable[datetime.datetime]
) -> Column:
    """Check whether a timestamp is in the timezone-aware ``target_times``.

    Values are compared in milliseconds, the precision that documents store.
    """
    millisecond = datetime.timedelta(milliseconds=1)
    return F.unix_millis(timestamp).isin(
        [(time - _EPOCH) // millisecond for time in target_times]
    )
