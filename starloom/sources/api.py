"""Parser for stored JSON API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.variants import is_json_object
from starloom.sources.decoded import DecodeResult
from starloom.sources.json_text import wrap_in_brackets, with_json_array

_HTTP_OK = 200


def parse_api_responses(responses: DataFrame) -> DecodeResult:
    """Parse the JSON objects in successful responses into a variant ``record`` column.

    ``responses`` has ``status_code`` and ``body``; its other columns identify a response. A body
    holds one object or an array of objects, numbered by ``record_no``. Responses without a 200
    status or with an unparseable body are rejected.
    """
    origin_columns = [
        name for name in responses.columns if name not in ("status_code", "body")
    ]
    status = F.col("status_code")
    is_array = F.regexp_like("body", F.lit(r"\A[ \t\r\n]*+\["))
    body_as_array = F.when(is_array, F.col("body")).otherwise(wrap_in_brackets("body"))
    json_text = F.when(status == _HTTP_OK, body_as_array)
    responses = responses.withColumns({"is_array": is_array, "text": json_text})
    parsed_df = with_json_array(responses, "items", "text")
    is_valid_json = F.isnotnull("items") & (
        F.col("is_array") | (F.array_size("items") == 1)
    )
    rejection_reason = (
        F.when(F.isnull(status), "no answer")
        .when(status != _HTTP_OK, F.format_string("status %d", status))
        .when(~is_valid_json, "body is not JSON")
    )
    return DecodeResult.from_lists(
        parsed_df, origin_columns, "items", rejection_reason
    ).where(is_json_object("record"))
