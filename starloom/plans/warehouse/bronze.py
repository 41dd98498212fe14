"""Bronze layer: ingest delivered files into string-typed tables, rejecting files with bad records.

Deliveries are a table of files with ``file_id``, ``batch_id``, ``kind`` and ``content``. A file's
first record is always treated as a header and skipped; fields are mapped by position.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label
from starloom.functions.text import is_longer_than
from starloom.operators.constraints import TEXT_LIMIT, count_rule_violations
from starloom.operators.execution import (
    run_concurrently,
    repartition_if_small,
    with_columns_evaluated_once,
)
from starloom.operators.reshape import union_all
from starloom.plans.inputs import read_deliveries, string_columns_ddl
from starloom.plans.warehouse.batches import (
    Rejection,
    get_accepted_batch_ids,
    filter_batches,
    collect_rejections,
)
from starloom.plans.warehouse.model import FIELDS_BY_KIND
from starloom.sources.bulk import decode_positional
from starloom.sources.decoded import DecodeResult, log_rejected_inputs
from starloom.sources.delimited import (
    map_fields_by_position,
    slice_records,
    split_csv,
    split_plain,
)
from starloom.storage import Draft, Table, job_root

Splitter = Callable[[DataFrame], DataFrame]

_LINEAGE_COLUMNS = ("file_id", "batch_id")


def bronze_table(spark: SparkSession, root: str, kind: str) -> Table:
    """Return the string-typed bronze table for ``orders`` or ``returns``."""
    schema = (
        f"file_id bigint, batch_id bigint, {string_columns_ddl(*FIELDS_BY_KIND[kind])}"
    )
    return Table(spark, f"{root}/bronze/{kind}", schema)


def rejected_files_table(spark: SparkSession, root: str, kind: str) -> Table:
    """Return the table of ``kind`` files rejected by the last reload, with the reason for each."""
    return Table(
        spark,
        f"{root}/refused/{kind}",
        "file_id bigint, batch_id bigint, refusal string",
    )


def validate_files(files: DataFrame, splitter: Splitter = split_csv) -> DataFrame:
    """Split orders and returns files into ``data`` records and count the invalid ones.

    ``fault`` is ``malformed``, ``wrong_width`` or ``too_long``, or null for a valid file.
    """
    kind = F.col("kind")
    expected_width = F.coalesce(
        *[F.when(kind == k, len(fields)) for k, fields in FIELDS_BY_KIND.items()]
    )
    files = splitter(
        files.where(kind.isin(*FIELDS_BY_KIND)).withColumn("width", expected_width)
    )

    def count_records(predicate: Callable[[Column], Column]) -> Column:
        return F.array_size(F.filter("data", predicate)).cast("bigint")

    files_with_counts = with_columns_evaluated_once(
        files.withColumn("data", slice_records(1)).drop("records"),
        wrong_width=count_records(
            lambda fields: F.array_size(fields) != F.col("width")
        ),
        too_long=count_records(
            lambda fields: F.exists(
                fields, lambda text: is_longer_than(text, TEXT_LIMIT)
            )
        ),
    )
    fault_conditions = {
        "malformed": F.isnull("data"),
        "wrong_width": F.col("wrong_width") > 0,
        "too_long": F.col("too_long") > 0,
    }
    return files_with_counts.withColumn("fault", first_matching_label(fault_conditions))


def decode_deliveries(
    files: DataFrame, kind: str, splitter: Splitter = split_csv
) -> DecodeResult:
    """Decode all files of one kind into bronze rows. Any fault rejects the entire file."""
    validated = validate_files(
        repartition_if_small(files.where(F.col("kind") == kind), "file_id"), splitter
    )
    records = DecodeResult.from_lists(
        validated, _LINEAGE_COLUMNS, "data", F.col("fault")
    )
    return records.select(**map_fields_by_position("record", FIELDS_BY_KIND[kind]))


def decode_by_kind(files: DataFrame) -> dict[str, DecodeResult]:
    """Decode delivered files into bronze rows, keyed by kind (``orders`` and ``returns``)."""
    return {kind: decode_deliveries(files, kind) for kind in FIELDS_BY_KIND}


def decode_large_files(
    spark: SparkSession, batch_id: int, kind: str, path: str | None
) -> DecodeResult:
    """Decode CSV files of any size into one batch's bronze rows; empty if there is no ``path``."""
    decoded = decode_positional(spark, path or [], FIELDS_BY_KIND[kind], TEXT_LIMIT)
    lineage = {"file_id": F.xxhash64("file_name"), "batch_id": F.lit(batch_id)}
    return DecodeResult(
        decoded.frame.withColumns(lineage).drop("file_name", "record_no"),
        _LINEAGE_COLUMNS,
    )


def load_bronze(
    tables: Mapping[str, Table],
    deliveries: Mapping[str, DecodeResult],
    batch_ids: Sequence[int],
) -> list[Rejection]:
    """Overwrite both bronze tables with each batch in turn. Any invalid input rejects its batch."""

    def write_draft(kind: str) -> Draft:
        rows = filter_batches(deliveries[kind].frame, batch_ids)
        return tables[kind].draft(rows, by="batch_id", notes=["refusal"])

    drafts = run_concurrently(
        tables["orders"].spark, [partial(write_draft, kind) for kind in tables]
    )
    rejection_reasons = union_all(
        draft.read().select("batch_id", "refusal") for draft in drafts
    )
    rejections = collect_rejections(
        count_rule_violations(rejection_reasons, F.col("refusal"), ["batch_id"]),
        "bronze",
    )
    for batch_id in get_accepted_batch_ids(batch_ids, rejections):
        for draft in drafts:
            draft.table.replace(draft.only([batch_id]), load_id=batch_id)
    return rejections


def reload_bronze(files: DataFrame, kind: str, root: str) -> DataFrame:
    """Overwrite one bronze table with all accepted files, and record rejected files separately."""
    table = bronze_table(files.sparkSession, root, kind)
    accepted, rejected = table.sift(decode_deliveries(files, kind).frame, "refusal")
    _report_rejected_files(rejected.read(), root, kind)
    table.replace(accepted)
    return table.read()


def bronze_orders_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reload bronze orders with one row of raw strings per record in each accepted file."""
    root = job_root(spark, "bronze", root)
    return reload_bronze(read_deliveries(spark, data_dir), "orders", root)


def bronze_returns_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reload bronze returns with one row of raw strings per record in each accepted file."""
    root = job_root(spark, "bronze", root)
    return reload_bronze(read_deliveries(spark, data_dir), "returns", root)


def bronze_plain_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append orders files to bronze as plain delimited text, treating quotes as literals."""
    root = job_root(spark, "bronze", root)
    table = bronze_table(spark, root, "orders")
    decoded = decode_deliveries(read_deliveries(spark, data_dir), "orders", split_plain)
    accepted, rejected = table.sift(decoded.frame, "refusal")
    _report_rejected_files(rejected.read(), root, "orders")
    table.append(accepted)
    return table.read()


def delivery_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file passes bronze validation, and the reason if it fails."""
    return validate_files(
        repartition_if_small(read_deliveries(spark, data_dir), "file_id")
    ).selectExpr(
        *_LINEAGE_COLUMNS,
        "kind",
        "coalesce(fault, 'ok') AS verdict",
        "bigint(array_size(data)) AS records",
        "wrong_width",
        "too_long",
    )


def _report_rejected_files(rejected_files: DataFrame, root: str, kind: str) -> None:
    table = rejected_files_table(rejected_files.sparkSession, root, kind)
    table.replace(rejected_files)
    log_rejected_inputs(rejected_files, table.path)
