"""Helpers for loading test tables and comparing results regardless of row order."""

import datetime
from collections import Counter
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.made_up import SCHEMAS


@cache
def python_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def frame(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame with a raw table's schema, excluding the ingestion timestamp."""
    arrow_table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))
    return spark.createDataFrame(arrow_table).drop("received_at")


def collect_dicts(rows) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    records = [tuple(row) for row in rows.select(*columns or ["*"]).collect()]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def physical_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, with the same columns in the same order.

    Floats are compared to 10 significant digits.
    """
    actual = Counter(map(_normalize_value, actual))
    expected = Counter(map(_normalize_value, expected))
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as {sorted(unexpected, key=repr)[:2]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(field_value)) for name, field_value in value.items()
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.UTC)
    return value
