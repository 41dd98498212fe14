"""Batch tracking and validation. All metadata is kept per batch, never per row."""

import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.constraints import count_unique_key_violations
from starloom.plans.inputs import read_bronze
from starloom.storage import Journal, Table

log = logging.getLogger(__name__)

# Each task writes one file per batch in a pass, so larger passes would produce many small files.
_BATCHES_PER_PASS = 32


@dataclass(frozen=True, order=True)
class Rejection:
    """A rule that a batch violated at a stage, with the number of offending rows, keys or files."""

    batch_id: int
    stage: str
    rule: str
    violations: int


class Checked(NamedTuple):
    """A stage's validation result: accepted rows and batch ids, and rejections for the rest."""

    rows: DataFrame
    batch_ids: list[int]
    rejections: list[Rejection]

    def within(self, batch_ids: Collection[int]) -> "Checked":
        """Return this result restricted to the given batches."""
        accepted_ids = [
            batch_id for batch_id in self.batch_ids if batch_id in batch_ids
        ]
        rows = (
            self.rows
            if accepted_ids == self.batch_ids
            else filter_batches(self.rows, accepted_ids)
        )
        return Checked(
            rows, accepted_ids, [r for r in self.rejections if r.batch_id in batch_ids]
        )


def validate_batches(
    rows: DataFrame, unique_key: Sequence[str], stage: str
) -> tuple[list[int], list[Rejection]]:
    """Return the ids of batches with no ``fault`` or duplicate key, and rejections for the rest."""
    fault_counts = rows.groupBy("batch_id", "fault").count()
    counts = fault_counts.union(
        count_unique_key_violations(rows, unique_key, ["batch_id"])
    ).collect()
    rejections = sorted(
        Rejection(batch_id, stage, rule, n) for batch_id, rule, n in counts if rule
    )
    return (
        get_accepted_batch_ids((row.batch_id for row in counts), rejections),
        rejections,
    )


def collect_rejections(violation_counts: DataFrame, stage: str) -> list[Rejection]:
    """Collect violation counts as sorted rejections. Expects at most one row per batch and rule."""
    return sorted(
        Rejection(row.batch_id, stage, row.rule, row.violations)
        for row in violation_counts.collect()
    )


def get_accepted_batch_ids(
    batch_ids: Iterable[int], rejections: Iterable[Rejection]
) -> list[int]:
    return sorted(set(batch_ids) - {rejection.batch_id for rejection in rejections})


def log_rejections(rejections: Iterable[Rejection]) -> None:
    for rejection in rejections:
        log.warning(
            "batch %(batch_id)d rejected at %(stage)s: %(rule)s (%(violations)d)",
            asdict(rejection),
        )


def report_rejections(
    spark: SparkSession, root: str, rejections: Sequence[Rejection]
) -> None:
    """Log the rejections and append any new ones as JSON to ``<root>/rejections``."""
    log_rejections(rejections)
    journal = Journal(spark, f"{root}/rejections")
    existing = {Rejection(**record) for record in journal.records()}
    for rejection in sorted(set(rejections) - existing):
        journal.append(asdict(rejection))


def read_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Read all rejections that :func:`report_rejections` has written under ``root``."""
    schema = "batch_id bigint, stage string, rule string, violations bigint"
    return Journal(spark, f"{root}/rejections").read(schema)


def batch_ids_of(rows: DataFrame) -> list[int]:
    """Return the distinct batch ids in ascending order."""
    return sorted(row.batch_id for row in rows.select("batch_id").distinct().collect())


def filter_batches(rows: DataFrame, batch_ids: Collection[int]) -> DataFrame:
    ids_sql = ", ".join(f"{batch_id:d}" for batch_id in batch_ids)
    return rows.where(f"batch_id IN ({ids_sql})" if ids_sql else "false")


def filter_after_batch(rows: DataFrame, batch_id: int | None) -> DataFrame:
    """Return the rows from batches after ``batch_id``, or all rows if it is ``None``."""
    return rows if batch_id is None else rows.where(F.col("batch_id") > batch_id)


def read_new_batches(
    spark: SparkSession, data_dir: str, table: Table
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return the orders, returns and ids of the batches after the table's last loaded batch."""
    orders, returns = read_bronze(spark, data_dir)
    new_batch_ids = batch_ids_of(filter_after_batch(orders, table.version.load_id))
    return (
        filter_batches(orders, new_batch_ids),
        filter_batches(returns, new_batch_ids),
        new_batch_ids,
    )


def chunk_batch_ids(batch_ids: Iterable[int], size: int) -> list[list[int]]:
    """Sort the batch ids and split them into consecutive passes of at most ``size`` batches."""
    sorted_ids = sorted(batch_ids)
    return [
        sorted_ids[start : start + size] for start in range(0, len(sorted_ids), size)
    ]


def all_at_once(batch_ids: Iterable[int]) -> list[list[int]]:
    """Schedule a single pass, which is cheapest but has the most to reprocess if interrupted."""
    return [sorted(batch_ids)]


def one_by_one(batch_ids: Iterable[int]) -> list[list[int]]:
    """Schedule one pass per batch, as if each had been loaded on arrival."""
    return chunk_batch_ids(batch_ids, 1)


def first_then_rest(batch_ids: Iterable[int]) -> list[list[int]]:
    """Schedule the oldest batch alone so the table is usable early, then the backlog in chunks."""
    sorted_ids = sorted(batch_ids)
    return one_by_one(sorted_ids[:1]) + chunk_batch_ids(
        sorted_ids[1:], _BATCHES_PER_PASS
    )
