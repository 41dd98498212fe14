"""Checkpoint each batch's progress and outcome across warehouse runs."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.warehouse.batches import Rejection, batch_ids_of
from starloom.storage import Journal

STEPS = ("bronze", "silver", "dimensions", "fact")

# Maps each gold table to its row count column in the run log.
_ROW_COUNT_COLUMNS = {
    "city": "cities",
    "customer": "customers",
    "product": "products",
    "fact": "facts",
}
_RUN_LOG_SCHEMA = """
    batch_id bigint, outcome string, cities bigint, customers bigint, products bigint, facts bigint
"""


class BatchOrderError(ValueError):
    """A batch was submitted out of order, so nothing was loaded."""


@dataclass
class _OpenBatch:
    batch_id: int
    steps_done: int = 0
    rejections: list[dict] = field(default_factory=list)


class ProgressTracker:
    """Track open batches and the run log, using the state currently persisted under ``root``.

    A batch is open from its first recorded step until its outcome is written to the run log.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._states = Journal(spark, f"{root}/progress")
        self._run_log = Journal(spark, f"{root}/run_log")
        checkpointed = [
            _OpenBatch(**state)
            for state in (self._states.last() or {"open": []})["open"]
        ]
        self._open = {
            batch.batch_id: batch
            for batch in checkpointed
            if not self._is_past(batch.batch_id)
        }

    def not_ended(self, batch_ids: Iterable[int]) -> list[int]:
        """Return the batch ids that have not completed, raising if any is out of order."""
        pending_ids = sorted(set(batch_ids))
        if pending_ids and self._is_past(pending_ids[0]):
            pending_ids = sorted(set(pending_ids) - set(batch_ids_of(self.run_log())))
        for batch_id in set(pending_ids) - set(self._open):
            if self._is_past(batch_id) or batch_id < max(self._open, default=batch_id):
                raise BatchOrderError(
                    f"batch {batch_id} cannot be loaded after a later batch"
                )
        for batch_id in set(self._open) - set(pending_ids):
            if pending_ids and batch_id < pending_ids[-1]:
                raise BatchOrderError(
                    f"batch {batch_id} was interrupted and must be resumed first"
                )
        return pending_ids

    def require_all_ended(self) -> None:
        if self._open:
            raise BatchOrderError(
                f"batch {min(self._open)} was interrupted and must be resumed first"
            )

    def waiting_for(self, step: str, batch_ids: Iterable[int]) -> list[int]:
        """Return the ids of batches that have no rejections and whose next step is ``step``."""
        batches = [
            self._open.get(batch_id, _OpenBatch(batch_id)) for batch_id in batch_ids
        ]
        step_index = STEPS.index(step)
        return [
            b.batch_id
            for b in batches
            if b.steps_done == step_index and not b.rejections
        ]

    def record_step(
        self, batch_ids: Iterable[int], rejections: Iterable[Rejection]
    ) -> None:
        """Advance each batch by one step and checkpoint its state, including any rejections."""
        for batch_id in batch_ids:
            self._open.setdefault(batch_id, _OpenBatch(batch_id)).steps_done += 1
        for rejection in rejections:
            self._open[rejection.batch_id].rejections.append(asdict(rejection))
        self._states.append({"open": [asdict(batch) for batch in self._open.values()]})

    def end(
        self, batch_ids: Sequence[int], insert_counts: Counter[tuple[int, str]]
    ) -> None:
        """Log each batch's outcome and the cumulative gold row counts after its inserts."""
        for batch in map(self._open.pop, batch_ids):
            previous_entry = self._run_log.last() or {}
            row_counts = {
                column: previous_entry.get(column, 0)
                + insert_counts[batch.batch_id, table]
                for table, column in _ROW_COUNT_COLUMNS.items()
            }
            outcome = batch.rejections[0]["stage"] if batch.rejections else "loaded"
            entry = {
                "batch_id": batch.batch_id,
                "outcome": outcome,
                "rejections": batch.rejections,
            }
            self._run_log.append(entry | row_counts)

    def rejections(self, batch_id: int) -> list[Rejection]:
        """Return the rule violations recorded for a completed batch."""
        for entry in self._run_log.newest_first():
            if entry["batch_id"] == batch_id:
                return [Rejection(**record) for record in entry["rejections"]]
        raise ValueError(f"batch {batch_id} has not ended")

    def run_log(self) -> DataFrame:
        """Return each completed batch's outcome and the gold row counts as of that batch.

        The outcome is ``loaded`` or the name of the stage that rejected the batch.
        """
        return self._run_log.read(_RUN_LOG_SCHEMA)

    def _is_past(self, batch_id: int) -> bool:
        last_entry = self._run_log.last()
        return last_entry is not None and batch_id <= last_entry["batch_id"]
