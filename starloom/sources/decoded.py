"""Result type for file decoding: rows from valid files and rejection reasons for invalid ones."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import ColumnOrName, as_column
from starloom.operators.execution import with_columns_evaluated_once
from starloom.storage import Table

log = logging.getLogger(__name__)

_MAX_LOGGED_REJECTIONS = 5


@dataclass(frozen=True)
class DecodeResult:
    """A DataFrame of decoded rows, plus one row per rejected input with its reason in ``refusal``.

    Keeping both together lets a single pass over the files produce the data and the error report.
    ``origin`` lists the columns that identify each row's source.
    """

    frame: DataFrame
    origin: tuple[str, ...]

    @classmethod
    def from_lists(
        cls,
        files: DataFrame,
        origin: Sequence[str],
        records: ColumnOrName,
        rejection_reason: Column,
    ) -> DecodeResult:
        """Explode each file's array of records into ``record_no`` (1-based) and ``record``."""
        validated_df = with_columns_evaluated_once(files, refusal=rejection_reason)
        accepted_records = F.when(F.isnull("refusal"), as_column(records))
        exploded_df = validated_df.select(
            *origin, "refusal", F.posexplode_outer(accepted_records)
        )
        numbered_df = exploded_df.where(
            "refusal IS NOT NULL OR pos IS NOT NULL"
        ).selectExpr(*origin, "pos + 1 AS record_no", "col AS record", "refusal")
        return cls(numbered_df, tuple(origin))

    @property
    def rows(self) -> DataFrame:
        """The data rows of the accepted inputs."""
        return self.frame.where("refusal IS NULL").drop("refusal")

    @property
    def refusals(self) -> DataFrame:
        """The origin columns of each rejected input, with the reason in ``refusal``."""
        return self.frame.where("refusal IS NOT NULL").select(*self.origin, "refusal")

    def all_rows(self) -> DataFrame:
        """Return :attr:`rows`, raising ``ValueError`` if any input was rejected."""
        if rejections := self.refusals.take(_MAX_LOGGED_REJECTIONS):
            raise ValueError(
                "refused: " + "; ".join(" ".join(map(str, row)) for row in rejections)
            )
        return self.rows

    def select(self, *names: str, **columns: Column) -> DecodeResult:
        """Select data columns, always keeping the origin columns and ``refusal``."""
        aliased_columns = [column.alias(name) for name, column in columns.items()]
        return DecodeResult(
            self.frame.select(*self.origin, *names, *aliased_columns, "refusal"),
            self.origin,
        )

    def where(self, condition: Column) -> DecodeResult:
        """Filter the data rows, keeping all rejection rows."""
        return DecodeResult(
            self.frame.where(F.isnotnull("refusal") | condition), self.origin
        )

    def store(self, path: str) -> DecodeResult:
        """Overwrite the table at ``path`` with data and rejection rows, and log the rejections."""
        table = Table(self.frame.sparkSession, path, self.frame.schema)
        table.replace(self.frame)
        stored = DecodeResult(table.read(), self.origin)
        log_rejected_inputs(stored.refusals, path)
        return stored


def log_rejected_inputs(rejected_df: DataFrame, path: str) -> None:
    """Log a count per rejection reason. The rejected inputs are listed in the table at ``path``."""
    for reason, count in rejected_df.groupBy("refusal").count().collect():
        log.warning("%d refused: %s (listed in %s)", count, reason, path)
