"""Copy-on-write merges that rewrite only the affected partitions of a large table."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.execution import prepare_repeated_join
from starloom.storage.table import Draft, Table

# Target row count for new partitions. Updating a single row rewrites its whole partition.
ROWS_PER_PART = 2**21
# Sentinel partition ID for folders written without partitioning.
_UNPARTITIONED = -1


def read_with_parts(
    table: Table, part_ids: Collection[int | None] | None = None
) -> DataFrame:
    """Read some or all published partitions, adding each row's partition ID as ``stored_part``."""
    df = table.read() if part_ids is None else table.read_parts(part_ids)
    path = F.col("_metadata.file_path") if table.version.folders else F.lit("")
    part_id = F.regexp_extract(path, r"/part=(\d+)/[^/]*$", 1).try_cast("bigint")
    return df.withColumn("stored_part", F.coalesce(part_id, F.lit(_UNPARTITIONED)))


def merge_changes(
    table: Table, changes: DataFrame, key: Sequence[str], **progress: int | None
) -> None:
    """Upsert ``changes``: update rows that have a ``stored_part`` and insert the rest.

    ``changes`` is read several times, so it should be staged. If it is empty, no data is written.
    """
    counts = dict(changes.groupBy("stored_part").count().collect())
    if not counts:
        table.append(Draft(table, table.schema, []), **progress)
        return
    num_new_parts = counts.pop(None, 0) // ROWS_PER_PART + 1
    new_part_id = (
        max(table.parts(), default=0)
        + 1
        + F.pmod(F.xxhash64(*key), F.lit(num_new_parts))
    )
    affected_parts = {*counts, None} if _UNPARTITIONED in counts else set(counts)
    if affected_parts:
        existing = read_with_parts(table, affected_parts)
        updates = changes.where("stored_part IS NOT NULL")
        updates = prepare_repeated_join(updates, sum(counts.values()))
        changes = changes.unionByName(existing.join(updates, list(key), "left_anti"))
    draft = table.draft(
        changes, by=F.coalesce("stored_part", new_part_id), notes=["stored_part"]
    )
    table.replace_parts(affected_parts, draft, **progress)
