"""Parquet tables that follow the write-audit-publish pattern.

Plain Parquet has no transactions: a failed overwrite loses the table, and a failed append can
leave a partial batch. Rows are therefore first written to a *draft*, a new folder that is invisible
to readers. Publishing creates one small manifest file listing the table's folders. Files are never
overwritten, and old folders are deleted only on request. If two writers have a table open, the
second to publish fails.
"""

from __future__ import annotations

import posixpath
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.columns import ColumnOrName, as_column, quoted
from starloom.storage.folder import Folder
from starloom.storage.journal import Journal
from starloom.storage.parquet import write_parquet

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one published table version.

    ``load_id`` is the last batch or micro-batch applied, and ``last_key`` the highest surrogate
    key assigned. Both are committed atomically with the data, so they stay consistent with it.
    """

    schema: dict
    folders: list[str] = field(default_factory=list)
    load_id: int | None = None
    last_key: int = 0


@dataclass(frozen=True)
class Draft:
    """Rows that have been written but not yet published to their table."""

    table: Table
    schema: StructType
    folders: list[str]

    def read(self) -> DataFrame:
        return self.table.read_folders(self.folders, self.schema)

    def parts(self) -> list[int]:
        return _parse_part_ids(self.folders)

    def only(self, part_ids: Collection[int]) -> Draft:
        """Return a draft containing only the given partitions."""
        return replace(
            self,
            folders=[name for name in self.folders if _parse_part_id(name) in part_ids],
        )


class Table:
    """A versioned table at ``path``. Until the first publish, it is empty and has ``schema``.

    If ``sorted_by`` is set, each file is sorted by that column so filters on it skip most pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._sort_columns = [sorted_by] if sorted_by else []
        self._declared = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._versions = Journal(spark, f"{path}/versions")

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @property
    def version(self) -> TableVersion:
        """The latest version published by any writer."""
        return TableVersion(
            **(self._versions.last() or {"schema": self._declared.jsonValue()})
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.version.schema)

    def exists(self) -> bool:
        return self._versions.last() is not None

    def has_applied(self, load_id: int) -> bool:
        """Return whether this load or a later one has been published."""
        last_load_id = self.version.load_id
        return last_load_id is not None and load_id <= last_load_id

    def parts(self) -> list[int]:
        return _parse_part_ids(self.version.folders)

    def part_sizes(self) -> dict[int, tuple[int, int]]:
        """Return the file count and total size in bytes of each partition."""
        root = Folder(self.spark, self.path)
        sizes = defaultdict(list)
        for name in self.version.folders:
            sizes[_parse_part_id(name)] += root.parquet_sizes(name)
        return {
            part_id: (len(sizes[part_id]), sum(sizes[part_id]))
            for part_id in self.parts()
        }

    def read(self) -> DataFrame:
        """Read a snapshot of the published rows, unaffected by later versions."""
        return self.read_folders(self.version.folders, self.schema)

    def read_parts(self, part_ids: Collection[int]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        folders = [
            name for name in self.version.folders if _parse_part_id(name) in part_ids
        ]
        return self.read_folders(folders, self.schema)

    def read_loads(self, load_ids: Collection[int] | None = None) -> DataFrame:
        """Read the rows present as of each given load, including rows replaced since."""
        folders_by_load: dict[int, list[str]] = {}
        for version in self._versions.newest_first():
            if load_ids is None or version["load_id"] in load_ids:
                folders_by_load.setdefault(version["load_id"], version["folders"])
            if load_ids is not None and len(folders_by_load) == len(load_ids):
                break
        return self.read_folders(set().union(*folders_by_load.values()), self.schema)

    def read_folders(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in sorted(folders)]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def draft(
        self,
        rows: DataFrame,
        by: ColumnOrName | None = None,
        notes: Collection[str] = (),
    ) -> Draft:
        """Cast ``rows`` to the table schema and write them without publishing.

        Each value of the integer column ``by`` gets its own partition (*part*), which can be
        published independently. ``notes`` lists extra audit columns that the table does not expose.
        """
        return self._write(rows.selectExpr(*_build_cast_exprs(self.schema), *notes), by)

    def sift(
        self, rows: DataFrame, fault: str, notes: Collection[str] = ()
    ) -> tuple[Draft, Draft]:
        """Split ``rows`` into valid (``fault`` is null) and rejected drafts in a single pass."""
        draft = self.draft(
            rows, by=F.isnotnull(fault).cast("int"), notes=[fault, *notes]
        )
        return draft.only([0]), draft.only([1])

    def create(self, schema: StructType | None = None) -> None:
        """Publish an empty table if none exists. ``schema`` overrides the declared schema."""
        if not self.exists():
            self._publish([], schema=(schema or self._declared).jsonValue())

    def replace(self, rows: DataFrame | Draft, **progress: int | None) -> None:
        """Overwrite the table with ``rows``. ``progress`` sets ``load_id`` and ``last_key``."""
        self._publish(self._folders_of(rows), **progress)

    def append(self, rows: DataFrame | Draft, **progress: int | None) -> None:
        """Append ``rows`` atomically. A failed write leaves the table unchanged."""
        self._publish(self.version.folders + self._folders_of(rows), **progress)

    def replace_parts(
        self, part_ids: Collection[int], rows: Draft, **progress: int | None
    ) -> None:
        """Replace the given partitions with ``rows``, leaving all others unchanged."""
        retained = [
            name
            for name in self.version.folders
            if _parse_part_id(name) not in part_ids
        ]
        self._publish(retained + rows.folders, **progress)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], by: str, **progress: int | None
    ) -> None:
        """Upsert on ``key``, which must include ``by``, rewriting only the affected partitions."""
        draft = self.draft(rows, by)
        affected_parts = set(draft.parts()) & set(self.parts())
        if affected_parts:
            unchanged = self.read_parts(affected_parts).join(
                draft.read(), list(key), "left_anti"
            )
            draft = replace(
                draft, folders=draft.folders + self.draft(unchanged, by).folders
            )
        self.replace_parts(affected_parts, draft, **progress)

    def truncate(self) -> None:
        """Empty the table and reset ``load_id`` and ``last_key``."""
        self._publish([], load_id=None, last_key=0)

    def redefine(
        self,
        rows: DataFrame,
        schema: StructType | None = None,
        by: ColumnOrName | None = None,
    ) -> None:
        """Replace the data and schema atomically. ``schema`` defaults to ``rows.schema``."""
        schema = schema or rows.schema
        draft = self._write(rows.selectExpr(*_build_cast_exprs(schema)), by)
        self._publish(draft.folders, schema=schema.jsonValue())

    def unused_folders(self) -> list[str]:
        """List the paths of superseded, rejected and incomplete writes, for storage cleanup.

        Call this only when no load is running or waiting to resume: :meth:`read_loads` and
        in-progress drafts still need these folders.
        """
        data_dir = Folder(self.spark, f"{self.path}/data")
        referenced = set(self.version.folders)
        unused = []
        for write_id in data_dir.names("*"):
            parts = [
                f"data/{write_id}/{part}"
                for part in data_dir.names(f"{write_id}/{_PARTITION_COLUMN}=*")
            ]
            unused += [
                name for name in parts or [f"data/{write_id}"] if name not in referenced
            ]
        return sorted(f"{self.path}/{name}" for name in unused)

    def release_unused(self) -> list[str]:
        """Delete the :meth:`unused_folders` written by this process and return the rest.

        This may invalidate DataFrames read from earlier table versions.
        """
        data_dir = Folder(self.spark, f"{self.path}/data")
        unused = self.unused_folders()
        return [
            path
            for path in unused
            if not data_dir.release(path.removeprefix(f"{data_dir.path}/"))
        ]

    def _write(self, rows: DataFrame, by: ColumnOrName | None) -> Draft:
        folder = "data/" + Folder(self.spark, f"{self.path}/data").new_child("")
        path = f"{self.path}/{folder}"
        if by is None:
            ordered = (
                rows.sortWithinPartitions(self._sort_columns)
                if self._sort_columns
                else rows
            )
            write_parquet(ordered, path)
            return Draft(self, rows.schema, [folder])
        with_part_id = rows.withColumn(_PARTITION_COLUMN, as_column(by))
        write_parquet(
            with_part_id.sortWithinPartitions(_PARTITION_COLUMN, *self._sort_columns),
            path,
            by=_PARTITION_COLUMN,
        )
        names = Folder(self.spark, path).names(f"{_PARTITION_COLUMN}=*")
        return Draft(self, rows.schema, [f"{folder}/{name}" for name in names])

    def _folders_of(self, rows: DataFrame | Draft) -> list[str]:
        return (rows if isinstance(rows, Draft) else self.draft(rows)).folders

    def _publish(self, folders: list[str], **changes) -> None:
        self._versions.append(asdict(replace(self.version, folders=folders, **changes)))


def _build_cast_exprs(schema: StructType) -> list[str]:
    return [
        f"CAST({quoted(column.name)} AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
        for column in schema
    ]


def _parse_part_id(folder: str) -> int | None:
    _, found, value = folder.partition(f"/{_PARTITION_COLUMN}=")
    return int(value) if found else None


def _parse_part_ids(folders: Iterable[str]) -> list[int]:
    return sorted({_parse_part_id(folder) for folder in folders} - {None})
