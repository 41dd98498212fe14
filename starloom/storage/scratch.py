"""Working space under ``spark.checkpoint.dir``, which every executor can reach."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starloom.storage.folder import Folder
from starloom.storage.parquet import write_parquet

_scope: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if base_dir:
        return f"{base_dir.rstrip('/')}/starloom"
    if spark.sparkContext.master.partition("[")[0] == "local":
        return _get_local_temp_dir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def job_root(spark: SparkSession, job_name: str, root: str | None = None) -> str:
    """Return the base path for a job's tables: ``root``, or a temporary folder deleted on exit."""
    if root:
        return root
    scratch_dir = Folder(spark, get_checkpoint_dir(spark))
    return f"{scratch_dir.path}/{scratch_dir.temporary_child(job_name)}"


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the data that :func:`stage` writes within the block when the block exits.

    DataFrames backed by that data must not be used afterwards.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def stage(rows: DataFrame, by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet until the :func:`staging_scope` or the application ends.

    Unlike a cache, staged data survives executor loss, truncates the lineage, supports column
    pruning, and has an accurate size for Spark's broadcast decisions. The output is partitioned
    by the column ``by``, if given.
    """
    scratch_dir = Folder(rows.sparkSession, get_checkpoint_dir(rows.sparkSession))
    name = scratch_dir.temporary_child("stage")
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(scratch_dir.release, name)
    path = f"{scratch_dir.path}/{name}"
    write_parquet(rows, path, by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="starloom-")
