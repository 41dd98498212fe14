"""Task-side file I/O on shared storage, for formats that Spark has no writer for."""

import hashlib
import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path the way Spark does, so that all tasks resolve the same location."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toString()


def is_local_uri(uri: str) -> bool:
    return urlparse(uri).scheme == "file"


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a URI from :func:`qualify_path`."""
    if is_local_uri(uri):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def committed_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file and rename it to ``name`` on success.

    Each task attempt uses a unique temporary name. Attempts write identical bytes, so it does not
    matter which one commits last. A failed attempt never creates the final file, and it deletes
    its temporary file unless the process is killed.
    """
    file_system, path = resolve_filesystem(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}.open"
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, f"{path}/{name}")


class DigestingReader(io.RawIOBase):
    """A stream that computes a SHA-256 checksum as it reads, avoiding a separate validation pass."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self.sha256 = hashlib.sha256()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        bytes_read = self._source.readinto(buffer)
        self.sha256.update(buffer[:bytes_read])
        return bytes_read

    def close(self) -> None:
        self._source.close()
        super().close()
