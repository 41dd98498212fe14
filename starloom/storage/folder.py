"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "*?[]{}"
# Folders created by this process. Nothing outside them is ever deleted.
_OWN_FOLDERS: set[str] = set()


class Folder:
    """A folder on local disk, HDFS or an object store, depending on its path."""

    def __init__(self, spark: SparkSession, path: str):
        if set(path) & set(_GLOB_CHARACTERS):
            raise ValueError(
                f"Spark would read {path} as a pattern; avoid {_GLOB_CHARACTERS}"
            )
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def parquet_sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each Parquet file under a subfolder, recursively."""
        sizes = []
        for status in self._matches(f"{name}/*"):
            child = status.getPath().getName()
            if status.isDirectory():
                sizes += self.parquet_sizes(f"{name}/{child}")
            elif child.endswith(".parquet"):
                sizes.append(status.getLen())
        return sizes

    def names(self, pattern: str) -> list[str]:
        matches = self._matches(pattern)
        return [matches[index].getPath().getName() for index in range(len(matches))]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = self._child(f"{uuid.uuid4().hex}.pending")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def new_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder and return its name."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        _OWN_FOLDERS.add(f"{self.path}/{name}")
        return name

    def temporary_child(self, label: str) -> str:
        """Like :meth:`new_child`, but the subfolder is deleted when the application exits."""
        name = self.new_child(f"{label}-")
        self._fs.deleteOnExit(self._child(name))
        return name

    def release(self, name: str) -> bool:
        """Delete a subfolder only if this process created it or the subfolder containing it."""
        if f"{self.path}/{name.partition('/')[0]}" not in _OWN_FOLDERS or ".." in name:
            return False
        self._fs.cancelDeleteOnExit(self._child(name))
        self._fs.delete(self._child(name), True)
        _OWN_FOLDERS.discard(f"{self.path}/{name}")
        return True

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
