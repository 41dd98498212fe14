"""An append-only log for metadata that is too small to justify a Spark job."""

import json
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from starloom.storage.folder import Folder


class Journal:
    """A single-writer log of small, sequentially numbered JSON records, one per file.

    Appending fails if another writer has appended since this journal was opened.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._texts: dict[int, str] = {}
        self._next_number = self._first_free_number()

    def append(self, record: dict) -> None:
        text = json.dumps(record)
        self._folder.create_text(_file_name(self._next_number), text + "\n")
        self._texts[self._next_number] = text
        self._next_number += 1

    def newest_first(self) -> Iterator[dict]:
        """Yield records from newest to oldest, reading each one lazily."""
        end = self._next_number
        while self._folder.has(_file_name(end)):
            end += 1
        for seq_no in reversed(range(1, end)):
            if seq_no not in self._texts:
                self._texts[seq_no] = self._folder.read_text(_file_name(seq_no))
            yield json.loads(self._texts[seq_no])

    def records(self) -> list[dict]:
        return list(self.newest_first())[::-1]

    def last(self) -> dict | None:
        return next(self.newest_first(), None)

    def read(self, schema: str) -> DataFrame:
        """Read all records into a DataFrame with the given schema."""
        if self.last() is None:
            return self._spark.createDataFrame([], schema)
        return self._spark.read.json(self._folder.path, schema, pathGlobFilter="*.json")

    def _first_free_number(self) -> int:
        """Find the next sequence number by exponential search.

        Sequence numbers are contiguous, so there is no need to list the folder.
        """

        def is_unused(seq_no: int) -> bool:
            return not self._folder.has(_file_name(seq_no))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
        )


def _file_name(seq_no: int) -> str:
    return f"{seq_no:010d}.json"
