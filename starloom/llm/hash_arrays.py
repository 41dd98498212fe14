"""A read-only map from 64-bit hashes to rows of counts, backed by sorted, memory-mapped arrays.

The leading bits of a key select a shard (one file), and the next bits select a bucket in that
shard's directory. Only the bits after those are stored, as the key's fingerprint. Rows are
dictionary-encoded, since there are few distinct rows of counts (Pauls and Klein, 2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from starloom.llm.arrays import distinct_of, build_list_array, lengths_to_offsets
from starloom.llm.files import committed_file, is_local_uri, resolve_filesystem
from starloom.llm.words import GOLDEN_RATIO_64, mix64

_KEYS_PER_BUCKET = 8


def hash_rows(columns) -> np.ndarray:
    """Hash integer columns into one 64-bit key per row."""
    return reduce(extend_keys, columns, np.zeros(1, np.uint64))


def extend_keys(keys: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Hash an additional column into existing row keys."""
    return mix64(keys + GOLDEN_RATIO_64 + column.astype(np.uint64))


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def shard_slices(shards: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Return a ``(shard, slice)`` pair for each distinct shard ID in a sorted array."""
    ends = last_occurrence_indices(shards) + 1
    return zip(shards[ends - 1].tolist(), map(slice, [0, *ends], ends))


def last_occurrence_indices(sorted_values: np.ndarray) -> np.ndarray:
    """Return the last index of each distinct value in a sorted array."""
    is_last = np.ones(len(sorted_values), bool)
    is_last[:-1] = sorted_values[:-1] != sorted_values[1:]
    return np.flatnonzero(is_last)


@dataclass(frozen=True)
class ShardedHashMap:
    """Map location and layout. With 32 stored bits, the false positive rate is 1 in 500 million."""

    folder: str
    shard_bits: int
    width: int
    stored_bits: int = 32

    def shards_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> (64 - self.shard_bits)).view(np.int64)

    def write_shard(self, shard: int, keys: np.ndarray, rows: np.ndarray) -> None:
        """Write a complete shard from sorted, unique ``keys`` and ``rows`` of shape (column, key)."""
        bucket_bits = (len(keys) // _KEYS_PER_BUCKET).bit_length()
        buckets, fingerprints = self.split(keys, bucket_bits)
        unique_indices, codes = distinct_of(hash_rows(rows))
        bucket_sizes = np.bincount(buckets, minlength=2**bucket_bits)
        arrays = {
            "directory": lengths_to_offsets(bucket_sizes).astype(np.int32),
            "rests": fingerprints,
            "codes": narrowed(codes),
            "rows": narrowed(rows[:, unique_indices].T.ravel()),
        }
        batch = pa.record_batch(
            {
                name: build_list_array(a, np.array([0, len(a)]))
                for name, a in arrays.items()
            }
        )
        with committed_file(self.folder, f"{shard}.arrow") as stream:
            with pa.ipc.new_file(stream, batch.schema) as writer:
                writer.write_batch(batch)

    def publish(self, spark: SparkSession) -> None:
        """Distribute the shards; call once all are written. Mounted folders are memory-mapped in
        place. For other storage, Spark downloads a copy to each executor, including replacements.
        """
        if not is_local_uri(self.folder):
            spark.sparkContext.addFile(self.folder, recursive=True)

    def mappable_path(self) -> str:
        """Return the local path from which a task can memory-map the published shards."""
        if is_local_uri(self.folder):
            return resolve_filesystem(self.folder)[1]
        return SparkFiles.get(self.folder.rpartition("/")[2])

    def split(
        self, keys: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each key into its bucket index within the shard and its stored fingerprint."""
        shifted_keys = keys << self.shard_bits
        buckets = (shifted_keys >> (64 - bucket_bits)).view(np.int64)
        fingerprints = (shifted_keys << bucket_bits) >> (64 - self.stored_bits)
        return buckets, fingerprints.astype(
            np.uint32 if self.stored_bits <= 32 else np.uint64
        )


class ShardedHashMapReader:
    """Task-side reader for a published map. Shards are memory-mapped lazily and never copied."""

    def __init__(self, hash_map: ShardedHashMap):
        self._stored = hash_map
        self._shards: dict[int, list[np.ndarray]] = {}
        self._path = hash_map.mappable_path()

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Look up keys shard by shard. Return shape (column, key), with zeros for missing keys."""
        shards = narrowed(self._stored.shards_of(keys))
        sort_order = shards.argsort(kind="stable")
        keys = keys[sort_order]
        results = [np.zeros((1, self._stored.width), np.uint8)]
        result_indices = np.zeros(len(keys), np.int64)
        offset = 1
        for shard, shard_slice in shard_slices(shards[sort_order]):
            hit_indices, rows = self._probe(shard, keys[shard_slice])
            result_indices[sort_order[shard_slice][hit_indices]] = np.arange(
                offset, offset + len(rows)
            )
            results.append(rows)
            offset += len(rows)
        return np.concatenate(results).take(result_indices, axis=0).T.copy()

    def lookup_repeated(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate heavily repeated keys, then return their rows and the inverse indices."""
        unique_indices, inverse_indices = distinct_of(keys)
        return self.lookup(keys[unique_indices]), inverse_indices

    def rows_of(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct rows, shaped (column, row), and the number of keys per row."""
        _, _, codes, rows = self._shard(shard)
        return rows.T.astype(np.int64), np.bincount(codes)

    def _probe(self, shard: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys found in the shard, and their rows."""
        directory, fingerprints, codes, rows = self._shard(shard)
        if not len(fingerprints):
            return np.zeros(0, np.int64), rows
        buckets, targets = self._stored.split(
            keys, (len(directory) - 1).bit_length() - 1
        )
        positions = directory[buckets]
        sizes = directory[1:][buckets] - positions
        # Run a vectorized binary search within each key's bucket.
        for _ in range(int(sizes.max() - 1).bit_length()):
            half_sizes = sizes >> 1
            sizes -= half_sizes
            half_sizes *= (
                fingerprints.take(positions + half_sizes, mode="clip") <= targets
            )
            positions += half_sizes
        (hit_indices,) = (
            (fingerprints.take(positions, mode="clip") == targets) & (sizes > 0)
        ).nonzero()
        return hit_indices, rows.take(
            codes.take(positions[hit_indices], mode="clip"), axis=0
        )

    def _shard(self, shard: int) -> tuple[np.ndarray, ...]:
        if shard not in self._shards:
            with pa.memory_map(f"{self._path}/{shard}.arrow") as mapped_file:
                batch = pa.ipc.open_file(mapped_file).get_batch(0)
            directory, fingerprints, codes, rows = (
                column.values.to_numpy() for column in batch.columns
            )
            self._shards[shard] = (
                directory,
                fingerprints,
                codes,
                rows.reshape(-1, self._stored.width),
            )
        return self._shards[shard]
