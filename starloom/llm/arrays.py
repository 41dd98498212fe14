"""Helpers for processing Arrow columns as flat NumPy arrays with offsets, in bounded slices."""

import gc
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

Batch = TypeVar("Batch")

# Processing a slice allocates temporary arrays totalling tens of times its size.
SLICE_BYTES = 2**19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    dtype = {"f": np.float64, "u": np.uint64}.get(values.dtype.kind, np.int64)
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def distinct_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct hash, and inverse indices mapping each element to its hash."""
    encoded = pc.dictionary_encode(pa.array(hashes))
    inverse_indices = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.zeros(len(encoded.dictionary), np.int64)
    unique_indices[inverse_indices] = np.arange(len(inverse_indices))
    return unique_indices, inverse_indices


def texts_to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and string offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def utf8_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of :func:`texts_to_utf8`."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets. Null lists are treated as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def build_list_array(
    values, offsets: np.ndarray, null_mask: pa.Array | None = None
) -> pa.Array:
    """Invert :func:`flatten_list_array`, producing null lists where ``null_mask`` is true."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values, mask=null_mask)


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; oversized elements get their own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return size-bounded slices of whole texts, adding a small per-row overhead for the output."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, max_bytes
    )


def iter_with_memory_release(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield batches, releasing unused memory to the OS after each batch and at the end.

    Workers are reused across tasks, so an idle worker would otherwise retain its peak memory.
    """
    for batch in batches:
        yield batch
        del batch
        _release_memory()
    gc.collect()
    _release_memory()


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about ``max_bytes`` in its ``text`` column."""
    for batch in iter_with_memory_release(batches):
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on about ``max_bytes`` of whole texts at a time."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_with_memory_release(batches):
            for row_slice in text_slices(texts, max_bytes):
                yield func(texts[row_slice])

    return F.arrow_udf(apply_to_slices, return_type)


def build_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def _release_memory() -> None:
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
