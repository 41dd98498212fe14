"""Substring deduplication: remove long passages that already appear in an earlier document.

A difference cover is a set of residues whose differences produce every residue modulo its period.
Wherever two copies of a window start, both reach a cover position at the same offset within one
period, and the short *anchors* starting there are equal. Hashing only the anchors, at a fifth of
the positions, therefore finds every duplicate window. Only anchors shared by multiple documents
are extended to the full windows that contain them.

Occurrences are never compared pairwise. Both steps aggregate by hash to find the owning document,
so even a passage in a third of all documents is reduced to one row per task before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    build_struct_array,
    text_batches,
    utf8_to_texts,
)
from starloom.llm.tables import select_id_and_text
from starloom.llm.words import GOLDEN_RATIO_64, Words, hash_sequences, split_words

# Perfect difference sets, keyed by period. Each is a minimum-size cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
_HASH_SCHEMA = "doc_id long, hash long"
_RESULT_SCHEMA = """
    doc_id long, text string, n_words long, n_removed long,
    removed array<struct<start: long, end: long>>
"""


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` words that also appears in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``
    and the ``removed`` word ranges (zero-based, end exclusive). Words are split on ASCII
    whitespace and compared by 64-bit hash, without normalization. Duplicates are detected on the
    original input, and whitespace outside the removed ranges is preserved.

    Null text stays null and has no words. Repeats within a document are kept, and rows with the
    same ``doc_id`` count as one document. Rows with a null id pass through unchanged and do not
    affect other rows. Texts are never truncated, other columns are ignored, and empty input
    returns an empty result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    scanner = _DifferenceCoverScanner(
        window, max(p for p in DIFFERENCE_COVERS if p == 1 or 3 * p <= 2 * window)
    )
    texts = select_id_and_text(docs)
    valid_docs = texts.where("doc_id IS NOT NULL")

    anchors = valid_docs.mapInArrow(scanner.hash_anchors, _HASH_SCHEMA)
    id_ranges = anchors.groupBy("hash").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
    )
    unshared_anchors = _collect_document_hashes(
        id_ranges.where("doc_id = last_id"), "private_anchors"
    )
    with_anchors = valid_docs.join(unshared_anchors, "doc_id", "left")

    windows = with_anchors.mapInArrow(scanner.hash_extensions, _HASH_SCHEMA)
    first_seen = windows.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
    with_windows = with_anchors.join(
        _collect_document_hashes(first_seen, "first_windows"), "doc_id", "left"
    )
    all_docs = with_windows.unionByName(
        texts.where("doc_id IS NULL"), allowMissingColumns=True
    )
    return all_docs.mapInArrow(scanner.cut_repeats, _RESULT_SCHEMA)


def _collect_document_hashes(hashes: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's hashes into a list, whose size is bounded by its word count."""
    return (
        hashes.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("hash").alias(output_col))
    )


@dataclass(frozen=True)
class _DifferenceCoverScanner:
    """Implements the three passes over the texts: hash anchors, hash windows, remove duplicates."""

    window: int
    period: int

    def hash_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            rows, _, hashes = self._anchors(split_words(batch["text"]))
            yield _build_hash_batch(batch, rows, hashes)

    def hash_extensions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            rows, _, hashes = self._extensions(split_words(batch["text"]), batch)
            yield _build_hash_batch(batch, rows, hashes)

    def cut_repeats(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words = split_words(batch["text"])
            rows, starts, hashes = self._extensions(words, batch)
            has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            is_duplicate = has_id[rows] & ~_is_in_row_list(
                rows, hashes, batch["first_windows"]
            )
            yield _remove_word_ranges(
                batch, words, *self._merge(rows[is_duplicate], starts[is_duplicate])
            )

    def _anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start word and hash of each anchor in texts at least one window long."""
        anchor_size = self.window - self.period + 1
        rows, starts = words.windows(anchor_size)
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        mask = in_cover[(starts - words.offsets[rows]) % self.period]
        mask &= (words.counts >= self.window)[rows]
        return (
            rows[mask],
            starts[mask],
            hash_sequences(words.hashes, starts[mask], anchor_size),
        )

    def _extensions(
        self, words: Words, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start word and hash of each window that contains a shared anchor."""
        rows, starts, hashes = self._anchors(words)
        is_shared = np.zeros(len(words.hashes), bool)
        is_shared[starts] = ~_is_in_row_list(rows, hashes, batch["private_anchors"])
        shared_cumsum = lengths_to_offsets(is_shared)
        rows, starts = words.windows(self.window)
        has_shared_anchor = shared_cumsum[starts + self.period] > shared_cumsum[starts]
        rows = rows[has_shared_anchor]
        starts = starts[has_shared_anchor]
        return rows, starts, hash_sequences(words.hashes, starts, self.window)

    def _merge(
        self, rows: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent windows into (row, start, end) word ranges."""
        is_gap = np.ones(len(rows) + 1, bool)
        is_gap[1:-1] = (np.diff(rows) > 0) | (np.diff(starts) > self.window)
        return rows[is_gap[:-1]], starts[is_gap[:-1]], starts[is_gap[1:]] + self.window


def _build_hash_batch(
    batch: pa.RecordBatch, rows: np.ndarray, hashes: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": batch["doc_id"].take(rows), "hash": hashes.view(np.int64)}
    )


def _is_in_row_list(
    rows: np.ndarray, hashes: np.ndarray, hash_lists: pa.Array
) -> np.ndarray:
    """Return whether each hash appears in the list for its row."""
    keys, offsets = flatten_list_array(hash_lists)
    keys = (
        keys.view(np.uint64)
        + offsets_to_segment_ids(offsets).view(np.uint64) * GOLDEN_RATIO_64
    )
    is_member = pc.is_in(
        hashes + rows.view(np.uint64) * GOLDEN_RATIO_64, pa.array(keys)
    )
    return is_member.to_numpy(zero_copy_only=False)


def _remove_word_ranges(
    batch: pa.RecordBatch,
    words: Words,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Remove the given (row, start, end) word ranges and build the output batch."""
    range_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    start_bytes = words.starts[starts]
    end_bytes = words.ends[ends - 1]
    bounds = np.column_stack([start_bytes, end_bytes]).ravel()
    segment_lengths = np.diff(bounds, prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    byte_offsets = (
        words.byte_offsets - lengths_to_offsets(end_bytes - start_bytes)[range_offsets]
    )
    remaining = utf8_to_texts(words.data[keep_mask], byte_offsets)
    removed = build_struct_array(
        start=starts - words.offsets[rows], end=ends - words.offsets[rows]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pc.if_else(batch["text"].is_valid(), remaining, None),
            "n_words": words.counts,
            "n_removed": segment_sums(ends - starts, range_offsets),
            "removed": build_list_array(removed, range_offsets),
        }
    )
