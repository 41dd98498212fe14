"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import flatten_list_array, build_struct_array

MATCH, MISMATCH, GAP = 2, -1, -1
# Each cell is packed as score * _SCORE_SCALE + the alignment's start position in the passage.
# A single maximum then selects both, so no traceback is needed.
_SCORE_SCALE = 2**32
_MAX_CELLS_PER_BATCH = 2**16


def align(items: pa.Array, passages: pa.Array) -> pa.Array:
    """Return ``points`` and the passage ``start`` and ``end`` of each pair's best local alignment.

    Ties are broken by the earliest end position in the item, then in the passage.
    """
    item_words, item_offsets = flatten_list_array(items)
    passage_words, passage_offsets = flatten_list_array(passages)
    results = np.zeros((3, len(items)), np.int64)
    for pair_indices in _bucket_by_length(
        np.diff(item_offsets), np.diff(passage_offsets)
    ):
        results[:, pair_indices] = _align_padded(
            *_pad_sequences(item_words, item_offsets, pair_indices),
            *_pad_sequences(passage_words, passage_offsets, pair_indices),
        )
    return build_struct_array(points=results[0], start=results[1], end=results[2])


def _bucket_by_length(
    item_lengths: np.ndarray, passage_lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of pair indices whose item and passage lengths each vary by less than 2x."""
    bucket_ids = np.frexp(item_lengths)[1] * 64 + np.frexp(passage_lengths)[1]
    for bucket_id in np.unique(bucket_ids):
        pair_indices = np.flatnonzero(bucket_ids == bucket_id)
        batch_size = max(
            _MAX_CELLS_PER_BATCH // (passage_lengths[pair_indices].max() + 1), 1
        )
        yield from np.split(
            pair_indices, range(batch_size, len(pair_indices), batch_size)
        )


def _pad_sequences(
    words: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected sequences as a padded matrix, with a mask of non-padding entries."""
    positions = offsets[rows, None] + np.arange(
        (offsets[rows + 1] - offsets[rows]).max()
    )
    return words.take(positions, mode="clip"), positions < offsets[rows + 1, None]


def _align_padded(
    items: np.ndarray,
    item_mask: np.ndarray,
    passages: np.ndarray,
    passage_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the scoring matrices row by row, keeping only one row per pair in memory."""
    zero_score_row = np.arange(passages.shape[1] + 1)
    gap_penalties = zero_score_row * GAP * _SCORE_SCALE
    row = np.tile(zero_score_row, (len(items), 1))
    best, ends = np.zeros((2, len(items)), np.int64)
    for words, is_valid in zip(items.T, item_mask.T):
        is_match = (passages == words[:, None]) & passage_mask & is_valid[:, None]
        diagonal = row[:, :-1] + np.where(
            is_match, MATCH * _SCORE_SCALE, MISMATCH * _SCORE_SCALE
        )
        row = np.maximum(row + GAP * _SCORE_SCALE, zero_score_row)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        # With a linear gap penalty, the dependency on the left cell reduces to a running maximum.
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        columns = (row // _SCORE_SCALE).argmax(axis=1)
        cells = row[np.arange(len(row)), columns]
        is_better = cells // _SCORE_SCALE > best // _SCORE_SCALE
        best[is_better], ends[is_better] = cells[is_better], columns[is_better]
    return best // _SCORE_SCALE, best % _SCORE_SCALE, ends
