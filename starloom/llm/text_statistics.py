"""Language-agnostic document features that distinguish prose from boilerplate, spam and noise."""

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import offsets_to_segment_ids, segment_sums
from starloom.llm.words import Words, hash_sequences, split_words

_BYTE_CLASSES = {
    "small_letters": bytes(range(ord("a"), ord("z") + 1)),
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "non_ascii": bytes(range(128, 256)),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@^_~",
    "markup": b"|<>{}[]/\\",
}
STATISTICS = (
    "log_words",
    "log_word_bytes",
    "log_line_words",
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "stuttered_words",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` per text. Empty and null texts get all zeros.

    Ratios are square-root transformed to spread out small values.
    """
    words = split_words(texts)
    word_bytes = words.ends - words.starts
    word_text_ids = offsets_to_segment_ids(words.offsets)
    line_text_ids, line_hashes = _lines(words, word_text_ids)
    trigram_text_ids, trigram_starts = words.windows(3)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(np.bincount(line_text_ids, minlength=len(texts)), 1)
    repeats_previous = np.zeros(len(word_text_ids), bool)
    repeats_previous[1:] = (np.diff(words.hashes) == 0) & (np.diff(word_text_ids) == 0)

    sizes = [
        words.counts,
        segment_sums(word_bytes, words.offsets) / n_words,
        words.counts / n_lines,
    ]
    ratios = [
        *_byte_class_ratios(words),
        segment_sums(word_bytes <= 3, words.offsets) / n_words,
        segment_sums(word_bytes >= 20, words.offsets) / n_words,
        segment_sums(repeats_previous, words.offsets) / n_words,
        _duplicate_ratio(word_text_ids, words.hashes, len(texts)),
        _duplicate_ratio(
            trigram_text_ids,
            hash_sequences(words.hashes, trigram_starts, 3),
            len(texts),
        ),
        _duplicate_ratio(line_text_ids, line_hashes, len(texts)),
    ]
    return np.column_stack([*np.log1p(sizes), *np.sqrt(ratios)])


def _byte_class_ratios(words: Words) -> list[np.ndarray]:
    sizes = np.diff(words.byte_offsets)
    bin_ids = np.repeat(np.arange(len(sizes)) * 256, sizes) + words.data
    counts = np.bincount(bin_ids, minlength=256 * len(sizes)).reshape(-1, 256)
    return [
        counts[:, list(class_bytes)].sum(axis=1) / np.maximum(sizes, 1)
        for class_bytes in _BYTE_CLASSES.values()
    ]


def _lines(words: Words, word_text_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each non-blank line."""
    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    bounds = np.union1d(words.offsets, line_starts)
    return word_text_ids[bounds[:-1]], hash_sequences(
        words.hashes, bounds[:-1], np.diff(bounds)
    )


def _duplicate_ratio(
    text_ids: np.ndarray, hashes: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the fraction of hashes in each text that duplicate an earlier one."""
    keys = np.sort((text_ids << 40) | (hashes >> 24).view(np.int64))
    n_duplicates = np.bincount(keys[1:][np.diff(keys) == 0] >> 40, minlength=n_texts)
    return n_duplicates / np.maximum(np.bincount(text_ids, minlength=n_texts), 1)
