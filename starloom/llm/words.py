"""Batch word tokenization and 64-bit hashing of words and word sequences."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    texts_to_utf8,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
# Half-open code point ranges of scripts written without spaces between words.
_UNSPACED_SCRIPT_BOUNDS = (
    *(0x0E00, 0x0F00),  # Thai and Lao
    *(0x1000, 0x10A0),  # Myanmar
    *(0x1780, 0x1800),  # Khmer
    *(0x2E80, 0xA4D0),  # Han, kana, Bopomofo and Yi
    *(0xF900, 0xFB00),  # Han compatibility forms
    *(0xFF66, 0xFFA0),  # half-width kana
    *(0x20000, 0x40000),  # rare Han
)
_UNSPACED_UTF8_BOUNDS = np.array(
    [
        int.from_bytes(chr(code_point).encode()[:3])
        for code_point in _UNSPACED_SCRIPT_BOUNDS
    ]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte range in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _BYTE_MASKS.take(remaining_bytes, mode="clip")
        return mix64(chunks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)

    # Most words fit in one chunk, so only longer words need their remaining chunks summed.
    sums = hash_chunks(starts, lengths)
    long_ids = np.flatnonzero(lengths > 8)
    n_chunks = (lengths[long_ids] - 1) >> 3
    offsets = concat_ranges(1, n_chunks) << 3
    tail_hashes = hash_chunks(
        starts[long_ids].repeat(n_chunks) + offsets,
        lengths[long_ids].repeat(n_chunks) - offsets,
    )
    sums[long_ids] += segment_sums(tail_hashes, lengths_to_offsets(n_chunks))
    return mix64(sums)


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial hash of each range of ``hashes``, in constant time per range."""
    prefix = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)), out=prefix[1:]
    )
    inverse_powers = np.cumprod(np.full(len(hashes) + 1, _GOLDEN_RATIO_64_INVERSE))
    return mix64((prefix[starts + lengths] - prefix[starts]) * inverse_powers[starts])


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed across the whole batch."""

    data: np.ndarray  # concatenated UTF-8 bytes of all texts
    byte_offsets: np.ndarray  # start byte offset of each text
    offsets: np.ndarray  # index of the first word of each text
    starts: np.ndarray  # start byte offset of each word
    ends: np.ndarray  # end byte offset of each word (exclusive)
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-gram within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.offsets[:-1], counts
        )


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split on ASCII whitespace, optionally lowercasing A-Z. Null texts produce no words."""
    data, offsets = texts_to_utf8(pc.ascii_lower(texts) if lower else texts)
    return _build_words(
        data, offsets, (data != ord(" ")) & ~is_between(data, "\t", "\r")
    )


def split_plain_words(texts: pa.Array) -> Words:
    """Split into lowercase runs of Unicode letters and digits. Null texts produce no words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7f]", " "
    )
    data, offsets = texts_to_utf8(normalized)
    in_word = is_between(data, "a", "z") | is_between(data, "0", "9") | (data > 127)
    return _build_words(data, offsets, in_word)


def split_unspaced(words: Words) -> Words:
    """Make each character of an unspaced script its own word, leaving other words unchanged."""
    data = words.data
    char_starts = np.flatnonzero(data >= 0xE0)
    prefixes = data[char_starts[:, None] + np.arange(3)] @ np.array([2**16, 2**8, 1])
    char_starts = char_starts[
        np.searchsorted(_UNSPACED_UTF8_BOUNDS, prefixes, "right") % 2 == 1
    ]
    if not len(char_starts):
        return words
    in_word = np.zeros(len(data), bool)
    in_word[concat_ranges(words.starts, words.ends - words.starts)] = True
    splits = np.concatenate(
        [char_starts, char_starts + 3 + (data[char_starts] >= 0xF0)]
    )
    return _build_words(data, words.byte_offsets, in_word, splits)


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _build_words(
    data: np.ndarray,
    byte_offsets: np.ndarray,
    in_word: np.ndarray,
    splits: np.ndarray | None = None,
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[byte_offsets] = False
    if splits is not None:
        continues_word[splits] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = hash_bytes(data, starts, ends - starts)
    return Words(
        data, byte_offsets, np.searchsorted(starts, byte_offsets), starts, ends, hashes
    )
