"""Compute shingle sets, MinHash signatures and LSH band keys for a batch of texts."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from starloom.llm.chance import binomial_quantile
from starloom.llm.words import GOLDEN_RATIO_64, hash_sequences, mix64, split_words

_MAX_VALUES_PER_BATCH = 2**16


@dataclass(frozen=True)
class Sketches:
    """MinHash sketches, one per text. Signatures and bands are undefined for texts with no words."""

    shingles: np.ndarray  # distinct shingle hashes of each text, concatenated
    offsets: np.ndarray
    signatures: np.ndarray  # one byte per MinHash value
    bands: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def set_digests(self) -> pa.Array:
        """Return a 128-bit digest of each shingle set. Equal sets have equal digests."""
        halves = [
            segment_sums(hashes, self.offsets)
            for hashes in (self.shingles, mix64(self.shingles))
        ]
        return pa.array([row.tobytes() for row in np.column_stack(halves)], pa.binary())


@dataclass(frozen=True)
class MinHasher:
    """A family of multiply-add-shift hash functions, sized for a similarity threshold."""

    threshold: Fraction
    shingle_words: int
    band_rows: int
    multipliers: np.ndarray
    addends: np.ndarray
    min_agreement: int

    @classmethod
    def for_threshold(
        cls,
        threshold: float,
        shingle_words: int,
        band_rows: int,
        miss_rate: float,
        seed: int,
    ):
        """Create a hasher for the given Jaccard similarity threshold.

        ``miss_rate`` is the false negative rate for a pair exactly at ``threshold``. It applies
        separately to LSH banding and to the signature comparison.
        """
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        band_miss_rate = max(1 - threshold**band_rows, miss_rate)
        n_hashes = band_rows * math.ceil(math.log(miss_rate) / math.log(band_miss_rate))
        multipliers, addends = np.random.default_rng(seed).integers(
            2**64, size=(2, n_hashes, 1), dtype=np.uint64
        )
        min_agreement = binomial_quantile(n_hashes, threshold, miss_rate)
        return cls(
            Fraction(str(threshold)),
            shingle_words,
            band_rows,
            multipliers | 1,
            addends,
            min_agreement,
        )

    def sketch(self, texts: pa.Array) -> Sketches:
        shingles, offsets = self._shingle_sets(texts)
        min_hashes = np.zeros((len(self.multipliers), len(texts)), np.uint64)
        non_empty = np.flatnonzero(np.diff(offsets))
        chunk_size = max(_MAX_VALUES_PER_BATCH // max(len(shingles), 1), 1)
        for start in range(0, len(min_hashes), chunk_size):
            chunk = slice(start, start + chunk_size)
            values = self.multipliers[chunk] * shingles
            values += self.addends[chunk]
            min_hashes[chunk, non_empty] = np.minimum.reduceat(
                values, offsets[non_empty], axis=1
            )
        salts = np.arange(len(min_hashes), dtype=np.uint64) * GOLDEN_RATIO_64
        mixed_hashes = mix64((min_hashes.T >> 32) + salts)
        bands = mixed_hashes.reshape(len(texts), -1, self.band_rows).sum(axis=2)
        return Sketches(
            shingles,
            offsets,
            mixed_hashes.astype(np.uint8, order="C"),
            np.ascontiguousarray(bands).view(np.int64),
        )

    def is_similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, lower=True)
        lengths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = hash_sequences(words.hashes, starts, np.repeat(lengths, counts))
        offsets = lengths_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets]
