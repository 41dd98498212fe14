"""Fixed-size Bloom filter for testing hash membership in a table of any size during a scan."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 2**20
_SHIFTS = (32, 40, 48)


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter: each hash sets three bits in one slot.

    Only occupied slots are serialized.
    """

    slots: np.ndarray
    bits: np.ndarray
    notes: np.ndarray | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str, metadata_agg: Column | None = None):
        """Build a filter on column ``key``, storing ``metadata_agg`` per slot in ``notes``."""
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {s}) & 63))" for s in _SHIFTS
        )
        aggregates = [F.bit_or(F.expr(mask_sql))] + (
            [] if metadata_agg is None else [metadata_agg]
        )
        table = df.groupBy(F.col(key).bitwiseAND(_SLOTS - 1)).agg(*aggregates).toArrow()
        return cls(*(column.to_numpy() for column in table.columns))

    def sieve(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that finds the indices of matching hashes, allowing false positives."""
        lookup_bits = self._lookup(self.bits)

        def probe(hashes: np.ndarray) -> np.ndarray:
            slot_bits = lookup_bits(hashes)
            indices = np.flatnonzero(slot_bits)
            for shift in _SHIFTS:
                indices = indices[
                    slot_bits[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
                ]
            return indices

        return probe

    def note_lookup(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps hashes to their slot metadata in ``notes``."""
        return self._lookup(self.notes)

    def _lookup(self, values: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        table = np.zeros(_SLOTS, values.dtype)
        table[self.slots] = values
        return lambda hashes: table[hashes & (_SLOTS - 1)]
