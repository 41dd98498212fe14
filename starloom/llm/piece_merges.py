"""Determine which pieces of a BPE model can be adjacent in an encoding.

BPE scores are merge priorities, not probabilities, so the highest-scoring path does not give the
BPE encoding. However, a sequence of pieces is the encoding of its text if and only if every adjacent
pair is the encoding of its own text. Allowing only those transitions leaves just the correct path.
"""

import numpy as np

from starloom.llm.piece_model import NORMAL, PieceKeys, PieceModel
from starloom.llm.words import GOLDEN_RATIO_64

_MEMO_BITS = 21


class MergeRules:
    """The sequence of merges that builds each piece from its characters."""

    def __init__(self, model: PieceModel, keys: PieceKeys):
        self._keys = keys
        # The last entry is a sentinel for id -1 (piece not found).
        self._scores = np.append(model.scores, -np.inf).astype(np.float32)
        # Per piece and merge step: the first and last symbols, and the score of the next merge.
        shape = len(model.pieces), keys.longest
        self._firsts, self._lasts = np.zeros((2, *shape), np.int32)
        self._next = np.full(shape, -np.inf, np.float32)
        self.is_reachable = np.zeros(len(self._scores), bool)
        self._memo = None
        ids = model.ids_of(NORMAL)
        scores = {
            piece: float(self._scores[piece_id]) for piece, piece_id in ids.items()
        }
        for piece, piece_id in ids.items():
            if not all(character in ids for character in piece):
                raise ValueError(
                    f"the piece {piece!r} has a character that is no piece"
                )
            self.is_reachable[piece_id] = self._record_merges(
                piece_id, list(piece), ids, scores
            )

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's concatenated text encodes to exactly those two pieces."""
        if self._memo is None:
            self._memo = np.full(2**_MEMO_BITS, -1)
        pair_keys = left * len(self._scores) + right
        slots = (
            (pair_keys.view(np.uint64) * GOLDEN_RATIO_64) >> (64 - _MEMO_BITS)
        ).view(np.int64)
        # A cache entry is a pair key followed by a result bit. Collisions evict the older entry.
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        entries[misses] = pair_keys[misses] << 1 | self._stay_apart(
            left[misses], right[misses]
        )
        self._memo[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _record_merges(
        self, piece_id: int, symbols: list[str], ids: dict, scores: dict
    ) -> bool:
        """Apply and record merges until none apply, and return whether a single piece remains.

        The highest-scoring pair is merged first, with ties going to the leftmost.
        """
        for step in range(len(symbols)):
            self._firsts[piece_id, step], self._lasts[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            pair_scores = [
                scores.get(left + right, -np.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(pair_scores, default=-np.inf)
            if best_score == -np.inf:
                break
            self._next[piece_id, step] = best_score
            position = pair_scores.index(best_score)
            symbols[position : position + 2] = [
                symbols[position] + symbols[position + 1]
            ]
        return len(symbols) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges; return False where a cross-boundary merge takes priority."""
        is_valid = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        left_pos = left * self._keys.longest
        right_pos = right * self._keys.longest
        while len(active_pairs):
            boundary_ids = self._keys.joined(
                self._lasts.take(left_pos), self._firsts.take(right_pos)
            )
            left_scores = self._next.take(left_pos)
            right_scores = self._next.take(right_pos)
            crosses_boundary = (self._scores[boundary_ids] > left_scores) & (
                self._scores[boundary_ids] >= right_scores
            )
            is_valid[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            left_pos += left_scores >= right_scores
            right_pos += left_scores < right_scores
            active_pairs = active_pairs[is_active]
            left_pos = left_pos[is_active]
            right_pos = right_pos[is_active]
        return is_valid
