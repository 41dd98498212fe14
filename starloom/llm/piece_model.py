"""Parse SentencePiece model files and look up pieces by hash."""

import struct
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

from starloom.llm.words import GOLDEN_RATIO_64

SPACE_MARK = "\u2581"
# Enum values and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    pieces: tuple[str, ...]
    scores: np.ndarray
    kinds: np.ndarray
    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool
    unknown_surface: str

    @classmethod
    def parse(cls, content: bytes):
        """Parse a unigram or BPE model. Raise ``ValueError`` if it uses unsupported features."""
        model = _parse_message(content)
        entries = [_parse_message(entry) for entry in model[_PIECES]]
        trainer, normalizer, denormalizer = (
            _parse_message(b"".join(model[field]))
            for field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        kinds = np.array([_get_last_value(entry, _KIND, NORMAL) for entry in entries])
        model_type = _get_last_value(trainer, _MODEL_TYPE, _UNIGRAM)
        unsupported = {
            "a word or character vocabulary": model_type not in (_UNIGRAM, _BPE),
            "user-defined or unused pieces": not set(kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "a character map": any(
                normalizer[_CHARACTER_MAP] + denormalizer[_CHARACTER_MAP]
            ),
            "spaces as suffixes": _get_last_value(trainer, _SPACE_AS_SUFFIX, False),
            "unescaped spaces": not _get_last_value(normalizer, _ESCAPE_SPACES, True),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"models with {' or '.join(reasons)} are not supported")
        return cls(
            pieces=tuple(
                _get_last_value(entry, _TEXT, b"").decode() for entry in entries
            ),
            scores=np.array([_get_last_value(entry, _SCORE, 0.0) for entry in entries]),
            kinds=kinds,
            is_bpe=model_type == _BPE,
            adds_prefix=bool(_get_last_value(normalizer, _DUMMY_PREFIX, True)),
            squeezes_spaces=bool(_get_last_value(normalizer, _SQUEEZE_SPACES, True)),
            unknown_surface=_get_last_value(
                trainer, _UNKNOWN_SURFACE, " \u2047 ".encode()
            ).decode(),
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        return {
            self.pieces[index]: index
            for index in np.flatnonzero(self.kinds == kind).tolist()
        }


class PieceKeys:
    """Lookup index of the normal pieces, sorted by a polynomial hash of their code points."""

    def __init__(self, model: PieceModel):
        self.lengths = np.array([len(piece) for piece in model.pieces])
        self.hashes = np.array(
            [_hash_piece(piece) for piece in model.pieces], np.uint64
        )
        normal_ids = np.flatnonzero(model.kinds == NORMAL)
        self.longest = int(self.lengths[normal_ids].max())
        self.powers = GOLDEN_RATIO_64 ** np.arange(self.longest + 1, dtype=np.uint64)
        self._ids = normal_ids[self.hashes[normal_ids].argsort()]
        self._keys = self.hashes[self._ids]
        # Most substrings are not pieces, so prefilter on hash bits to avoid the binary search.
        self._may_exist = np.zeros(2**20, bool)
        self._may_exist[self._slots(self._keys)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or -1 if not found."""
        ids = np.full(hashes.shape, -1)
        may_exist = self._may_exist[self._slots(hashes)]
        candidates = hashes[may_exist]
        positions = np.searchsorted(self._keys, candidates).clip(
            max=len(self._keys) - 1
        )
        ids[may_exist] = np.where(
            self._keys[positions] == candidates, self._ids[positions], -1
        )
        return ids

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the id of the piece formed by concatenating each pair, or -1 if not found."""
        return self.find(
            self.hashes[left] * self.powers[self.lengths[right]] + self.hashes[right]
        )

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return ((hashes * GOLDEN_RATIO_64) >> 44).view(np.int64)


def _hash_piece(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value * int(GOLDEN_RATIO_64) + ord(character) + 1) % 2**64
    return value


def _parse_message(content: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, position = defaultdict(list), 0
    while position < len(content):
        tag, position = _read_varint(content, position)
        if tag & 7 == 5:
            value = struct.unpack_from("<f", content, position)[0]
            position = position + 4
        elif tag & 7 == 0:
            value, position = _read_varint(content, position)
        elif tag & 7 == 2:
            size, position = _read_varint(content, position)
            value = content[position : position + size]
            position = position + size
        else:
            raise ValueError("this is no SentencePiece model")
        fields[tag >> 3].append(value)
    return fields


def _read_varint(content: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while content[position] > 127:
        value |= (content[position] & 127) << shift
        position, shift = position + 1, shift + 7
    return value | content[position] << shift, position + 1


def _get_last_value(message: dict[int, list], field: int, default):
    return message[field][-1] if message[field] else default
