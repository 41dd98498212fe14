"""SentencePiece encoding and decoding, by Viterbi over batches of words.

A text is cut wherever no piece spans two neighbouring characters, which includes every word start.
The distinct words of a batch are grouped by length, and all words of one length advance through
their lattices together: hashes of the substrings that end at a position probe the sorted piece
keys, and a maximum over the candidates leaves a backpointer. Both directions need no shuffle.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    bounded_slices,
    distinct_of,
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    build_struct_array,
    make_text_udf,
    texts_to_utf8,
)
from starloom.llm.piece_merges import MergeRules
from starloom.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceKeys,
    PieceModel,
)
from starloom.llm.tables import select_id_and_text
from starloom.llm.words import GOLDEN_RATIO_64, hash_bytes

# How far below the least likely piece a unigram model puts an unknown character.
_UNKNOWN_PENALTY = 10.0
_PAIR_BITS = 22
_MAX_IDS_PER_BATCH = 2**18
# Decoding marks each byte that is not UTF-8 with a lone surrogate, which then becomes U+FFFD.
# 0xFF, which no UTF-8 has, stands for a control piece: it keeps bytes apart and then vanishes.
_CONTROL_BYTE = b"\xff"
_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDCFF), "\ufffd") | {0xDCFF: None}


class PieceTokenizer:
    """Column functions for one unigram or BPE model."""

    def __init__(self, model: PieceModel):
        self._encoder = PieceEncoder(model)
        self._decoder = PieceDecoder(model)

    @classmethod
    def load(cls, path: str | None = None):
        """From a model file; by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        )
        return cls(PieceModel.parse(file.read_bytes()))

    def encode(self, text: Column | str = "text") -> Column:
        """The ids of the whole text, without start or end symbols.

        Null gives null and the empty text no ids. A character that is no piece gives its bytes, or
        the unknown piece in a model without bytes. The result depends on the text alone.
        """
        return make_text_udf(self._encoder.encode, "array<int>", 2**20)(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of a list of ids.

        Null gives null. Control pieces give nothing, a null or foreign id reads as the unknown
        piece, and a byte that is not UTF-8 as U+FFFD. The format writes a space as U+2581, so that
        character is the one that does not survive a round trip.
        """
        return F.arrow_udf(self._decoder.decode, "string")(ids)

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``: do they decode to the text?

        Every row gives one, be its id null or repeated, and a null text has null ids and 0 tokens.
        Other columns are ignored, and an empty table gives an empty result.
        """
        both_ways = make_text_udf(
            self._round_trip, "ids array<int>, is_equal boolean", 2**20
        )
        return (
            select_id_and_text(docs)
            .select("doc_id", both_ways("text").alias("found"))
            .selectExpr(
                "doc_id",
                "bigint(coalesce(array_size(found.ids), 0)) AS n_tokens",
                "found.ids AS token_ids",
                "found.is_equal AS round_trip",
            )
        )

    def _round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self._encoder.encode(texts)
        return build_struct_array(
            ids=ids, is_equal=pc.equal(self._decoder.decode(ids), texts).fill_null(True)
        )


class PieceEncoder:
    def __init__(self, model: PieceModel):
        self._model = model
        self._keys = PieceKeys(model)
        self._merges = MergeRules(model, self._keys) if model.is_bpe else None
        # The last entry serves the id -1, which stands for a character that is no piece.
        least = model.scores[model.kinds == NORMAL].min()
        self._scores = np.append(model.scores, least - _UNKNOWN_PENALTY)
        (self._unknown,) = model.ids_of(UNKNOWN).values()
        self._byte_ids = np.array(
            [index for _, index in sorted(model.ids_of(BYTE).items())]
        )
        # Two pairs may share a slot. That only leaves some words longer than they need be.
        inner = {
            piece[i : i + 2]
            for piece in model.ids_of(NORMAL)
            for i in range(len(piece) - 1)
        }
        self._is_inner_pair = np.zeros(2**_PAIR_BITS, bool)
        self._is_inner_pair[_pair_slots(_code_points("".join(inner)))[::2]] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = self._normalize(texts.fill_null(""))
        characters = _code_points(texts_to_utf8(normalized)[0].tobytes().decode())
        text_offsets = lengths_to_offsets(pc.utf8_length(normalized).to_numpy())
        is_cut = np.ones(len(characters) + 1, bool)
        is_cut[1:-1] = ~self._is_inner_pair[_pair_slots(characters)]
        is_cut[text_offsets] = True
        cuts = np.flatnonzero(is_cut)

        hashes = hash_bytes(characters.view(np.uint8), 4 * cuts[:-1], 4 * np.diff(cuts))
        examples, words = distinct_of(hashes)
        ids, id_offsets = self._encode_words(
            characters, cuts[examples], np.diff(cuts)[examples]
        )

        counts = np.diff(id_offsets)[words]
        offsets = lengths_to_offsets(counts)[np.searchsorted(cuts, text_offsets)]
        ids = ids.astype(np.int32)[concat_ranges(id_offsets[words], counts)]
        return build_list_array(*self._join_unknowns(ids, offsets), texts.is_null())

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self._model.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
            texts = pc.utf8_rtrim(texts, " " + SPACE_MARK)
        if self._model.adds_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return texts

    def _encode_words(
        self, characters: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and the offset of each word's."""
        offsets = lengths_to_offsets(lengths)
        characters = characters[concat_ranges(starts, lengths)]
        pieces = np.zeros(len(characters), np.int64)
        is_end = np.zeros(len(characters), bool)
        for length in np.unique(lengths):
            cells = offsets[:-1][lengths == length] + np.arange(length)[:, None]
            pieces[cells], is_end[cells] = self._best_paths(characters[cells])

        ids = pieces[is_end]
        offsets = lengths_to_offsets(is_end)[offsets]
        if not len(self._byte_ids):
            return np.where(ids < 0, self._unknown, ids), offsets
        unknown = characters[is_end][ids < 0]
        widths = np.ones(len(ids), np.int64)
        widths[ids < 0] = np.searchsorted([0, 0x80, 0x800, 0x10000], unknown, "right")
        ids = np.repeat(ids, widths)
        spelled = unknown.tobytes().decode("utf-32-le").encode()
        ids[ids < 0] = self._byte_ids[np.frombuffer(spelled, np.uint8)]
        return ids, lengths_to_offsets(widths)[offsets]

    def _best_paths(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For (position, word): the best piece that ends there, and if the best path uses it."""
        length = len(words)
        every = np.arange(words.shape[1])
        best = np.zeros((length + 1, len(every)))
        pieces = np.full(best.shape, -1)
        back = np.zeros(best.shape, np.int64)
        # The hashes of the substrings that end at the current position, the longest first.
        hashes = np.zeros((0, len(every)), np.uint64)
        for end, character in enumerate(words.astype(np.uint64) + 1, start=1):
            hashes = np.vstack([hashes * GOLDEN_RATIO_64 + character, character])[
                -self._keys.longest :
            ]
            first = end - len(hashes)
            candidates = self._keys.find(hashes)
            is_allowed = self._allowed(pieces[first:end], candidates)
            totals = np.where(
                is_allowed, best[first:end] + self._scores[candidates], -np.inf
            )
            choice = totals.argmax(axis=0)
            best[end], pieces[end] = totals[choice, every], candidates[choice, every]
            back[end] = first + choice

        is_used = np.zeros(best.shape, bool)
        position = np.full(len(every), length)
        while position.any():
            is_used[position, every] = True
            position = back[position, every]
        return pieces[1:], is_used[1:]

    def _allowed(self, before: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        is_allowed = (
            self._merges.is_reachable[candidates] if self._merges else candidates >= 0
        )
        if self._merges:
            follows = is_allowed & (before >= 0)
            is_allowed[follows] = self._merges.may_follow(
                before[follows], candidates[follows]
            )
        is_allowed[-1] |= candidates[-1] < 0
        return is_allowed

    def _join_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """A run of unknown pieces within a text is one."""
        stays = np.ones(len(ids) + 1, bool)
        stays[1:-1] = (ids[1:] != self._unknown) | (ids[:-1] != self._unknown)
        stays[offsets] = True
        return ids[stays[:-1]], lengths_to_offsets(stays)[offsets]


class PieceDecoder:
    def __init__(self, model: PieceModel):
        surfaces = [
            _get_surface_bytes(model, index) for index in range(len(model.pieces))
        ]
        self._bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self._offsets = lengths_to_offsets(
            np.array([len(surface) for surface in surfaces])
        )
        (self._unknown,) = model.ids_of(UNKNOWN).values()
        drops_space = model.adds_prefix or model.squeezes_spaces
        self._has_prefix = np.array(
            [drops_space and p.startswith(SPACE_MARK) for p in model.pieces]
        )
        # Whether a piece ends the stretch at a text's start in which leading spaces are dropped.
        dropped = self._has_prefix * model.squeezes_spaces
        self._shows = (np.diff(self._offsets) > dropped) & (model.kinds != CONTROL)

    def decode(self, lists: pa.Array) -> pa.Array:
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        parts = [
            self._decode(lists[rows])
            for rows in bounded_slices(sizes, _MAX_IDS_PER_BATCH)
        ]
        return pa.chunked_array(parts, pa.string()).combine_chunks()

    def _decode(self, lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_list_array(lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self._has_prefix)), ids, self._unknown
        ).astype(int)
        starts = self._offsets[ids]
        lengths = np.diff(self._offsets)[ids]
        shown = lengths_to_offsets(self._shows[ids])
        is_leading = shown[:-1] == np.repeat(shown[offsets[:-1]], np.diff(offsets))
        drops = self._has_prefix[ids] & is_leading
        content = self._bytes[concat_ranges(starts + drops, lengths - drops)].tobytes()
        edges = lengths_to_offsets(lengths - drops)[offsets].tolist()
        texts = [_text(content[start:end]) for start, end in zip(edges, edges[1:])]
        return pa.array(
            texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False)
        )


def _get_surface_bytes(model: PieceModel, index: int) -> bytes:
    piece = model.pieces[index]
    kind = model.kinds[index]
    if kind == BYTE:
        return bytes.fromhex(piece[3:5]).replace(_CONTROL_BYTE, b"\xfe")
    if kind == CONTROL:
        return _CONTROL_BYTE
    return (
        model.unknown_surface if kind == UNKNOWN else piece.replace(SPACE_MARK, " ")
    ).encode()


def _text(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(_REPLACEMENTS)


def _code_points(text: str) -> np.ndarray:
    """With each space as its mark."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(points == ord(" "), np.uint32(ord(SPACE_MARK)), points)


def _pair_slots(characters: np.ndarray) -> np.ndarray:
    multiplier = np.uint32(int(GOLDEN_RATIO_64) >> 32)
    return ((characters[:-1] * multiplier + characters[1:]) * multiplier) >> (
        32 - _PAIR_BITS
    )
