import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.arrays import bounded_slices, segment_sums
from starloom.llm.chance import binomial_quantile
from starloom.llm.words import (
    GOLDEN_RATIO_64,
    hash_bytes,
    hash_sequences,
    mix64,
    split_plain_words,
    split_words,
)
from tests.llm.corpus import words_of

_TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé \n\x00😀", max_size=30), max_size=8
)


@settings(deadline=None, database=None)
@given(_TEXTS_STRATEGY, st.booleans())
def test_hashes_are_equal_iff_words_are_equal(texts, lower):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], lower)
    expected = [words_of(text, lower) for text in texts]
    decoded = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert words.counts.tolist() == list(map(len, expected))
    assert decoded == sum(expected, [])
    assert (
        len(set(decoded))
        == len(set(words.hashes))
        == len(set(zip(decoded, words.hashes)))
    )


def test_sequence_hash_depends_on_order_but_not_position():
    words = split_words(pa.array(["a b c", "x a b c b a"]))
    first_hash, second_hash, reversed_hash = hash_sequences(
        words.hashes, np.array([0, 4, 6]), 3
    )
    assert first_hash == second_hash != reversed_hash


def test_split_plain_words_ignores_unicode_case_and_punctuation():
    words = split_plain_words(pa.array(["«ÉTÉ», it’s 42!", "été it s 42", None]))
    assert words.counts.tolist() == [4, 4, 0]
    assert words.hashes[:4].tolist() == words.hashes[4:].tolist()


def test_bounded_slices_respect_size_limit_and_cover_all_items():
    slices = bounded_slices(np.array([3, 3, 20, 0, 5, 2]), 6)
    assert [(chunk.start, chunk.stop) for chunk in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_binomial_quantile():
    assert [
        binomial_quantile(4, 0.5, tail_prob) for tail_prob in (0.05, 0.07, 0.32)
    ] == [0, 1, 2]
    assert binomial_quantile(4, 1.0, 0.01) == 4


def test_hash_bytes_matches_reference_for_empty_short_and_long_spans():
    data = bytes(range(200, 240))

    def compute_reference_hash(start: int, length: int) -> int:
        suffixes = [
            data[offset : start + length] for offset in range(start, start + length, 8)
        ]
        blocks = [
            int.from_bytes(suffix[:8], "little") + len(suffix) * int(GOLDEN_RATIO_64)
            for suffix in suffixes
        ]
        return mix64(
            mix64(np.uint64([block % 2**64 for block in blocks])).sum(keepdims=True)
        )[0]

    spans = [(start, length) for start in range(41) for length in range(41 - start)]
    actual = hash_bytes(np.frombuffer(data, np.uint8), *np.array(spans).T)
    assert actual.tolist() == [compute_reference_hash(*span) for span in spans]
