import random

import pytest

from starloom.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.helpers import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, words_of


def _assert_matches_brute_force(spark, rows, window: int) -> int:
    def enumerate_ngrams(text):
        words = words_of(text)
        return enumerate(
            tuple(words[i : i + window]) for i in range(len(words) - window + 1)
        )

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    expected = []
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate_ngrams(text)
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        retained_words = [
            word for i, word in enumerate(words_of(text)) if i not in removed_indices
        ]
        expected.append(
            [
                doc_id,
                len(retained_words) + len(removed_indices),
                len(removed_indices),
                retained_words,
                sorted(removed_indices),
            ]
        )
    actual = [
        [row["doc_id"], row["n_words"], row["n_removed"], words_of(row["text"])]
        + [[i for span in row["removed"] for i in range(span["start"], span["end"])]]
        for row in collect_dicts(
            remove_repeated_passages(documents(spark, rows), window)
        )
    ]
    assert_same_rows(actual, expected)
    return sum(row[2] for row in expected)


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_50_word_but_not_49_word_duplicates_at_every_offset_pair(spark):
    rng, texts = random.Random(1), []
    for first_offset in range(31):
        for length in (49, 50):
            passage = generate_words(rng, length)
            texts += [
                generate_words(rng, n, 10**9)
                + passage
                + generate_words(rng, n % 2, 10**9)
                for n in (first_offset, *range(31))
            ]
    assert (
        _assert_matches_brute_force(spark, list(enumerate(map(" ".join, texts))), 50)
        == 31 * 31 * 50
    )


@pytest.mark.parametrize("window", [1, 5, 12])
def test_removes_dense_overlapping_duplicates(spark, window):
    rng = random.Random(window)
    rows = [
        (rng.randrange(-40, 40), " ".join(generate_words(rng, rng.randrange(90), 2)))
        for _ in range(80)
    ]
    assert _assert_matches_brute_force(spark, rows, window) > 0


def test_handles_edge_case_rows_and_high_frequency_passage(spark):
    rng = random.Random(2)
    passage = " ".join(generate_words(rng, 60))
    texts = [
        *EDGE_CASE_TEXTS,
        f"{passage} {passage}",
        " ".join(generate_words(rng, 90_000)) + " " + passage,
    ]
    texts += [
        " ".join(generate_words(rng, 30)) + " " + passage * (n % 3 == 0)
        for n in range(300)
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (8, passage),
        (900, passage.upper()),
        (901, "a " * 99),
        (902, "a " * 60),
    ]
    _assert_matches_brute_force(spark, rows, 50)


def test_preserves_surrounding_whitespace_and_null_texts(spark):
    docs_df = documents(
        spark, ["b c", "a\n\tb  c é\n", None], "doc_id int, text string"
    )
    assert collect_sorted_tuples(
        remove_repeated_passages(docs_df, 2), "doc_id", "text"
    ) == [
        (0, "b c"),
        (1, "a\n\t é\n"),
        (2, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
