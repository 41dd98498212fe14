import random

import numpy as np
import pytest

from starloom.llm.gru import PADDING, ByteTagger
from starloom.llm.language import fit_language_identifier
from starloom.llm.queries import language_id
from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_rows

_SCHEMA = "doc_id long, text string, lang string"
# Alphabets for two synthetic languages.
_ALPHABETS = {"aa": "abcde ", "zz": "vwxyzé "}


def _text(rng, lang: str, length: int) -> str:
    return "".join(rng.choices(_ALPHABETS[lang], k=length))


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    rows = [(n, _text(rng, lang, 600), lang) for n in range(20) for lang in _ALPHABETS]
    return documents(
        spark,
        [*rows, (None, None, "qq"), (50, "1 2", "qq"), (51, "abc", None)],
        _SCHEMA,
    )


@pytest.fixture(scope="module")
def identifier(examples):
    return fit_language_identifier(examples, examples_per_language=10, steps=40)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    tagger = ByteTagger(
        *(weight.astype(float) for weight in ByteTagger.random(3, 4, 5, rng).weights)
    )
    symbols = rng.integers(6, size=(7, 4))
    labels = np.array([0, 2, 1, 2])
    symbols[4:, 1] = PADDING

    def compute_loss() -> float:
        label_probs = tagger.probabilities(symbols)[:, labels, np.arange(4)]
        return -np.log(label_probs[symbols != PADDING]).mean()

    for weight, gradient in zip(tagger.weights, tagger.gradients(symbols, labels)):
        step = rng.normal(size=weight.shape) * 1e-6
        weight += step
        loss_plus = compute_loss()
        weight -= 2 * step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )
        weight += step


def test_accuracy_on_held_out_documents(spark, data_root):
    labels_by_id = {
        row["doc_id"]: row["lang"]
        for row in read_sample_rows(data_root, "documents", "sf0.01")
    }
    rows = collect_dicts(language_id(spark, str(data_root / "sf0.01")))
    assert len(rows) == len(labels_by_id) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels_by_id[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_model_is_independent_of_partitioning(examples, identifier):
    refitted = fit_language_identifier(
        examples.repartition(7), examples_per_language=10, steps=40
    )
    assert refitted.languages == identifier.languages == ("aa", "zz")
    assert all(map(np.array_equal, refitted.tagger.weights, identifier.tagger.weights))


def test_pools_predictions_over_entire_text(spark, identifier):
    rng = random.Random(2)
    text = _text(rng, "zz", 50_000) + _text(rng, "aa", 250_000)
    ((prediction,),) = collect_sorted_tuples(
        documents(spark, [text]).select(identifier.identify())
    )
    assert prediction.lang == "aa" and prediction.score == pytest.approx(
        250_000 / len(text.encode()), abs=0.01
    )


def test_texts_without_letters_are_undetermined(spark, identifier):
    for text, prediction in collect_sorted_tuples(
        documents(spark, EDGE_CASE_TEXTS).select("text", identifier.identify())
    ):
        assert (prediction == ("und", 0)) == (not any(map(str.isalpha, text or "")))


def test_filter_returns_only_identified_rows_unchanged(spark, identifier):
    docs_df = documents(
        spark,
        [(1, "abc dead"), (1, "abc dead"), (None, "xyz wvé"), (2, "12"), (3, None)],
    )
    assert collect_sorted_tuples(
        identifier.keep_identified(docs_df)
    ) == collect_sorted_tuples(docs_df.where("length(text) > 2"))
    assert collect_sorted_tuples(
        identifier.keep_identified(docs_df, wanted=["zz"]), "text"
    ) == [("xyz wvé",)]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "a", "en")], ("en", 1))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    identifier = fit_language_identifier(documents(spark, rows, _SCHEMA))
    assert collect_sorted_tuples(
        documents(spark, ["some text"]).select(identifier.identify())
    ) == [(expected,)]
    assert identifier.keep_identified(documents(spark, [])).count() == 0


def test_unlabelled_corpus_keeps_texts_with_letters(spark):
    docs_df = documents(
        spark, [(1, "a word", None), (2, "12 34", None), (3, None, None)], _SCHEMA
    )
    identifier = fit_language_identifier(docs_df)
    assert collect_sorted_tuples(identifier.keep_identified(docs_df), "doc_id") == [
        (1,)
    ]
    assert identifier.keep_identified(docs_df, wanted=["en"]).isEmpty()


def test_raises_when_max_languages_exceeded(examples):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_identifier(examples, max_languages=1)
