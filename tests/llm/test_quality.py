import zlib

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.quality import FourierFeatures, fit_quality_classifier, isotonic_fit
from starloom.llm.queries import quality_scores
from starloom.llm.text_statistics import STATISTICS, text_statistics
from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_rows

_LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_labels_are_predicted_and_scores_are_calibrated(spark, data_root):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_rows(data_root, "labels", "sf0.01")
    }
    rows = collect_dicts(quality_scores(spark, str(data_root / "sf0.01")))
    assert len(rows) == len(read_sample_rows(data_root, "documents", "sf0.01"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    held_out = [
        (row, labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert np.mean([row["predicted"] == label for row, label in held_out]) > 0.96
    assert np.mean([(row["score"] - label) ** 2 for row, label in held_out]) < 0.03


def test_distributed_fit_matches_ridge_solution_with_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "A plain sentence.", "BUY!! NOW!!", "a | b | c"]
    labels = [(n, n % 2) for n in range(len(texts))]
    docs_df = documents(
        spark, [*enumerate(texts), (None, "no id"), (3, texts[3]), (50, "no label")]
    )
    edge_case_labels = [(0, 1), (50, None), (None, 1), (99, 0)]
    classifier = fit_quality_classifier(
        docs_df, documents(spark, labels + edge_case_labels, _LABEL_SCHEMA), ridge=0.1
    )

    features = classifier.features(text_statistics(pa.array([*texts, texts[3]])))
    targets = np.array([0.5, *(label for _, label in labels[1:]), 1])
    expected = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(features.shape[1]), features.T @ targets
    )
    assert classifier.weights == pytest.approx(expected, abs=1e-8)
    scores = dict(collect_sorted_tuples(docs_df.select("text", classifier.score())))
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1)], 1.0), ([(0, 0), (1, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, ["one text", None])
    classifier = fit_quality_classifier(
        docs_df, documents(spark, labels, _LABEL_SCHEMA), n_features=16
    )
    assert collect_sorted_tuples(docs_df.select(classifier.score())) == [
        (score,),
        (score,),
    ]
    assert documents(spark, []).select(classifier.score()).collect() == []


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.random(np.full(3, 2.0), 20_000, seed=1)(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    knots, levels = isotonic_fit([(1, 0.0, 0), (1, 1.0, 1), (3, 6.0, 0), (2, 6.0, 2)])
    assert (knots.tolist(), levels.tolist()) == ([0, 1.75, 3], [0, 0.25, 1])


def test_text_statistics_are_independent_of_batching():
    texts = ["go go go go\ngo go go go", "go Go", *EDGE_CASE_TEXTS]
    batch_stats = text_statistics(pa.array(texts))
    assert batch_stats.tolist() == [
        text_statistics(pa.array([t], pa.string()))[0].tolist() for t in texts
    ]
    ratios = dict(zip(STATISTICS, batch_stats[0] ** 2))
    expected = {
        "stuttered_words": 7 / 8,
        "repeated_trigrams": 5 / 6,
        "repeated_lines": 1 / 2,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)
