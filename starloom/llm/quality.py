"""Quality classifier using calibrated kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel, reducing the fit to a fixed-size linear
system. The normal equations are aggregated from per-partition sums, so all labelled rows are used
without collecting them to the driver. Isotonic regression on leave-one-out scores converts ridge
scores to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import build_list_array, make_text_udf
from starloom.llm.tables import select_id_and_text
from starloom.llm.text_statistics import STATISTICS, text_statistics
from starloom.storage import stage

# Ridge scores estimate a 0/1 label. Calibration groups them into fixed-width bins over this range;
# out-of-range scores are clipped to its bounds.
_SCORE_RANGE = (-0.5, 1.5)
_SCORE_STEP = 0.005


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose inner products approximate a Gaussian kernel, with a trailing bias term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def random(cls, length_scales: np.ndarray, n_features: int, seed: int):
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        features = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityClassifier:
    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray  # ridge scores, ascending
    levels: np.ndarray  # calibrated probability at each knot

    def score(self, text: Column | str = "text") -> Column:
        """Predict the probability of label 1 from the full text only, treating null as empty."""
        return make_text_udf(self._score, "double")(text)

    def _score(self, texts: pa.Array) -> pa.Array:
        ridge_scores = self.features(text_statistics(texts)) @ self.weights
        return pa.array(np.interp(ridge_scores, self.knots, self.levels))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    n_features: int = 512,
    bandwidth: float = 6.0,
    ridge: float = 0.5,
    seed: int = 0,
) -> QualityClassifier:
    """Fit a classifier that predicts the 0/1 column ``label_col`` from ``text``.

    ``docs`` and ``labels`` are joined on ``doc_id``. ``bandwidth`` is the kernel width in standard
    deviations of each statistic. Null ids and null labels are skipped, multiple labels for a
    document are averaged, and duplicate documents count once per row. If no document is labelled,
    every score is 0.5. Other columns are ignored.
    """
    targets = labels.groupBy("doc_id").agg(
        F.avg(F.col(label_col).cast("double")).alias("target")
    )
    stats_udf = make_text_udf(_statistics_lists, "array<double>")
    # Compute statistics before the join to shuffle a few numbers per document instead of its text.
    doc_stats = select_id_and_text(docs).select(
        "doc_id", stats_udf("text").alias("statistics")
    )
    examples = stage(doc_stats.join(targets.dropna(), "doc_id").drop("doc_id"))

    stddev_exprs = [
        F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS))
    ]
    stddevs = np.array(
        [max(value or 0, 0.05) for value in examples.agg(*stddev_exprs).first()]
    )
    feature_map = FourierFeatures.random(bandwidth * stddevs, n_features, seed)
    gram, moments = _normal_equations(examples, feature_map)
    inverse = _invert_positive_definite(gram + ridge * np.eye(len(gram)))
    weights = inverse @ moments
    knots, levels = isotonic_fit(
        _compute_calibration_bins(examples, feature_map, weights, inverse)
    )
    return QualityClassifier(feature_map, weights, knots, levels)


def isotonic_fit(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm.

    ``bins`` holds (row count, score sum, target sum) tuples ordered by score. Returns the mean
    score and mean target of each pool.
    """
    pools: list[np.ndarray] = []
    for score_bin in bins:
        pool = np.array(score_bin, float)
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool += pools.pop()
        pools.append(pool)
    if not pools:
        return np.zeros(1), np.full(1, 0.5)
    counts, score_sums, target_sums = np.transpose(pools)
    return score_sums / counts, (target_sums / counts).clip(0, 1)


def _invert_positive_definite(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix using the sweep operator.

    This avoids the multithreaded OpenBLAS solver, which can deadlock in a process that has forked,
    such as one that launched a JVM.
    """
    swept = matrix.copy()
    for i in range(len(swept)):
        pivot = swept[i, i]
        scaled = swept[i] / pivot
        swept -= np.outer(swept[i], scaled)
        swept[i] = swept[:, i] = scaled
        swept[i, i] = -1 / pivot
    return -swept


def _normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y`` by summing per partition, then aggregating by equation."""
    size = len(feature_map.phases) + 1
    schema = "equation long, terms array<double>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = np.zeros((size, size + 1))
        for features, targets in _iter_feature_batches(batches, feature_map):
            system += features.T @ np.column_stack([features, targets])
        if system.any():
            yield pa.record_batch(
                {"equation": np.arange(size), "terms": _matrix_to_lists(system)}
            )

    def sum_equation(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = np.zeros((1, size + 1))
        for batch in batches:
            terms += _lists_to_matrix(batch["terms"]).sum(axis=0)
        yield pa.record_batch(
            {"equation": batch["equation"][:1], "terms": _matrix_to_lists(terms)}
        )

    partial_sums = examples.mapInArrow(sum_partition, schema)
    system = np.zeros((size, size + 1))
    for equation, terms in (
        partial_sums.groupBy("equation").applyInArrow(sum_equation, schema).collect()
    ):
        system[equation] = terms
    return system[:, :-1], system[:, -1]


def _compute_calibration_bins(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, float, float]]:
    """Aggregate the examples into calibration bins by leave-one-out score."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for features, targets in _iter_feature_batches(batches, feature_map):
            leverage = ((features @ inverse) * features).sum(axis=1)
            scores = (features @ weights - leverage * targets) / (1 - leverage)
            yield pa.record_batch(
                {"score": scores.clip(*_SCORE_RANGE), "target": targets}
            )

    scored = examples.mapInArrow(score_leave_one_out, "score double, target double")
    bins = scored.groupBy(F.floor(F.col("score") / _SCORE_STEP)).agg(
        F.count("*"), F.sum("score"), F.sum("target")
    )
    return [tuple(row[1:]) for row in sorted(bins.collect())]


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch],
    feature_map: FourierFeatures,
    batch_size: int = 2048,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            rows = batch.slice(start, batch_size)
            yield feature_map(_lists_to_matrix(rows["statistics"])), rows[
                "target"
            ].to_numpy()


def _statistics_lists(texts: pa.Array) -> pa.Array:
    return _matrix_to_lists(text_statistics(texts))


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return build_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)
