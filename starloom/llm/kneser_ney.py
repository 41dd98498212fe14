"""Score texts with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Spark aggregates n-gram counts into sorted hash arrays. Scoring requires no shuffle: workers
memory-map the arrays, so workers on the same machine share them through the page cache.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    iter_with_memory_release,
    segment_sums,
    build_struct_array,
    text_slices,
)
from starloom.llm.files import qualify_path
from starloom.llm.hash_arrays import ShardedHashMapReader, extend_keys, hash_rows
from starloom.llm.ngram_counts import NgramCounts, Tokens, count_ngrams
from starloom.storage import job_root

_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)
# Discounts for counts of 1, 2 and 3+, used if a corpus is too small or atypical to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    counts: NgramCounts

    def score(self, text: Column | str = "text") -> Column:
        """Return a struct of ``n_tokens``, ``n_known``, ``base_score``, ``score``, ``perplexity``.

        ``score`` is the log10 probability of the full text, and ``base_score`` is the same under a
        unigram model with add-one smoothing. All out-of-vocabulary words map to a single unknown
        token. A null text is treated as empty, so it contains only the end token. The result
        depends only on the text.
        """

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary, *readers = map(
                ShardedHashMapReader, (self.counts.vocabulary, *self.counts.orders)
            )
            for texts in iter_with_memory_release(batches):
                for rows in text_slices(texts, 2**20):
                    yield self._score(
                        Tokens.of(texts[rows], vocabulary, len(readers)), readers
                    )

        return F.arrow_udf(score_batches, _SCORE_SCHEMA)(text)

    def _score(self, tokens: Tokens, readers: list[ShardedHashMapReader]) -> pa.Array:
        add_one_probs = (tokens.counts + 1.0) / (
            self.counts.n_tokens + self.counts.n_types + 1
        )
        scores = segment_sums(
            np.log10(self._probabilities(tokens, readers)), tokens.offsets
        )
        return build_struct_array(
            n_tokens=np.diff(tokens.offsets),
            n_known=segment_sums(tokens.counts > 0, tokens.offsets),
            base_score=segment_sums(np.log10(add_one_probs), tokens.offsets),
            score=scores,
            perplexity=10 ** (-scores / np.diff(tokens.offsets)),
        )

    def _probabilities(
        self, tokens: Tokens, readers: list[ShardedHashMapReader]
    ) -> np.ndarray:
        """Interpolate each order in turn from a uniform base. Unseen contexts back off fully."""
        unigram_stats, *higher_order_stats = self.counts.tallies
        n1, n2, *n3_plus, total = unigram_stats
        context_stats = np.array([total, n1, n2, sum(n3_plus)])
        # Unigram probabilities do not depend on position, so compute them once per distinct token.
        keys = hash_rows([tokens.type_ids])
        rows = readers[0].lookup(keys)
        unigram_probs = _interpolate_probabilities(
            rows[0], context_stats, unigram_stats, 1 / (self.counts.n_types + 1)
        )
        keys, rows, probs = (
            array.take(tokens.types, -1) for array in (keys, rows, unigram_probs)
        )
        for reader, order_stats in zip(readers[1:], higher_order_stats):
            # The context is the n-gram ending one token earlier, fetched by the previous lookup.
            context_stats = np.roll(rows[1:], 1, axis=1)
            keys = extend_keys(np.roll(keys, 1), tokens.ids)
            rows = reader.lookup(keys)
            probs = _interpolate_probabilities(
                rows[0], context_stats, order_stats, probs
            )
        return probs[tokens.positions]


def fit_kneser_ney(
    docs: DataFrame, order: int = 3, folder: str | None = None, shard_size: int = 2**20
) -> KneserNeyModel:
    """Fit a model on all words in ``docs.text``, lowercasing A-Z and adding an end token per row.

    The arrays are written to ``folder``, or by default to temporary storage that lasts until the
    application ends. ``shard_size`` limits the n-grams aggregated per task and does not affect the
    model. Null texts are treated as empty, duplicate rows are all counted, and other columns are
    ignored. If ``docs`` is empty, every token is unknown and every text has probability 1.
    """
    if order < 1:
        raise ValueError("the order is at least 1")
    folder = qualify_path(
        docs.sparkSession, job_root(docs.sparkSession, "ngrams", folder)
    )
    return KneserNeyModel(count_ngrams(docs, folder, order, shard_size))


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate an order's three discounts from the number of n-grams with counts 1 through 4."""
    n = np.asarray(counts_of_counts, float)
    if n.all():
        counts = np.arange(1, 4)
        discounts = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (discounts > 0).all():
            return discounts
    return np.array(_FALLBACK_DISCOUNTS)


def _interpolate_probabilities(
    counts: np.ndarray,
    context_stats: np.ndarray,
    order_stats: np.ndarray,
    lower_order_probs: np.ndarray | float,
) -> np.ndarray:
    """Interpolate one order's discounted counts with the lower-order probabilities."""
    discounts = estimate_discounts(order_stats[:4])
    discounted_counts = counts - np.append(0, discounts)[np.minimum(counts, 3)]
    backoff_mass = sum(
        discount * n for discount, n in zip(discounts, context_stats[1:])
    )
    interpolated = (discounted_counts + backoff_mass * lower_order_probs) / np.maximum(
        context_stats[0], 1
    )
    return np.where(context_stats[0] > 0, interpolated, lower_order_probs)
