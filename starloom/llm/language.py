"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample. It labels every byte, and the per-byte probabilities
are averaged for each document. Texts are split into consecutive windows of the length used in
training, so thousands of windows are processed together and one very long text costs no more per
byte than many short ones. Prediction requires no shuffle.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    build_struct_array,
    make_text_udf,
    texts_to_utf8,
)
from starloom.llm.gru import PADDING, ByteTagger, train
from starloom.storage import stage

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_WINDOW_BYTES = 48
_WINDOWS_PER_BATCH = 768
_TRAINING_WINDOWS = 96
_BYTE_FEATURES = 16
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    tagger: ByteTagger

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the most likely ``lang`` and its mean probability, ``score``.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
        model had no usable training data. Ties go to the language that sorts first. Texts are never
        truncated, and the result depends only on the text.
        """
        return make_text_udf(self._identify, "lang string, score double", 2**21)(text)

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        wanted: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to rows whose ``text`` is in a ``wanted`` language with at least ``min_score``.

        ``wanted`` defaults to all trained languages, and ``und`` is always excluded. If the model
        has no languages and ``wanted`` is not set, only texts without letters are dropped.
        """
        if wanted is None and not self.languages:
            return docs.where(F.col("text").rlike(_LETTER))
        prediction = self.identify()
        languages = sorted(
            set(self.languages if wanted is None else wanted) - {UNDETERMINED}
        )
        return docs.where(
            prediction["lang"].isin(languages) & (prediction["score"] >= min_score)
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes."""
        data, offsets = texts_to_utf8(texts)
        window_counts = -(-np.diff(offsets) // _WINDOW_BYTES)
        rows = offsets_to_segment_ids(lengths_to_offsets(window_counts))
        starts = offsets[rows] + concat_ranges(0, window_counts) * _WINDOW_BYTES
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(rows), _WINDOWS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            tokens = _windows(data, starts[batch_slice], offsets[rows[batch_slice] + 1])
            byte_probs = self.tagger.probabilities(tokens)
            byte_probs *= (tokens != PADDING).astype(np.float32)[:, None]
            np.add.at(prob_sums, rows[batch_slice], byte_probs.sum(axis=0).T)
        return prob_sums / np.maximum(np.diff(offsets), 1)[:, None]

    def _identify(self, texts: pa.Array) -> pa.Array:
        lang_indices = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
            probs = self.probabilities(texts.filter(has_letter))
            mask = has_letter.to_numpy(zero_copy_only=False)
            lang_indices[mask], scores[mask] = probs.argmax(axis=1) + 1, probs.max(
                axis=1
            ).clip(0, 1)
        return build_struct_array(
            lang=pa.array([UNDETERMINED, *self.languages]).take(lang_indices),
            score=scores,
        )


def fit_language_identifier(
    examples: DataFrame,
    examples_per_language: int = 1000,
    excerpt_characters: int = 400,
    max_languages: int = 256,
    units: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a language identifier on ``(text, lang)`` rows.

    Samples at most ``examples_per_language`` rows per language and takes an excerpt of up to
    ``excerpt_characters`` from each. Rows and excerpt offsets are selected by hashing the text, so
    the model is independent of row order and partitioning. Rows with a null language or no letters
    are ignored. Raises ``ValueError`` if there are more than ``max_languages`` labels, which bounds
    the total sample size.
    """
    sample = stage(
        _sample_examples(examples, examples_per_language, excerpt_characters)
    )
    if sample.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the examples name more than {max_languages} languages")
    rows = sample.toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    languages, labels = np.unique(
        np.array(rows["lang"].to_pylist(), object), return_inverse=True
    )

    rng = np.random.default_rng(seed)
    tagger = ByteTagger.random(len(languages), units, _BYTE_FEATURES, rng)
    if len(languages) > 1:
        batches = _training_batches(rows["text"].combine_chunks(), labels, rng)
        train(
            tagger,
            batches,
            np.linspace(_LEARNING_RATE, 0, steps, endpoint=False).tolist(),
        )
    return LanguageIdentifier(tuple(languages), tagger)


def _sample_examples(
    examples: DataFrame, examples_per_language: int, max_chars: int
) -> DataFrame:
    valid_examples = examples.where(F.isnotnull("lang") & F.col("text").rlike(_LETTER))
    text_hash = F.xxhash64("text")
    start = (
        F.pmod(text_hash, F.greatest(F.length("text") - max_chars + 1, F.lit(1))) + 1
    )
    excerpts = valid_examples.select(
        F.col("lang").cast("string"),
        text_hash.alias("lottery"),
        F.substr("text", start.cast("int"), F.lit(max_chars)).alias("text"),
    )
    # Keep the lowest-hash row per (language, bucket), so no task has to process a whole language.
    buckets = excerpts.groupBy(
        "lang", F.pmod(F.hash("lottery"), F.lit(examples_per_language))
    )
    return buckets.agg(F.min_by("text", "lottery").alias("text")).select("lang", "text")


def _training_batches(
    texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows indefinitely, truncating some to simulate short texts."""
    data, offsets = texts_to_utf8(texts)
    while True:
        rows = rng.integers(len(labels), size=_TRAINING_WINDOWS)
        sizes = rng.integers(4, 3 * _WINDOW_BYTES, len(rows)).clip(max=_WINDOW_BYTES)
        text_starts = offsets[rows]
        text_ends = offsets[rows + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_ends - sizes, text_starts), endpoint=True
        )
        yield _windows(data, starts, np.minimum(starts + sizes, text_ends)), labels[
            rows
        ]


def _windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return byte tokens of shape (time, window), padded past the end of each window."""
    positions = starts + np.arange(_WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )
