import math
import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import hash_arrays, ngram_counts
from starloom.llm.hash_arrays import ShardedHashMap, ShardedHashMapReader
from starloom.llm.kneser_ney import estimate_discounts, fit_kneser_ney
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_rows, words_of

# The leading space prevents these boundary tokens from colliding with real words.
_START, _END = " start", " end"


class ReferenceKneserNeyModel:
    """Recursive reference implementation of modified Kneser-Ney over word tuples."""

    def __init__(self, texts, order: int):
        self.order = order
        raw_counts = Counter(
            ngram[i:]
            for text in texts
            for ngram in self.grams(text)
            for i in range(len(ngram))
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.followers = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in raw_counts.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == _START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram)][count] += 1
        self.discounts = {
            size: [0, *estimate_discounts([histogram[count] for count in (1, 2, 3, 4)])]
            for size, histogram in counts_of_counts.items()
        }
        self.sums = {
            context: (
                sum(counts.values()),
                sum(self._discount(context, c) for c in counts.values()),
            )
            for context, counts in self.followers.items()
        }

    def grams(self, text):
        tokens = [_START] * (self.order - 1) + words_of(text, lower=True) + [_END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, context: tuple, word: str) -> float:
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        if context not in self.sums:
            return lower_order_prob
        (total, discount_mass), count = self.sums[context], self.followers[context].get(
            word, 0
        )
        return (
            count - self._discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def score(self, text) -> float:
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )

    def _discount(self, context: tuple, count: int) -> float:
        return self.discounts[len(context) + 1][min(count, 3)]


@pytest.fixture(scope="module")
def texts(data_root):
    return [row["text"] for row in read_sample_rows(data_root, "documents")]


@pytest.mark.parametrize(
    ("order", "shard_size"), [(1, 2**20), (2, 9000), (3, 5000), (4, 2**20)]
)
def test_scores_match_reference_model(spark, texts, order, shard_size):
    train_texts = [*texts[:120], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    model = fit_kneser_ney(documents(spark, train_texts), order, shard_size=shard_size)
    reference_model = ReferenceKneserNeyModel(train_texts, order)
    eval_df = documents(spark, [*texts[100:140], *EDGE_CASE_TEXTS, " ".join(texts)])
    for text, result in collect_sorted_tuples(eval_df.select("text", model.score())):
        assert result.score == pytest.approx(reference_model.score(text), rel=1e-9)
        assert result.perplexity == pytest.approx(
            10 ** (-result.score / (len(words_of(text)) + 1))
        )


def test_reference_model_probabilities_sum_to_one(texts):
    model = ReferenceKneserNeyModel(texts[:50], 3)
    for context in [
        (_START, _START),
        ("of", "the"),
        ("unseen", "the"),
        ("unseen", "unseen"),
    ]:
        words = [*model.followers[()], "unseen"]
        assert sum(model.probability(context, word) for word in words) == pytest.approx(
            1
        )


def test_estimates_discounts_from_counts_of_counts_with_fallback():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts([5, 0, 1, 1]).tolist()
        == estimate_discounts([9, 1, 99, 1]).tolist()
    )


def test_shuffling_held_out_text_lowers_score(spark):
    rng = random.Random(1)

    def generate_random_walk() -> list[str]:
        return [f"w{n % 50}" for n in np.cumsum(rng.choices([1, 2], k=60))]

    model = fit_kneser_ney(
        documents(spark, [" ".join(generate_random_walk()) for _ in range(100)])
    )
    words = generate_random_walk()
    eval_df = documents(spark, [" ".join(words), " ".join(rng.sample(words, 60))])
    (_, original), (_, shuffled) = collect_sorted_tuples(
        eval_df.select("doc_id", model.score())
    )
    assert original.score > original.base_score > shuffled.score


def test_handles_empty_shards_and_empty_corpus(spark):
    sparse_model = fit_kneser_ney(documents(spark, ["a"] * 40), shard_size=8)
    ((result,),) = collect_sorted_tuples(
        documents(spark, ["a b c d e f g"]).select(sparse_model.score())
    )
    assert result.score == pytest.approx(
        ReferenceKneserNeyModel(["a"] * 40, 3).score("a b c d e f g")
    )
    empty_model = fit_kneser_ney(documents(spark, []))
    assert collect_sorted_tuples(
        documents(spark, ["a b"]).select(empty_model.score())
    ) == [((3, 0, 0.0, 0.0, 1.0),)]


def test_sharded_hash_map_round_trip(tmp_path):
    rng = np.random.default_rng(2)
    keys = np.sort(
        np.append(
            rng.integers(2**64, size=5000, dtype=np.uint64), np.uint64([0, 2**64 - 1])
        )
    )
    values = np.stack(
        [rng.integers(1, 4, len(keys)), rng.integers(2**40, size=len(keys))]
    )
    hash_map = ShardedHashMap(f"file:{tmp_path}", shard_bits=2, width=2)
    for shard in range(4):
        shard_mask = hash_map.shards_of(keys) == shard
        hash_map.write_shard(shard, keys[shard_mask], values[:, shard_mask])
    reader = ShardedHashMapReader(hash_map)
    assert np.array_equal(reader.lookup(keys[::-1]), values[:, ::-1])
    assert not reader.lookup(rng.integers(2**64, size=5000, dtype=np.uint64)).any()


@pytest.mark.parametrize("size", [1, 200_000])
def test_block_encoding_uses_single_zstd_frame_and_omits_all_zero_columns(size):
    rng = np.random.default_rng(3)
    deltas, *value_columns = (
        rng.integers(n // 2, n, size) for n in (4, 1, 2**16, 2**20, 2**40)
    )
    block = ngram_counts._encode([deltas, *value_columns])
    zstd_magic = bytes.fromhex("28b52ffd")
    assert (
        block["widths"] == [1, 0, 2, 4, 8] and block["columns"].count(zstd_magic) == 1
    )
    assert np.array_equal(
        ngram_counts._decode(block), [deltas.cumsum(), *value_columns]
    )


def test_scoring_computes_distinct_words_once(spark, monkeypatch):
    train_texts = ["a b a", "a b a", None, "", " \t", "Extraordinarily long"]
    model = fit_kneser_ney(documents(spark, train_texts))
    reference_model = ReferenceKneserNeyModel(train_texts, 3)
    vocab_reader, *ngram_readers = map(
        ShardedHashMapReader, (model.counts.vocabulary, *model.counts.orders)
    )
    monkeypatch.setattr(hash_arrays, "distinct_of", Mock(wraps=hash_arrays.distinct_of))
    eval_texts = [*train_texts, "unseen a unheard b"]
    result = model._score(
        ngram_counts.Tokens.of(pa.array(eval_texts), vocab_reader, 3), ngram_readers
    )
    assert result.field("score").to_pylist() == pytest.approx(
        list(map(reference_model.score, eval_texts))
    )
    assert hash_arrays.distinct_of.call_count == 1
