"""Count n-grams of every order in Spark, without pruning, and write them to sorted hash arrays.

Words are counted first and assigned ids by frequency. The highest-order n-grams are then extracted
from the corpus. One task aggregates and writes each shard of an order, and emits the input for the
next lower order: the n-grams' suffixes, for continuation counts, and their contexts, for totals.
Shards are ranges of the full n-gram's hash, so frequent words or contexts do not cause skew.

N-grams are shuffled in pre-aggregated, compressed columnar blocks, which take about five bytes per
n-gram instead of forty for an individual row.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.arrays import lengths_to_offsets, concat_ranges, text_batches
from starloom.llm.hash_arrays import (
    ShardedHashMap,
    ShardedHashMapReader,
    hash_rows,
    last_occurrence_indices,
    narrowed,
    shard_slices,
)
from starloom.llm.words import split_words
from starloom.storage import stage, staging_scope

UNKNOWN_ID, START_ID, _FIRST_WORD_ID = 0, 1, 2
# Values stored per n-gram: its count and, as a context, the sum of its continuations' counts and
# how many of those are 1, 2, and 3 or more. The highest order is never a context, so it only has
# the first column.
COLUMNS = ("count", "total", "ones", "twos", "larger")
_END_HASH = np.uint64(2**63)
_TOKENS_PER_FLUSH = 2**20
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "size": pa.int64(),
        "widths": pa.list_(pa.int8()),
        "columns": pa.binary(),
    }
)
_BLOCK_SPARK_SCHEMA = from_arrow_schema(_BLOCK_ARROW_SCHEMA)


@dataclass(frozen=True)
class Tokens:
    """Token ids for a batch of texts, with each text left-padded with start symbols."""

    ids: np.ndarray
    positions: np.ndarray  # indices of the non-padding tokens in ``ids``
    offsets: np.ndarray  # start offset of each text in ``positions``
    counts: np.ndarray  # training count of each non-padding token
    type_ids: np.ndarray  # id of each distinct token, followed by the start symbol's
    types: np.ndarray  # index into ``type_ids`` for each element of ``ids``

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: ShardedHashMapReader, order: int):
        hashes, offsets = _token_hashes(texts)
        (vocab_ids, counts), token_types = vocabulary.lookup_repeated(hashes)
        padded_offsets = lengths_to_offsets(np.diff(offsets) + order - 1)
        positions = concat_ranges(padded_offsets[:-1] + order - 1, np.diff(offsets))
        type_ids = np.insert(vocab_ids, len(vocab_ids), START_ID)
        types = np.full(padded_offsets[-1], len(vocab_ids))
        types[positions] = token_types
        return cls(
            type_ids[types], positions, offsets, counts[token_types], type_ids, types
        )

    def grams(self, size: int, end_positions: np.ndarray) -> list[np.ndarray]:
        """Return the token id columns of the n-grams that end at ``end_positions``."""
        return [
            self.ids.take(end_positions - lag, mode="clip")
            for lag in reversed(range(size))
        ]


@dataclass(frozen=True)
class NgramCounts:
    vocabulary: ShardedHashMap  # maps a token's hash to its id and count
    orders: tuple[ShardedHashMap, ...]  # one map per order, starting with unigrams
    n_tokens: int
    n_types: int
    # Per order: the number of n-grams with a count of 1, 2, 3, 4 and 5+, and the sum of all counts.
    tallies: np.ndarray


def count_ngrams(
    docs: DataFrame, folder: str, order: int, shard_size: int
) -> NgramCounts:
    """Count the n-grams in ``docs.text`` and write them to new subfolders of ``folder``.

    Highest-order n-grams and those at the start of a text get raw occurrence counts. The rest get
    continuation counts: the number of distinct words that precede the n-gram.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string"))
    vocabulary, n_types, n_tokens = _count_vocabulary(texts, folder, shard_size)

    widths = [len(COLUMNS)] * (order - 1) + [1]
    order_maps = [
        _create_hash_map(f"{folder}/order{size}", n_tokens // shard_size, width, 32)
        for size, width in enumerate(widths, start=1)
    ]
    blocks = texts.mapInArrow(
        partial(_corpus_blocks, vocabulary, order_maps[-1], order), _BLOCK_SPARK_SCHEMA
    )
    for size in range(order, 0, -1):
        blocks = _apply_per_shard(
            blocks, order_maps[size - 1], partial(_store_order, size)
        )
    _force_evaluation(blocks)
    for stored in order_maps:
        stored.publish(spark)
    return NgramCounts(
        vocabulary,
        tuple(order_maps),
        n_tokens,
        n_types,
        _aggregate_counts_of_counts(spark, order_maps),
    )


def _count_vocabulary(
    texts: DataFrame, folder: str, shard_size: int
) -> tuple[ShardedHashMap, int, int]:
    """Build and write the vocabulary, and return it with its size and the total token count."""
    with staging_scope():
        token_counts = texts.mapInArrow(_count_tokens, "hash long, n long")
        token_counts = stage(token_counts.groupBy("hash").agg(F.sum("n").alias("n")))
        n_types, n_tokens = token_counts.agg(
            F.count("*"), F.coalesce(F.sum("n"), F.lit(0))
        ).first()
        vocabulary = _create_hash_map(
            f"{folder}/vocabulary", n_types // shard_size, 2, 64
        )
        shard = F.shiftrightunsigned(
            F.shiftrightunsigned("hash", 1), 63 - vocabulary.shard_bits
        )
        _force_evaluation(
            _apply_per_shard(
                token_counts.withColumn("shard", shard), vocabulary, _store_vocabulary
            )
        )
    vocabulary.publish(texts.sparkSession)
    return vocabulary, n_types, n_tokens


def _create_hash_map(
    path: str, n_full_shards: int, width: int, stored_bits: int
) -> ShardedHashMap:
    return ShardedHashMap(
        f"{path}-{uuid.uuid4().hex}", n_full_shards.bit_length(), width, stored_bits
    )


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, lower=True)
    return np.insert(words.hashes, words.offsets[1:], _END_HASH), lengths_to_offsets(
        words.counts + 1
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (hashes,) in _buffer_chunks(
        [_token_hashes(b["text"])[0]] for b in text_batches(batches)
    ):
        unique_hashes, counts = np.unique(hashes.view(np.int64), return_counts=True)
        yield pa.record_batch({"hash": unique_hashes, "n": counts})


def _apply_per_shard(df: DataFrame, stored: ShardedHashMap, store_fn) -> DataFrame:
    """Stream the rows of each shard through ``store_fn``, calling it for empty shards too."""

    def process_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from store_fn(
            stored, key[0].as_py(), (batch.drop_null() for batch in batches)
        )

    placeholders = df.sparkSession.range(2**stored.shard_bits, numPartitions=1).toDF(
        "shard"
    )
    padded = df.unionByName(placeholders, allowMissingColumns=True)
    # Shards are compute-heavy for their compressed size, so run each in its own task.
    padded = padded.withColumn("shard", F.col("shard").cast("int"))
    partitioned = padded.repartitionById(2**stored.shard_bits, "shard")
    return partitioned.groupBy("shard").applyInArrow(process_shard, _BLOCK_SPARK_SCHEMA)


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _store_vocabulary(
    stored: ShardedHashMap, shard: int, batches: Iterator[pa.RecordBatch]
) -> tuple:
    """Assign token ids and write one vocabulary shard.

    Ids interleave the shards' frequency ranks, so frequent words get small ids.
    """
    token_counts = pa.Table.from_batches(batches)
    hashes = token_counts["hash"].to_numpy().view(np.uint64)
    sort_indices = hashes.argsort()
    counts = token_counts["n"].to_numpy()[sort_indices]
    ranks = (-counts).argsort(kind="stable").argsort()
    ids = _FIRST_WORD_ID + (ranks << stored.shard_bits) + shard
    stored.write_shard(shard, hashes[sort_indices], np.stack([ids, counts]))
    return ()


def _corpus_blocks(
    vocabulary: ShardedHashMap,
    stored: ShardedHashMap,
    order: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocab_reader = ShardedHashMapReader(vocabulary)
    tokens = (
        Tokens.of(batch["text"], vocab_reader, order) for batch in text_batches(batches)
    )
    for ngrams in _buffer_chunks(
        list(map(narrowed, t.grams(order, t.positions))) for t in tokens
    ):
        yield _encode_blocks(
            stored, order, [*ngrams, np.ones(len(ngrams[0]), np.uint8)]
        )


def _store_order(
    size: int, stored: ShardedHashMap, shard: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate and write one shard, then yield identically sharded blocks for the order below."""
    keys, columns = np.zeros(0, np.uint64), [np.zeros(0, np.uint8)] * (
        size + stored.width
    )
    for chunk in _buffer_chunks(
        _decode(block) for batch in batches for block in batch.to_pylist()
    ):
        keys, columns = _aggregate_ngrams(size, _concat_chunks([columns, chunk]))
    stored.write_shard(shard, keys, np.stack(columns[size:]))
    if size > 1:
        *ngrams, counts = (column[columns[size] > 0] for column in columns[: size + 1])
        zeros = np.zeros(len(counts), np.uint8)
        continuation_counts = np.where(ngrams[1] == START_ID, counts, 1)
        yield _encode_blocks(
            stored, size - 1, [*ngrams[1:], continuation_counts, *[zeros] * 4]
        )
        yield _encode_blocks(
            stored,
            size - 1,
            [*ngrams[:-1], zeros, counts, counts == 1, counts == 2, counts > 2],
        )


def _buffer_chunks(chunks: Iterable[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """Concatenate small column chunks until they are large enough to sort efficiently."""
    buffer, n_rows = [], 0
    for columns in chunks:
        buffer.append(columns)
        n_rows += len(columns[0])
        if n_rows >= _TOKENS_PER_FLUSH:
            yield _concat_chunks(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield _concat_chunks(buffer)


def _concat_chunks(chunks: list[list[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*chunks)]


def _aggregate_ngrams(
    size: int, columns: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Group by the n-gram in the first ``size`` columns and sum the remaining columns.

    Return the sorted hash keys and the aggregated columns.
    """
    keys = hash_rows(columns[:size])
    sort_indices = keys.argsort()
    keys = keys[sort_indices]
    group_ends = last_occurrence_indices(keys)
    unique_rows = sort_indices[group_ends]

    def sum_by_key(counts: np.ndarray) -> np.ndarray:
        if not counts.any():
            return counts[: len(group_ends)].astype(np.uint8)
        sums = counts[sort_indices].cumsum(dtype=np.min_scalar_type(counts.sum()))[
            group_ends
        ]
        sums[1:] = np.diff(sums)
        return narrowed(sums)

    ngrams = [column.take(unique_rows) for column in columns[:size]]
    return keys[group_ends], [*ngrams, *map(sum_by_key, columns[size:])]


def _encode_blocks(
    stored: ShardedHashMap, size: int, columns: list[np.ndarray]
) -> pa.RecordBatch:
    """Aggregate n-grams into one block per shard, sorted and delta-encoded on the first id."""
    keys, columns = _aggregate_ngrams(size, columns)
    blocks = []
    for shard, shard_slice in shard_slices(stored.shards_of(keys)):
        rows = shard_slice.start + columns[0][shard_slice].argsort()
        first_ids, *other_columns = (column[rows] for column in columns)
        first_ids[1:] = np.diff(first_ids)
        blocks.append({"shard": shard, **_encode([first_ids, *other_columns])})
    return pa.RecordBatch.from_pylist(blocks, _BLOCK_ARROW_SCHEMA)


def _encode(columns: list[np.ndarray]) -> dict:
    """Split each column into byte planes and compress them. All-zero columns are omitted.

    Compressor setup dominates the cost for inputs this small, so each block uses a single stream.
    Flushing after each byte plane lets it be compressed using its own statistics.
    """
    columns = list(map(narrowed, columns))
    widths = [column.itemsize if column.any() else 0 for column in columns]
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        for column, width in zip(columns, widths):
            for byte_index in range(width):
                stream.write(column.view(np.uint8)[byte_index::width].copy())
                stream.flush()
    return {
        "size": len(columns[0]),
        "widths": widths,
        "columns": sink.getvalue().to_pybytes(),
    }


def _decode(block: dict) -> list[np.ndarray]:
    n_rows, widths = block["size"], block["widths"]
    content = pa.decompress(block["columns"], n_rows * sum(widths), "zstd")
    planes = iter(np.frombuffer(content, np.uint8).reshape(-1, n_rows))

    def decode_column(width: int) -> np.ndarray:
        data = np.zeros((n_rows, max(width, 1)), np.uint8)
        for byte_index in range(width):
            data[:, byte_index] = next(planes)
        return data.ravel().view(f"<u{data.shape[1]}")

    deltas, *other_columns = map(decode_column, widths)
    return [narrowed(deltas.cumsum()), *other_columns]


def _aggregate_counts_of_counts(
    spark: SparkSession, order_maps: list[ShardedHashMap]
) -> np.ndarray:
    def read_shard_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for order_index, stored in enumerate(order_maps):
                (counts, *_), n_keys = ShardedHashMapReader(stored).rows_of(shard)
                yield pa.record_batch(
                    {
                        "order": np.full(len(n_keys), order_index),
                        "n": counts,
                        "keys": n_keys,
                    }
                )

    histogram = spark.range(2 ** order_maps[0].shard_bits).mapInArrow(
        read_shard_counts, "order long, n long, keys long"
    )
    histogram = histogram.where("n > 0").groupBy("order", F.least("n", F.lit(5)))
    counts_of_counts = np.zeros((len(order_maps), 6), np.int64)
    for order_index, count, n_keys, total in histogram.agg(
        F.sum("keys"), F.expr("sum(keys * n)")
    ).collect():
        counts_of_counts[order_index, count - 1] = n_keys
        counts_of_counts[order_index, -1] += total
    return counts_of_counts
