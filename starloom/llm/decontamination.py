"""Detect exact and edited copies of benchmark items in training documents.

Every benchmark n-gram is a seed. A single scan extracts the passages around seed matches from the
documents. Deduplicated passages are joined to benchmark items on their seeds, and each candidate
pair is aligned. Passages include only the context those items need, so the rest of the text is
never shuffled. The scan sees the benchmark only as a fixed-size Bloom filter. Items that are too
short to align are handled by :mod:`starloom.llm.quotations`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.alignment import GAP, MATCH, align
from starloom.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    build_struct_array,
    text_batches,
)
from starloom.llm.bloom import BloomFilter
from starloom.llm.quotations import find_quotations
from starloom.llm.tables import select_id_and_text
from starloom.llm.words import Words, hash_sequences, split_plain_words
from starloom.operators.execution import with_columns_evaluated_once
from starloom.storage import stage

# Maximum alignment span per item word. Beyond this, gap penalties cancel out all match points.
_MAX_SPAN_FACTOR = 1 + MATCH // -GAP
_ITEM_SCHEMA = "item_id long, words array<long>, grams array<long>"
_PASSAGE_SCHEMA = """
    doc_id long, first_word long, words array<long>, hits array<struct<gram: long, at: long>>
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_score: float = 0.5,
    long_excerpt_words: int = 13,
    seed_words: int = 3,
    min_item_words: int = 8,
    min_quote_bytes: int = 16,
) -> DataFrame:
    """Return the best alignment for each contaminated ``doc_id`` and ``item_id`` pair.

    An alignment counts as contamination if it reaches ``min_score`` or earns at least as many
    points as an exact match of ``long_excerpt_words`` words.

    Words are lowercased runs of letters and digits. ``score`` is the alignment's points divided by
    those of an exact copy: 0.5 means half of the item verbatim, or the whole item with a third of
    its words replaced. ``start_word`` and ``end_word`` locate the match (0-based, end exclusive).

    A match must contain at least one seed, an n-gram of ``seed_words`` words from the item. Seeds
    are not filtered by document frequency, so each document's result is independent of the others.

    Items with fewer than ``min_item_words`` words must match exactly and in full, since partial
    matches would occur by chance. In scripts without spaces, they can also match inside a longer
    run of letters. If such an item's words total fewer than ``min_quote_bytes`` UTF-8 bytes, it
    must match the entire document. A single ASCII letter or digit is not evidence of copying and
    never matches.

    Rows with a null text or id are ignored. Rows that share an id are reduced to their best
    alignment, with ties broken by earliest position. Texts are never truncated, other columns are
    ignored, and the result is empty if either input is empty.
    """
    texts = select_id_and_text(docs).dropna()
    benchmark = select_id_and_text(benchmark, "item_id").dropna()
    min_item_words = max(min_item_words, seed_words)
    items = benchmark.mapInArrow(partial(_tokenize_items, seed_words), _ITEM_SCHEMA)
    items = items.where(F.size("words") >= min_item_words).withColumn(
        "item", F.xxhash64("words")
    )
    items = stage(items)
    # Deduplicate items with identical words so they are seeded and aligned only once.
    distinct_items = items.dropDuplicates(["item"]).select("item", "words", "grams")
    seeds = _extract_seeds(distinct_items)

    scanner = _SeedScanner(seed_words, BloomFilter.of(seeds, "gram", F.max("reach")))
    passages = texts.mapInArrow(scanner.passages, _PASSAGE_SCHEMA)
    passages = stage(passages.withColumn("passage", F.xxhash64("words")))

    alignments = _align_passages(passages, seeds, distinct_items).where(
        (F.col("score") >= min_score) | (F.col("points") >= MATCH * long_excerpt_words)
    )
    matches = passages.select("passage", "doc_id", "first_word").join(
        stage(alignments), "passage"
    )
    matches = matches.join(items.select("item", "item_id"), "item").selectExpr(
        "doc_id",
        "item_id",
        "score",
        "first_word + start AS start",
        "first_word + end AS end",
    )
    quotations = find_quotations(texts, benchmark, min_item_words, min_quote_bytes)
    matches = matches.unionByName(quotations.withColumn("score", F.lit(1.0)))
    sort_key = F.expr("struct(-score AS loss, start, end)")
    best_matches = matches.groupBy("doc_id", "item_id").agg(
        F.min(sort_key).alias("best")
    )
    return best_matches.selectExpr(
        "doc_id",
        "item_id",
        "-best.loss AS score",
        "best.start AS start_word",
        "best.end AS end_word",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is flagged by :func:`find_contamination`."""
    contaminated = stage(
        find_contamination(docs, benchmark, **options).select("doc_id")
    )
    return docs.join(
        contaminated, docs["doc_id"] == contaminated["doc_id"], "left_anti"
    )


def _extract_seeds(items: DataFrame) -> DataFrame:
    """Return each ``item``'s distinct seeds (``gram``) and max match span in words (``reach``)."""
    max_span = (_MAX_SPAN_FACTOR * F.size("words")).alias("reach")
    return stage(
        items.select(
            "item", max_span, F.explode(F.array_distinct("grams")).alias("gram")
        )
    )


def _align_passages(
    passages: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Align each distinct passage with each candidate item, around the seeds they share.

    Distant seeds are aligned separately, so the cost of an alignment is bounded by the item length
    even if a passage contains the entire benchmark.
    """
    hits = passages.select("passage", F.inline("hits")).join(seeds, "gram")
    pairs = hits.groupBy("passage", "item", F.expr("at DIV (4 * reach) AS region")).agg(
        F.expr("int(greatest(min(at - reach), 0)) AS low"),
        F.expr("int(max(at + reach)) AS high"),
    )
    pairs = pairs.join(
        passages.select("passage", "words").dropDuplicates(["passage"]), "passage"
    )

    offset = F.col("low")
    # Spark buffers rows queued for the Python worker, so they must not include the full passage.
    pairs = with_columns_evaluated_once(
        pairs, nearby=F.slice("words", offset + 1, F.col("high") - offset)
    )
    pairs = pairs.join(items.select("item", F.col("words").alias("wording")), "item")
    alignment = F.arrow_udf(align, "points long, start long, end long")(
        "wording", "nearby"
    )
    return pairs.select(
        "passage",
        "item",
        alignment["points"].alias("points"),
        (alignment["points"] / (MATCH * F.size("wording"))).alias("score"),
        (offset + alignment["start"]).alias("start"),
        (offset + alignment["end"]).alias("end"),
    )


def _tokenize_items(
    seed_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        words = split_plain_words(batch["text"])
        rows, starts = words.windows(seed_words)
        ngrams = hash_sequences(words.hashes, starts, seed_words).view(np.int64)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "words": build_list_array(words.hashes.view(np.int64), words.offsets),
                "grams": build_list_array(
                    ngrams, np.searchsorted(rows, np.arange(len(batch) + 1))
                ),
            }
        )


@dataclass(frozen=True)
class _SeedScanner:
    """Scans documents for seed n-grams. Downstream joins remove Bloom filter false positives."""

    seed_words: int
    seeds: BloomFilter  # Also stores the maximum match span of the n-grams in each slot

    def passages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the words within the max match span of each hit, merging overlapping passages."""
        get_max_spans = self.seeds.note_lookup()
        for batch, words, rows, starts, ngrams in self._hits(batches):
            max_spans = get_max_spans(ngrams)
            lows = np.maximum(starts - max_spans, words.offsets[rows])
            highs = np.minimum(starts + max_spans, words.offsets[rows + 1])
            # A hit for a long item can span many neighbouring hits in either direction.
            lows = np.minimum.accumulate(lows[::-1])[::-1]
            highs = np.maximum.accumulate(highs)
            is_boundary = np.ones(len(rows) + 1, bool)
            is_boundary[1:-1] = lows[1:] >= highs[:-1]
            hit_offsets = np.flatnonzero(is_boundary)
            rows = rows[is_boundary[:-1]]
            passage_starts = lows[is_boundary[:-1]]
            lengths = highs[is_boundary[1:]] - passage_starts
            hashes = words.hashes[concat_ranges(passage_starts, lengths)].view(np.int64)
            hits = build_struct_array(
                gram=ngrams, at=starts - np.repeat(passage_starts, np.diff(hit_offsets))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "first_word": passage_starts - words.offsets[rows],
                    "words": build_list_array(hashes, lengths_to_offsets(lengths)),
                    "hits": build_list_array(hits, hit_offsets),
                }
            )

    def _hits(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch, its words, and each hit's row index, start position and n-gram hash."""
        probe_filter = self.seeds.sieve()
        for batch in text_batches(batches):
            words = split_plain_words(batch["text"])
            rows, starts = words.windows(self.seed_words)
            ngrams = hash_sequences(words.hashes, starts, self.seed_words).view(
                np.int64
            )
            hits = probe_filter(ngrams)
            yield batch, words, rows[hits], starts[hits], ngrams[hits]
