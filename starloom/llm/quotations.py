"""Find complete, exact matches of benchmark items that have too few words for alignment.

Starting at each word of a text, a phrase is extended while it is a prefix of some item. Phrases
that match a complete item are then joined to the items to remove Bloom filter false positives. In
scripts without spaces, a phrase may start and end at any character.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import offsets_to_segment_ids, segment_sums, text_batches
from starloom.llm.bloom import BloomFilter
from starloom.llm.words import Words, mix64, split_plain_words, split_unspaced
from starloom.storage import stage

_PREFIX_SCHEMA = "item_id long, phrase long, is_whole boolean, n_bytes long"
_OCCURRENCE_SCHEMA = "doc_id long, phrase long, is_all boolean, start long, end long"


def find_quotations(
    texts: DataFrame, items: DataFrame, below_words: int, min_bytes: int
) -> DataFrame:
    """Find exact matches of items with fewer than ``below_words`` words.

    Returns ``doc_id``, ``item_id``, ``start`` and ``end``. An item whose words total fewer than
    ``min_bytes`` bytes must match the entire text, and single-byte items never match. ``texts`` is
    not scanned if there are no short items.
    """
    prefixes = stage(
        items.mapInArrow(partial(_extract_prefixes, below_words), _PREFIX_SCHEMA)
    )
    full_items = prefixes.where("is_whole")
    if full_items.isEmpty():
        occurrences = texts.sparkSession.createDataFrame([], _OCCURRENCE_SCHEMA).limit(
            0
        )
    else:
        filters = BloomFilter.of(prefixes, "phrase"), BloomFilter.of(
            full_items, "phrase"
        )
        occurrences = texts.mapInArrow(
            partial(_find_occurrences, *filters), _OCCURRENCE_SCHEMA
        )
    matches = occurrences.join(full_items, "phrase")
    matches = matches.where(F.col("is_all") | (F.col("n_bytes") >= min_bytes))
    return matches.select("doc_id", "item_id", "start", "end")


def _extract_prefixes(
    below_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        words = split_plain_words(batch["text"])
        tokens = split_unspaced(words)
        n_bytes = segment_sums(words.ends - words.starts, words.offsets)
        item_starts = tokens.offsets[:-1][(words.counts < below_words) & (n_bytes > 1)]
        for rows, _, ends, hashes in _iter_candidate_phrases(tokens, item_starts):
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(rows),
                    "phrase": hashes,
                    "is_whole": ends == tokens.offsets[rows + 1],
                    "n_bytes": n_bytes[rows],
                }
            )


def _find_occurrences(
    beginnings: BloomFilter, wholes: BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence per text of each phrase that may match an item."""
    prefix_filter = beginnings.sieve()
    item_filter = wholes.sieve()
    for batch in text_batches(batches):
        words = split_plain_words(batch["text"])
        tokens = split_unspaced(words)
        word_idx = np.searchsorted(words.starts, tokens.starts, "right") - 1
        for rows, starts, ends, hashes in _iter_candidate_phrases(
            tokens, np.arange(len(word_idx)), prefix_filter
        ):
            hits = item_filter(hashes)
            pairs = np.column_stack([rows[hits], hashes[hits]])
            hits = hits[np.unique(pairs, axis=0, return_index=True)[1]]
            rows = rows[hits]
            starts = starts[hits]
            ends = ends[hits]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "phrase": hashes[hits],
                    "is_all": ends - starts == tokens.counts[rows],
                    "start": word_idx[starts] - words.offsets[rows],
                    "end": word_idx[ends - 1] + 1 - words.offsets[rows],
                }
            )


def _iter_candidate_phrases(
    tokens: Words,
    starts: np.ndarray,
    prefix_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (rows, starts, ends, hashes) per phrase length, pruning with ``prefix_filter``."""
    rows = offsets_to_segment_ids(tokens.offsets)[starts]
    ends = starts
    hashes = np.zeros(len(starts), np.int64)
    while len(rows):
        hashes = mix64(hashes.view(np.uint64) + tokens.hashes[ends]).view(np.int64)
        active = prefix_filter(hashes) if prefix_filter else slice(None)
        rows = rows[active]
        starts = starts[active]
        ends = ends[active] + 1
        hashes = hashes[active]
        yield rows, starts, ends, hashes
        active = ends < tokens.offsets[rows + 1]
        rows = rows[active]
        starts = starts[active]
        ends = ends[active]
        hashes = hashes[active]
