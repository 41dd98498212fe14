"""Near-duplicate document detection with MinHash LSH.

Documents with identical shingle sets are deduplicated first. The rest are candidates when they
share an LSH band; a candidate pair is filtered on the full signatures and then verified on the full
sets. Pairs are never materialized. Instead, each candidate is assigned to a *home* block of bounded
size, chosen to co-locate most members of a bucket, and a task returns a spanning forest per block.
A bucket that spans several blocks is resolved in two passes:

1. Its pivot (smallest id) probes all its blocks. This suffices for a group of copies of any size.
2. If it still has several components, the members outside the largest one probe all its blocks.

Every candidate pair is therefore either compared or already connected, and no bucket is capped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import quoted
from starloom.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    text_batches,
)
from starloom.llm.sketching import MinHasher
from starloom.llm.stars import star_components
from starloom.llm.tables import select_id_and_text
from starloom.operators.execution import prepare_skewed_join
from starloom.storage import stage

# A document's weight is its shingle count plus this overhead, which also caps documents per block.
_DOCUMENT_WEIGHT = 200


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    band_rows: int = 7,
    miss_rate: float = 1e-6,
    block_weight: int = 400_000,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, with A-Z
    lower-cased; a shorter text is one shingle. Documents are linked if their Jaccard similarity is
    at least ``threshold``. ``component_id`` is the smallest id in the connected component, and that
    document is ``kept``. The number of hash functions is derived from ``miss_rate``, a filter's
    false negative rate for a pair exactly at the threshold. ``block_weight`` bounds a task's memory
    and never affects results.

    A null text, or one without words, has no shingles and is never linked. Rows that share a
    ``doc_id`` are one node. A row with a null id is never linked, has no component and is kept.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    hasher = MinHasher.for_threshold(
        threshold, shingle_words, band_rows, miss_rate, seed
    )
    texts = select_id_and_text(docs)
    schema = "doc_id long, n_shingles long, digest binary, bands array<long>"
    sketches = stage(texts.mapInArrow(partial(_sketch_rows, hasher), schema))
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")

    distinct_sets = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        (F.any_value("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
        F.any_value("bands").alias("bands"),
    )
    distinct_sets = stage(distinct_sets)
    canonical_ids = distinct_sets.select("digest", F.col("doc_id").alias("original"))
    exact_edges = valid_sketches.join(canonical_ids, "digest").select(
        "doc_id", "original"
    )

    near_edges = _find_near_duplicate_edges(
        _find_candidate_buckets(distinct_sets), texts, hasher, block_weight
    )
    grouped = _with_component(sketches, star_components(near_edges.union(exact_edges)))
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return one unchanged row of ``docs`` for each group from :func:`near_duplicate_groups`.

    If several rows share a kept ``doc_id``, the first by text and then by the row's JSON is
    retained, so the choice is deterministic across task retries. Rows with a null id are retained.
    """
    groups = near_duplicate_groups(docs, **options)
    duplicate_ids = (
        groups.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    duplicate_ids = stage(duplicate_ids.where("doc_id IS NOT NULL"))
    repeated_id_docs = docs.join(duplicate_ids.where("kept"), "doc_id", "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("text", F.to_json("row"))
    )
    rows = repeated_id_docs.select("doc_id", "text", F.struct("*").alias("row"))
    first_rows = rows.withColumn("place", row_number).where("place = 1")
    deduplicated = docs.join(duplicate_ids, "doc_id", "left_anti").unionByName(
        first_rows.select("row.*")
    )
    return deduplicated.select(*map(quoted, docs.columns))


def _sketch_rows(
    hasher: MinHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        sketches = hasher.sketch(batch["text"])
        band_offsets = np.arange(len(batch) + 1) * sketches.bands.shape[1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sketches.sizes,
                "digest": sketches.set_digests(),
                "bands": build_list_array(sketches.bands.ravel(), band_offsets),
            }
        )


def _find_candidate_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's smallest id as ``pivot``."""
    members = distinct_sets.select(
        "doc_id", "weight", F.explode("bands").alias("bucket")
    )
    id_ranges = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    return stage(
        members.join(
            prepare_skewed_join(id_ranges.where("pivot < last").drop("last")), "bucket"
        )
    )


def _find_near_duplicate_edges(
    members: DataFrame, texts: DataFrame, hasher: MinHasher, block_weight: int
) -> DataFrame:
    """Return edges with the same connected components as the verified same-bucket pairs."""
    min_pivots = members.groupBy("doc_id").agg(
        F.min("pivot").alias("family"), F.max("weight").alias("weight")
    )
    home_blocks = _salt_rows(
        min_pivots, _compute_salt_counts(min_pivots, "family", block_weight), "family"
    )
    home_blocks = home_blocks.select(
        "doc_id", "weight", F.xxhash64("family", "part").alias("block")
    )
    candidates = stage(texts.join(home_blocks, "doc_id"))
    assignments = members.drop("weight").join(
        candidates.select("doc_id", "block"), "doc_id"
    )

    def probe_blocks(
        block_docs: DataFrame, probes: DataFrame, self_join: bool
    ) -> DataFrame:
        """Compare probes with each block, salting the probes and replicating the block per salt."""
        docs_with_home = candidates.withColumnRenamed("block", "home")
        probe_docs = stage(
            probes.distinct()
            .join(docs_with_home, "doc_id")
            .where("home != block")
            .drop("home")
        )
        salt_counts = _compute_salt_counts(probe_docs, "block", block_weight)
        replicated = block_docs.join(
            salt_counts, "block", "left" if self_join else "inner"
        )
        replicated = replicated.withColumn(
            "part", F.expr("explode(sequence(0, coalesce(parts, 1) - 1))")
        )
        salted = _salt_rows(probe_docs, salt_counts, "block").withColumn(
            "is_resident", F.lit(False)
        )
        salted = salted.unionByName(replicated.withColumn("is_resident", F.lit(True)))
        return salted.groupBy("block", "part").applyInArrow(
            lambda block: _compare_block(block, hasher, self_join),
            "node long, root long",
        )

    initial_component = F.col("doc_id").alias("component")
    pivots = assignments.select("block", F.col("pivot").alias("doc_id")).select(
        "*", initial_component
    )
    components = star_components(
        probe_blocks(candidates.select("*", initial_component), pivots, self_join=True)
    )

    unresolved = _get_unresolved_members(_with_component(assignments, components))
    blocks = unresolved.select("bucket", "block").distinct()
    probes = unresolved.where("is_outsider").drop("block").join(blocks, "bucket")
    block_docs = candidates.join(
        unresolved.select("doc_id", "component").distinct(), "doc_id"
    )
    probes = probes.select("block", "doc_id", "component")
    return components.union(probe_blocks(block_docs, probes, self_join=False))


def _get_unresolved_members(assignments: DataFrame) -> DataFrame:
    """Return the members of buckets that span both multiple blocks and multiple components."""
    component_stats = assignments.groupBy("bucket", "component").agg(
        F.count("*").alias("size"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.max(F.struct("size", "component"))["component"].alias("largest"),
        F.expr("count(*) > 1 AND min(low) < max(high)").alias("is_open"),
    )
    unresolved = assignments.join(
        prepare_skewed_join(buckets.where("is_open")), "bucket"
    )
    is_outside_largest = F.expr("component != largest").alias("is_outsider")
    return stage(
        unresolved.select("bucket", "doc_id", "block", "component", is_outside_largest)
    )


def _compute_salt_counts(df: DataFrame, key: str, target_weight: int) -> DataFrame:
    """Compute the number of salts (``parts``) per key, for about ``target_weight`` per salt."""
    return prepare_skewed_join(
        df.groupBy(key).agg(F.ceil(F.sum("weight") / target_weight).alias("parts"))
    )


def _salt_rows(df: DataFrame, salt_counts: DataFrame, key: str) -> DataFrame:
    return df.join(salt_counts, key).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), "parts")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _compare_block(block: pa.Table, hasher: MinHasher, self_join: bool) -> pa.Table:
    """Compare probes with a block's own documents, and return the components that merge.

    With ``self_join``, the block's own documents (``is_resident``) are also compared pairwise.
    """
    block = block.sort_by("is_resident")
    n_probes = len(block) - int(block["is_resident"].to_numpy().sum())
    sketches = hasher.sketch(block["text"].combine_chunks())
    sizes = sketches.sizes
    vocabulary, shingles = np.unique(sketches.shingles, return_inverse=True)
    last_seen_row = np.full(len(vocabulary), -1, np.int32)
    initial_labels = block["component"].to_numpy()
    labels = initial_labels.copy()

    for row in range(len(block) - 1 if self_join else n_probes):
        candidates = np.arange(max(row + 1, n_probes), len(block))
        candidates = candidates[labels[candidates] != labels[row]]
        candidates = candidates[
            (sketches.bands[candidates] == sketches.bands[row]).any(axis=1)
        ]
        agreement = (sketches.signatures[candidates] == sketches.signatures[row]).sum(
            axis=1
        )
        candidates = candidates[agreement >= hasher.min_agreement]
        if not len(candidates):
            continue
        last_seen_row[shingles[sketches.offsets[row] : sketches.offsets[row + 1]]] = row
        candidate_shingles = shingles[
            concat_ranges(sketches.offsets[candidates], sizes[candidates])
        ]
        overlap = segment_sums(
            last_seen_row[candidate_shingles] == row,
            lengths_to_offsets(sizes[candidates]),
        )
        matches = candidates[
            hasher.is_similar(overlap, sizes[candidates] + sizes[row] - overlap)
        ]
        components = np.append(labels[matches], labels[row])
        labels[np.isin(labels, components)] = components.min()

    changes = np.unique(
        np.column_stack([initial_labels, labels])[initial_labels != labels], axis=0
    )
    return pa.table({"node": changes[:, 0], "root": changes[:, 1]})
