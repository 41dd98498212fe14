import random
from itertools import combinations

import pytest

from starloom.llm.minhash import drop_near_duplicates, near_duplicate_groups
from starloom.llm.queries import minhash_dedup
from starloom.llm.stars import star_components
from tests.helpers import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
    read_sample_rows,
    words_of,
)


def find_connected_components(edges) -> dict:
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def cluster_by_brute_force(rows, threshold_pct: int) -> list[dict]:
    def build_shingles(text):
        words = words_of(text, lower=True)
        return (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    roots = find_connected_components(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if None not in (id_a, id_b)
        and a & b
        and 100 * len(a & b) >= threshold_pct * len(a | b)
    )
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": roots.get(doc_id, doc_id),
            "kept": roots.get(doc_id, doc_id) == doc_id,
        }
        for doc_id, shingles in shingle_sets
    ]


def test_sample_clusters_match_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_root, "documents")
    ]
    assert_same_rows(
        collect_dicts(minhash_dedup(spark, str(data_root / "sf0.001"))),
        cluster_by_brute_force(rows, 85),
    )


@pytest.mark.parametrize("block_weight", [400_000, 900])
def test_chained_and_sparse_clusters_match_brute_force_across_block_weights(
    spark, block_weight
):
    rng = random.Random(1)
    base_words, texts = generate_words(rng, 150), []
    for _ in range(60):
        variant = replace_random_words(rng, base_words, rng.randrange(7))
        texts += [variant, replace_random_words(rng, variant, rng.randrange(4))]
    texts.append(generate_words(rng, 120))
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 1))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    groups_df = near_duplicate_groups(
        documents(spark, rows), 0.85, block_weight=block_weight
    )
    expected = cluster_by_brute_force(rows, 85)
    assert 10 < sum(row["kept"] for row in expected) < 100
    assert_same_rows(collect_dicts(groups_df), expected)


def test_handles_edge_case_rows_and_pairs_at_similarity_threshold(spark):
    words = generate_words(random.Random(2), 60_000)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Two Words", "two\nwords", "É", "é"]
    texts += [
        " ".join(word_slice)
        for word_slice in (
            words[:24],
            words[:21],
            words[50:74],
            words[50:70],
            words,
            words[9:],
        )
    ]
    rows = [*enumerate(texts), (None, "x"), (3, "x"), (100, "two words"), (100, "x")]
    groups_df = near_duplicate_groups(documents(spark, rows), 0.85)
    assert_same_rows(collect_dicts(groups_df), cluster_by_brute_force(rows, 85))


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "a b"),
        (1, "a b"),
        (3, None),
        (4, None),
        (5, "c"),
    ]


@pytest.mark.parametrize("sources", ["abc", "cba"])
def test_deduplication_tie_break_is_independent_of_row_order(spark, sources):
    rows = [(source, 1, "a b") for source in sources]
    docs_df = documents(spark, rows, "source string, doc_id long, text string")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_sorted_tuples(
        deduplicated_df, "source"
    ) == [("a",)]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_star_components_match_union_find(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 900))]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    components_df = star_components(
        spark.createDataFrame([*edges, (None, 1), (7, 7)], "a long, b long")
    )
    assert collect_sorted_tuples(components_df) == sorted(
        pair for pair in find_connected_components(edges).items() if pair[0] != pair[1]
    )
