import math

import numpy as np
import pytest

from starloom.llm.neighbours import nearest_neighbours
from starloom.llm.queries import neighbour_search
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import documents, read_sample_rows

_VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def _compute_recall(neighbours_df, vectors: dict) -> float:
    """Validate ranks and distances, then return mean recall@10 against a brute-force search."""
    neighbours_by_query = {}
    for query_id, rank, vec_id, score in collect_sorted_tuples(neighbours_df):
        neighbours_by_query.setdefault(query_id, []).append((score, vec_id))
        assert rank == len(neighbours_by_query[query_id]) and neighbours_by_query[
            query_id
        ] == sorted(neighbours_by_query[query_id])
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-13
        )
    assert {q: len(neighbours) for q, neighbours in neighbours_by_query.items()} == {
        q: 10 for q in vectors if q % 100 == 0
    }
    recalls = []
    for query_id, neighbours in neighbours_by_query.items():
        exact_neighbours = sorted(
            (math.dist(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        )
        recalls.append(
            len({i for _, i in exact_neighbours[:10]} & {i for _, i in neighbours}) / 10
        )
    return np.mean(recalls)


def test_recall_on_sample_data(spark, data_root):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(data_root, "embeddings", "sf0.1")
    }
    assert (
        _compute_recall(neighbour_search(spark, str(data_root / "sf0.1")), vectors)
        >= 0.95
    )


@pytest.mark.parametrize("scale", [1e-20, 1e20])
def test_recall_across_shards_with_clustered_and_duplicate_vectors(spark, scale):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(8, 24))[rng.integers(8, size=3000)] * 5 + rng.normal(
        size=(3000, 24)
    )
    points[::3] = points[0]
    vectors = dict(enumerate((points * scale).astype(np.float32).tolist()))
    vectors_df = documents(spark, vectors.items(), _VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 100 = 0"), shard_size=1000, block_size=16
    )
    assert _compute_recall(neighbours_df, vectors) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [9.0, 9.0]),
        (4, [1.0, 0.0]),
    ]
    rows += [(5, [1.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    vectors_df = documents(spark, rows, _VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 5")
    )
    assert collect_sorted_tuples(neighbours_df) == [
        (0, 1, 4, 0.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
    ]


def test_returns_neighbours_for_outlier_query(spark):
    vectors_df = documents(spark, [(1, [1.0, 0.0]), (2, [2.0, 0.0])], _VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df, documents(spark, [(9, [1e6, 0.0])], _VECTOR_SCHEMA)
    )
    assert collect_sorted_tuples(neighbours_df, "rank", "vec_id") == [(1, 2), (2, 1)]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = documents(spark, [], _VECTOR_SCHEMA)
    assert nearest_neighbours(empty_df, empty_df).count() == 0
