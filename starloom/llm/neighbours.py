"""Approximate nearest neighbour search by collision counting.

Implements query-aware locality-sensitive hashing (QALSH; Huang et al., 2015). An index is a set of
random projections, each stored as a sorted array. A search centres a window on the query in each
array and widens all windows iteratively, which simulates rehashing with a larger radius (virtual
rehashing). Exact distances are computed for vectors that fall inside enough windows.

Every vector belongs to one index shard of bounded size. Queries are replicated to the shards in
blocks, and the top-k results of each shard are merged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.chance import binomial_quantile
from starloom.storage import stage

# Half the width of a window, in units of the search radius.
_HALF_WIDTH = 1.3
_MIN_GROWTH_FACTOR = 1.1
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    projections: int = 96,
    miss_rate: float = 0.05,
    shard_size: int = 8192,
    block_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs have ``(vec_id, embedding)``. The result has ``query_id``, ``rank`` (from 1),
    ``vec_id`` and the Euclidean distance ``score``. A query never matches its own id, ties go to
    the smaller id, and with fewer than ``k`` candidates all are returned. Each true neighbour is
    missed with probability at most ``miss_rate``.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, or have a null or
    non-finite component. Repeated ids are deduplicated, keeping the vector that sorts first. Only
    vectors of equal dimension are compared. Other columns are ignored, and empty input gives an
    empty result.
    """
    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries)
    n_shards = max(math.ceil(vectors.count() / shard_size), 1)
    n_blocks = max(math.ceil(queries.count() / block_size), 1)

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed = df.withColumns(
            {
                bucket_col: F.pmod(F.hash("vec_id"), F.lit(n_buckets)),
                "dimensions": F.size("embedding"),
            }
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        # Each group is compute-heavy for its size in bytes, so partitions must not be coalesced.
        group_keys = "dimensions", "shard", "block"
        return replicated.repartition(
            min(2 * n_shards * n_blocks, 2**16), *group_keys
        ).groupBy(*group_keys)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _NEIGHBOUR_SCHEMA.empty_table()
        index = CollisionIndex.build(
            *_ids_and_matrix(shard), projections, miss_rate, seed
        )
        results = []
        for query_id, query in zip(*_ids_and_matrix(block)):
            ids, distances = index.search(query, k, excluded=query_id)
            results.append((np.full(len(ids), query_id), ids, distances))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            _NEIGHBOUR_SCHEMA.names,
        )

    shards = replicate_and_group(vectors, "shard", n_shards, "block", n_blocks)
    blocks = replicate_and_group(queries, "block", n_blocks, "shard", n_shards)
    candidates = shards.cogroup(blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class CollisionIndex:
    ids: np.ndarray
    vectors: np.ndarray
    directions: np.ndarray  # (projection, dimension)
    # Sorted projections are offset by their origins and concatenated, so one search covers all.
    positions: np.ndarray
    origins: np.ndarray
    extent: float
    rows: np.ndarray  # row index of the vector at each position
    min_collisions: int

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        n_projections: int,
        miss_rate: float,
        seed: int,
    ):
        directions = np.random.default_rng(seed).normal(
            size=(n_projections, vectors.shape[1])
        )
        projected = directions @ vectors.T
        rows = projected.argsort(axis=1)
        extent = 1.5 * np.abs(projected).max()
        origins = 2 * extent * np.arange(n_projections)[:, None]
        positions = np.take_along_axis(projected, rows, axis=1) + origins
        # The erf term is the per-window collision probability of a vector at the search radius.
        threshold = binomial_quantile(
            n_projections, math.erf(_HALF_WIDTH / math.sqrt(2)), miss_rate
        )
        return cls(
            ids,
            vectors,
            directions,
            positions.ravel(),
            origins,
            extent,
            rows.ravel(),
            threshold,
        )

    def search(
        self, query: np.ndarray, k: int, excluded: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the ``k`` nearest verified vectors.

        The search stops once ``k`` of them lie within the current search radius.
        """
        centres = (self.directions @ query)[:, None]
        is_pending = self.ids != excluded
        k = min(k, int(is_pending.sum()))
        collisions = np.zeros(len(self.ids), np.int64)
        ids, distances = self.ids[:0], np.zeros(0)
        windows = self._windows(centres, 0)
        radius = self.extent / len(self.ids)
        while k:
            expanded_windows = self._windows(centres, radius)
            collisions += self._newly_inside(windows, expanded_windows)
            windows = expanded_windows
            candidates = np.flatnonzero(
                is_pending & (collisions >= self.min_collisions)
            )
            is_pending[candidates] = False
            deltas = self.vectors.take(candidates, axis=0)
            deltas -= query
            ids = np.append(ids, self.ids[candidates])
            distances = np.append(
                distances, np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
            )
            top_k = np.lexsort((ids, distances))[:k]
            ids, distances = ids[top_k], distances[top_k]
            if len(ids) < k:
                # Collision counts grow no faster than the radius, so this step does not overshoot.
                growth_factor = self.min_collisions / max(
                    np.partition(collisions, -k)[-k], 1
                )
                radius *= max(growth_factor, _MIN_GROWTH_FACTOR)
            elif distances[-1] > radius:
                radius = min(2 * radius, distances[-1])
            else:
                break
        return ids, distances

    def _windows(self, centres: np.ndarray, radius: float) -> np.ndarray:
        bounds = centres + np.array([-_HALF_WIDTH, _HALF_WIDTH]) * radius
        return np.searchsorted(
            self.positions, bounds.clip(-self.extent, self.extent) + self.origins
        )

    def _newly_inside(
        self, windows: np.ndarray, expanded_windows: np.ndarray
    ) -> np.ndarray:
        """Count the new collisions for each vector after expanding the windows."""
        spans = np.column_stack(
            [expanded_windows[:, 0], windows, expanded_windows[:, 1]]
        ).reshape(-1, 2)
        new_rows = [
            self.rows[start:end]
            for start, end in spans[spans[:, 0] < spans[:, 1]].tolist()
        ]
        return np.bincount(
            np.concatenate([self.rows[:0], *new_rows]), minlength=len(self.ids)
        )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), "embedding").where(
        "vec_id IS NOT NULL"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    df = df.where(is_finite & F.exists("embedding", lambda value: value != 0))
    return stage(df.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def _ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)
