"""Approximate nearest neighbour search by cosine similarity, using query-aware LSH (QALSH).

The index stores one sorted array per random projection of the unit vectors. A search centres a
window on the query's projection in each array and expands all windows together, which emulates
rehashing with wider buckets (virtual rehashing). Vectors that collide with the query in enough
windows are scored exactly. The search stops when the top results are within the current search
radius (Huang, Feng, Zhang, Fang and Ng, "Query-aware locality-sensitive hashing for approximate
nearest neighbor search", 2015).

Vectors are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Every query
block is run against every shard, and the results are merged. Candidates are never capped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    row_number,
    sequence,
    size,
)

from frostline.llm.arrays import binary, flatten_binary
from frostline.llm.corpus import load
from frostline.llm.scratch import (
    group_round_robin,
    hash_partition_id,
    num_partitions_for,
    store,
    total,
)

# Half-width of a search window, as a multiple of the radius.
_HALF_WIDTH = 1.2
_INITIAL_RADIUS = 1 / 8
_RADIUS_GROWTH = 2
# Per-task memory budget for queries, including their projections and results.
_BLOCK_BYTES = 32 * 2**20

_INDEX_SCHEMA = "dimension int, shard long, ids binary, vectors binary, values binary, places binary"
_NEIGHBOUR_TYPE = pa.struct(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class CollisionIndex:
    """An index table with one row per (dimension, shard), and the parameters needed to query it."""

    table: DataFrame
    shards: int
    projections: int
    seed: int


def build_collision_index(
    vectors: DataFrame,
    projections: int = 96,
    shard_bytes: int = 24 * 2**20,
    seed: int = 1,
) -> CollisionIndex:
    """Index every valid ``embedding`` by its ``vec_id``, without training or sampling.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or have a null or
    non-finite component. Duplicate ids keep the maximum embedding. Other columns are ignored.
    """
    row_bytes = (size("embedding") + projections) * 8
    num_shards = num_partitions_for(total(vectors, row_bytes), shard_bytes)
    sharded = _filter_valid_vectors(vectors).withColumn(
        "shard", hash_partition_id(num_shards, "vec_id")
    )
    index_df = sharded.groupBy("dimension", "shard").applyInArrow(
        lambda rows: _index_shard(projections, seed, rows), _INDEX_SCHEMA
    )
    return CollisionIndex(
        store(index_df, "collision-index").rows, num_shards, projections, seed
    )


def search_neighbours(
    index: CollisionIndex,
    queries: DataFrame,
    count: int = 5,
    miss_rate: float = 0.05,
    block_queries: int | None = None,
) -> DataFrame:
    """Find each query's ``count`` approximate nearest neighbours, excluding its own id.

    Each true neighbour is missed with probability at most ``miss_rate``. Returns ``query_id``, a
    1-based ``rank``, ``vec_id`` and the exact cosine similarity as ``score``; ties go to the
    smaller id. ``block_queries``, the target number of queries per block, affects only performance.

    Queries are validated and deduplicated like indexed vectors, and compared only with vectors of
    the same dimension. If there are fewer than ``count`` of those, all are returned. An empty index
    or query set produces no rows.
    """
    if block_queries:
        num_blocks = num_partitions_for(queries.count(), block_queries)
    else:
        num_blocks = _min_query_blocks(index, queries, count)
    valid_queries = _filter_valid_vectors(queries).withColumn(
        "block", hash_partition_id(num_blocks, "vec_id")
    )

    def group_by_tile(df: DataFrame) -> GroupedData:
        with_tile_id = df.withColumn("tile", col("shard") * num_blocks + col("block"))
        return group_round_robin(
            with_tile_id, "tile", index.shards * num_blocks, "dimension"
        )

    query_groups = group_by_tile(
        valid_queries.withColumn("shard", _explode_range(index.shards))
    )
    tiles = group_by_tile(
        index.table.withColumn("block", _explode_range(num_blocks))
    ).cogroup(query_groups)
    threshold = _collision_threshold(index.projections, miss_rate)
    neighbours = tiles.applyInArrow(
        partial(_search_tile, index.projections, index.seed, threshold, count),
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = neighbours.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= count)


def _min_query_blocks(index: CollisionIndex, queries: DataFrame, count: int) -> int:
    """Return the fewest query blocks needed to fit the memory budget and use idle cores.

    The number is kept low because the index is replicated once per block.
    """
    query_bytes = (
        size("embedding") + index.projections + len(_NEIGHBOUR_TYPE) * count
    ) * 8
    cores_per_shard = (
        queries.sparkSession.sparkContext.defaultParallelism // index.shards
    )
    return max(
        num_partitions_for(total(queries, query_bytes), _BLOCK_BYTES), cores_per_shard
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    valid = typed.dropna().filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )
    deduplicated = valid.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    return deduplicated.withColumn("dimension", size("embedding"))


def _explode_range(stop: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(stop - 1)))


def _collision_threshold(projections: int, miss_rate: float) -> int:
    """Return the highest collision threshold that meets ``miss_rate`` within the search radius."""
    p_collision = math.erf(_HALF_WIDTH / math.sqrt(2))
    binomial_pmf = (
        math.comb(projections, n)
        * p_collision**n
        * (1 - p_collision) ** (projections - n)
        for n in range(projections)
    )
    return max(1, sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf)))


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Scale each vector by a power of two, keeping cosines exact and squares from overflowing."""
    vectors = (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])


def _project_vectors(vectors: np.ndarray, projections: int, seed: int) -> np.ndarray:
    directions = np.random.RandomState(seed).standard_normal(
        (vectors.shape[1], projections)
    )
    return (
        vectors @ directions / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(np.float32)


def _index_shard(projections: int, seed: int, rows: pa.Table) -> pa.Table:
    vectors = _to_scaled_matrix(rows)
    projected = np.ascontiguousarray(_project_vectors(vectors, projections, seed).T)
    sort_indices = np.argsort(projected, axis=1)
    arrays = {
        "ids": rows["vec_id"].to_numpy(),
        "vectors": vectors,
        "values": np.take_along_axis(projected, sort_indices, axis=1),
        "places": sort_indices.astype(np.int32),
    }
    serialised = {
        name: binary(array, [0, array.size]) for name, array in arrays.items()
    }
    return pa.table(
        {"dimension": rows["dimension"][:1], "shard": rows["shard"][:1], **serialised}
    )


class _Shard:
    """A searchable shard deserialised from one row of the index table."""

    def __init__(self, row: pa.Table):
        self.ids = flatten_binary(row["ids"], np.int64)[0]
        self.vectors = flatten_binary(row["vectors"], np.float64)[0].reshape(
            len(self.ids), -1
        )
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.places = flatten_binary(row["places"], np.int32)[0].astype(np.intp)
        projected = flatten_binary(row["values"], np.float32)[0].reshape(
            -1, len(self.ids)
        )
        # Shift the sorted arrays into disjoint ranges and concatenate them for one binary search.
        self.reach = float(abs(projected).max()) + 1
        self.shifts = np.arange(len(projected)) * 2 * self.reach
        self.chained = (projected + self.shifts[:, None]).ravel()

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        centres: np.ndarray,
        threshold: int,
        count: int,
    ) -> Iterator[tuple[int, int, float]]:
        collisions = np.zeros(len(self.ids), np.intp)
        unverified = self.ids != query_id
        ids, scores = np.empty(0, np.int64), np.empty(0)
        low = high = self._edges(centres)
        radius, kth_distance = 0.0, math.inf
        while kth_distance > radius and unverified.any():
            radius = min(max(radius * _RADIUS_GROWTH, _INITIAL_RADIUS), kth_distance)
            new_low, new_high = (
                self._edges(centres + sign * _HALF_WIDTH * radius) for sign in (-1, 1)
            )
            new_hits = [
                self.places[start:stop]
                for start, stop in zip(new_low + high, low + new_high)
            ]
            collisions += np.bincount(np.concatenate(new_hits), minlength=len(self.ids))
            low, high = new_low, new_high

            candidates = np.flatnonzero(unverified & (collisions >= threshold))
            unverified[candidates] = False
            ids = np.concatenate([ids, self.ids[candidates]])
            scores = np.concatenate([scores, self._cosines(candidates, query)])
            top_k = np.lexsort((ids, -scores))[:count]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == count:
                kth_distance = math.sqrt(max(0.0, 2 - 2 * scores[-1]))
        return (
            (query_id, *neighbour) for neighbour in zip(ids.tolist(), scores.tolist())
        )

    def _edges(self, values: np.ndarray) -> list[int]:
        clipped = np.clip(values, -self.reach, self.reach)
        return np.searchsorted(self.chained, clipped + self.shifts).tolist()

    def _cosines(self, row_indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        # Sum row by row: a matrix product may round identical vectors differently and break ties.
        dot_products = (self.vectors[row_indices] * query).sum(axis=1)
        return dot_products / (self.norms[row_indices] * np.linalg.norm(query))


def _search_tile(
    projections: int,
    seed: int,
    threshold: int,
    count: int,
    index: pa.Table,
    queries: pa.Table,
) -> pa.Table:
    neighbours = []
    if len(index) and len(queries) and count > 0:
        shard = _Shard(index)
        vectors = _to_scaled_matrix(queries)
        centres = _project_vectors(vectors, projections, seed)
        for query in zip(queries["vec_id"].to_pylist(), vectors, centres):
            neighbours += shard.nearest(*query, threshold, count)
    return pa.Table.from_struct_array(pa.array(neighbours, _NEIGHBOUR_TYPE))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    vectors = load(spark, data_dir, "embeddings")
    return search_neighbours(
        build_collision_index(vectors), vectors.filter("vec_id % 50 = 0")
    )
