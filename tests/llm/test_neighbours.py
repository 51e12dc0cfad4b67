"""Tests for collision-counting nearest neighbour search against a brute-force scan."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from frostline.llm.corpus import load
from frostline.llm.neighbours import (
    build_collision_index,
    nearest_embeddings,
    search_neighbours,
)
from tests.comparing import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, ids, vectors, query_ids):
    """Validate every score and rank, then return recall@5 against the exact neighbours."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = dict(zip(ids, unit_vectors @ unit_vectors[ids.index(query_id)]))
        del cosines[query_id]
        _, ranks, neighbours, scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [cosines[vec_id] for vec_id in neighbours], abs=1e-12
        )
        hits += len(set(neighbours) & set(sorted(cosines, key=cosines.get)[-5:]))
    assert len(results) == 5 * len(query_ids)
    return hits / len(results)


def test_recall_on_sample_embeddings(spark, medium_dir):
    ids, vectors = zip(
        *collect_sorted_rows(
            load(spark, medium_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    results = collect_sorted_rows(nearest_embeddings(spark, medium_dir))
    assert (
        compute_recall(results, ids, np.array(vectors), [n for n in ids if n % 50 == 0])
        >= 0.9
    )


@pytest.mark.parametrize(
    ("clusters", "shard_bytes"), [(3000, 2**30), (3000, 2**19), (12, 2**20)]
)
def test_recall_on_uniform_and_clustered_vectors_with_varying_norms(
    spark, clusters, shard_bytes
):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(clusters, 48))[np.arange(3000) % clusters]
    vectors = (centres + 0.3 * rng.normal(size=centres.shape)) * rng.lognormal(
        size=(3000, 1)
    )
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    index = build_collision_index(df, shard_bytes=shard_bytes)
    results = collect_sorted_rows(
        search_neighbours(index, df.filter("vec_id < 100"), block_queries=30)
    )
    assert compute_recall(results, range(3000), vectors, range(100)) >= 0.95


def test_results_are_independent_of_query_block_size(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 16))
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    index = build_collision_index(df, shard_bytes=2**17)
    results = [
        collect_sorted_rows(search_neighbours(index, df, block_queries=n))
        for n in (None, 50, 600)
    ]
    assert results[0] == results[1] == results[2] and len(results[0]) == 5 * 600


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    rows = [
        (n, [0.3, 0.1, 0.7] if n % 3 == 0 else [1.0, n / 2, -n / 2]) for n in range(900)
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    index = build_collision_index(df, shard_bytes=2**17)
    neighbours_df = search_neighbours(index, df.filter("vec_id = 6"))
    assert collect_sorted_rows(neighbours_df, "rank", "vec_id") == [
        (1, 0),
        (2, 3),
        (3, 9),
        (4, 12),
        (5, 15),
    ]


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [0.0, 1e-300]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        (2, [-1.0, 1.0]),
        *enumerate(invalid_vectors, 3),
        (None, [1.0, 0.0]),
    ]
    rows += [(20, [1.0] * 5000), (21, [2.0] * 5000), (22, [1.0])]
    extra_cols = dict.fromkeys(
        ("score", "rank", "shard", "dimension", "query_id"), lit(None)
    )
    df = spark.createDataFrame(rows, SCHEMA).withColumns(extra_cols)
    neighbours_df = search_neighbours(build_collision_index(df), df)
    assert collect_sorted_rows(
        neighbours_df.withColumn("score", F.round("score", 12))
    ) == [
        (0, 1, 2, 0.0),
        (0, 2, 1, -1.0),
        (1, 1, 2, 0.0),
        (1, 2, 0, -1.0),
        (2, 1, 0, 0.0),
        (2, 2, 1, 0.0),
        (20, 1, 21, 1.0),
        (21, 1, 20, 1.0),
    ]
