"""Tests for SimHash fingerprints, Hamming search and connected components against brute force."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from frostline.llm.components import connected_components
from frostline.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    hamming_components,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    align_results_to_input,
    documents,
    replace_random_words,
    generate_text,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (100 + n, replace_random_words(generate_text(n % 2, 400), n, n % 4))
        for n in range(80)
    ),
]


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 4] for n in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_groups(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return find_connected_components(fingerprints, edges)


def get_component_roots(components):
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_grouping_matches_brute_force_on_edge_cases_and_near_duplicates(spark):
    docs = documents(spark, ROWS).withColumn("fingerprint", lit("replaced"))
    results = align_results_to_input(group_near_duplicates(docs), ROWS)
    fingerprints = [fingerprint(text) for _, text in ROWS]
    assert [row.fingerprint % 2**64 for row in results] == fingerprints
    groups = find_near_duplicate_groups(fingerprints, 4)
    assert max(map(len, groups.values())) > 5
    for row, row_fingerprint in zip(results, fingerprints):
        ids = {
            doc_id
            for (doc_id, _), candidate in zip(ROWS, fingerprints)
            if candidate in groups[row_fingerprint]
        }
        assert row.component_id == min(ids - {None}, default=None)


def test_keeps_only_lowest_doc_id_per_group(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_near_duplicates(docs)
    groups = find_near_duplicate_groups([fingerprint(text) for _, text in ROWS], 4)
    min_id_by_group = {}
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is None, row[0] or 0)):
        min_id_by_group.setdefault(groups[fingerprint(text)], doc_id)
    actual = [
        (groups[fingerprint(row.text)], row.doc_id) for row in deduplicated.collect()
    ]
    assert (deduplicated.columns, len(actual), dict(actual)) == (
        docs.columns,
        len(min_id_by_group),
        min_id_by_group,
    )


@pytest.mark.parametrize(
    ("distance", "segments"), [(4, 2), (4, 3), (4, 5), (7, None), (0, None)]
)
def test_hamming_search_is_exact_across_segment_counts_and_skewed_buckets(
    spark, distance, segments
):
    rng, fingerprints = random.Random(1), []
    for _ in range(150):
        base = rng.getrandbits(64)
        fingerprints += [
            base,
            base ^ sum(1 << n for n in rng.sample(range(64), rng.randint(3, 8))),
        ]
    fingerprints += [sum(1 << n for n in rng.sample(range(40), 3)) for _ in range(100)]
    signed = [(value + 2**63) % 2**64 - 2**63 for value in fingerprints]
    df = spark.createDataFrame(zip(signed), "fingerprint long")
    with hamming_components(df, distance, segments, cell_size=7) as roots:
        assert sorted(map(tuple, roots.collect())) == get_component_roots(
            find_near_duplicate_groups(signed, distance)
        )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((n, n + 1) for n in range(200, 230))]
    edges += [*((400, n) for n in range(300, 400)), (500, 500), (200, 201)]
    with connected_components(spark.createDataFrame(edges, "a long, b long")) as roots:
        assert sorted(map(tuple, roots.collect())) == get_component_roots(
            find_connected_components(range(501), edges)
        )
