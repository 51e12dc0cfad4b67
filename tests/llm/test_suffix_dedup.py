"""Tests for byte-level substring deduplication against a brute-force dictionary lookup."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from frostline.llm import prefix_doubling
from frostline.llm.anchors import find_anchor_runs
from frostline.llm.arrays import bounds_from_sizes
from frostline.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    align_results_to_input,
    documents,
    replace_random_words,
    get_span_positions,
    generate_text,
    find_duplicate_positions,
)


def assert_matches_brute_force(spark, rows, length=50, **options):
    docs = documents(spark, rows).withColumn("N_Removed", lit("replaced"))
    results = align_results_to_input(
        remove_repeated_bytes(docs, length, **options), rows
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for row, (_, data), duplicate_positions in zip(
        results, encoded, find_duplicate_positions(encoded, length)
    ):
        assert get_span_positions(row.removed_spans) == duplicate_positions
        assert (row.n_bytes, row.n_removed) == (len(data), len(duplicate_positions))
        assert row.kept_bytes == bytes(
            byte for n, byte in enumerate(data) if n not in duplicate_positions
        )


def test_edge_cases_match_brute_force(spark):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS, block_bytes=20_000)


@pytest.mark.parametrize("length", [1, 2, 9, 16, 17, 33])
def test_binary_alphabet_matches_brute_force_for_any_match_length(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("ab", (7, 1), k=rng.randrange(120)))) for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, length, block_bytes=300)


def test_large_group_of_exact_and_near_duplicates(spark):
    rows = [
        (
            n,
            (
                replace_random_words(generate_text(1, 150), n, n % 4)
                if n % 3
                else generate_text(n, 40)
            ),
        )
        for n in range(2, 300)
    ]
    assert_matches_brute_force(spark, rows[::-1], block_bytes=5_000)


def test_removal_requires_fifty_bytes_within_document_boundaries(spark):
    shared = "".join(map(chr, range(48, 98)))
    rows = [
        (0, shared[:25]),
        (1, shared[25:]),
        (2, shared * 2),
        (3, f"!{shared[:49]}!"),
    ]
    rows.append((4, f"#{shared}#"))
    results = align_results_to_input(
        remove_repeated_bytes(documents(spark, rows)), rows
    )
    assert [row.n_removed for row in results] == [0, 0, 0, 0, 50]


def test_whole_characters_option_removes_partial_utf8_sequences(spark):
    rows = [(1, "é-shared-é"), (2, "<©-shared-è>")]
    for whole_characters, expected in ((False, b"<\xc2\xa8>"), (True, b"<>")):
        deduplicated = remove_repeated_bytes(
            documents(spark, rows), 8, whole_characters=whole_characters
        )
        assert align_results_to_input(deduplicated, rows)[1].kept_bytes == expected


def test_prefix_doubling_finds_all_duplicate_spans(spark):
    strings = [
        (n // 2, replace_random_words(generate_text(n % 3, 60), n, 2).encode())
        for n in range(40)
    ]
    input_rows = [(bytes([n]), n % 2, *string) for n, string in enumerate(strings)]
    df = spark.createDataFrame(
        input_rows, "name binary, likeness long, owner long, content binary"
    )
    with prefix_doubling.find_duplicate_spans(
        df, 50, block_bytes=2_000
    ) as duplicate_spans:
        rows = sorted(duplicate_spans.collect())
    duplicate_positions = [
        {position for span in row.spans for position in range(*span)} for row in rows
    ]
    assert duplicate_positions == find_duplicate_positions(strings, 50)


def test_sort_pairs_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        prefix_doubling, "mixed", lambda left, right: (left + right) % 3 << 60
    )
    left, right = np.random.default_rng(1).integers(0, 9, (2, 500), np.uint64)
    order, is_new = prefix_doubling._sort_pairs(left, right)
    unique_indices = order[is_new]
    assert sorted(order) == list(range(500))
    assert sorted(zip(left[unique_indices], right[unique_indices])) == sorted(
        set(zip(left, right))
    )


@given(st.lists(st.text("ab", max_size=30)), st.integers(1, 6), st.integers(0, 6))
def test_each_window_has_one_anchor_determined_by_content(
    texts, ngram_size, extra_bytes
):
    window = ngram_size + extra_bytes
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    runs = find_anchor_runs(
        data, bounds_from_sizes(list(map(len, texts))), window, ngram_size
    )
    actual = [
        (row, offset + n, anchor)
        for row, offset, size, anchor in zip(*runs)
        for n in range(size)
    ]
    expected = [
        (row, n)
        for row, text in enumerate(texts)
        for n in range(len(text) - window + 1)
    ]
    assert [entry[:2] for entry in actual] == expected
    window_anchors = {
        (texts[row][start : start + window], anchor) for row, start, anchor in actual
    }
    assert len(window_anchors) == len(dict(window_anchors))
