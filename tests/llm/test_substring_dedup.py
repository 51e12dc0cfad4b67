"""Tests for suffix automata and word-level substring deduplication against brute force."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from frostline.llm.automaton import build_automaton, matching_statistics
from frostline.llm.substring_dedup import remove_repeated_words
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    align_results_to_input,
    documents,
    replace_random_words,
    get_span_positions,
    generate_text,
    find_duplicate_positions,
)


def assert_matches_brute_force(spark, rows, window=50, **options):
    docs = documents(spark, rows).withColumn("kept_text", lit(0))
    results = align_results_to_input(
        remove_repeated_words(docs, window, keep_spacing=False, **options), rows
    )
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    for row, (_, words), duplicate_positions in zip(
        results, tokenized, find_duplicate_positions(tokenized, window)
    ):
        assert get_span_positions(row.removed_spans) == duplicate_positions
        assert (row.n_words, row.n_removed) == (len(words), len(duplicate_positions))
        assert row.kept_text.encode() == b" ".join(
            w for n, w in enumerate(words) if n not in duplicate_positions
        )


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=25))
def test_matching_statistics_returns_longest_matches(references, text):
    automaton = build_automaton(references)
    match_lengths = {
        stop: length for stop, length, _ in matching_statistics(automaton, text, 1)
    }
    for stop in range(1, len(text) + 1):
        starts = (
            n
            for n in range(stop)
            if any(text[n:stop] in reference for reference in references)
        )
        assert match_lengths.get(stop, 0) == stop - min(starts, default=stop)
    assert len(automaton[0]) <= 2 * sum(map(len, references)) + 1


def test_edge_cases_match_brute_force(spark):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS)


@pytest.mark.parametrize("broadcast_words", [0, 300, 10**6])
def test_skewed_groups_match_brute_force_for_any_broadcast_size(spark, broadcast_words):
    rows = [
        (
            n,
            replace_random_words(
                generate_text(n % 12 if n % 2 else 0, 150), n % 70, n % 3
            ),
        )
        for n in range(300)
    ]
    assert_matches_brute_force(
        spark, rows[::-1], shard_words=200, broadcast_words=broadcast_words
    )


@pytest.mark.parametrize("window", [1, 8])
def test_deduplicates_windows_missing_from_group_representative(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("xy", k=rng.randrange(30)))) for n in range(60)]
    assert_matches_brute_force(
        spark, rows, window, shard_words=100, broadcast_words=120
    )


def test_removal_requires_fifty_words_and_preserves_whitespace(spark):
    rows = [
        (1, generate_text(1, 60)),
        (2, f"a\t{generate_text(1, 49)} b"),
        (3, f"a\tb\n{generate_text(1, 50)}\n\nc "),
    ]
    results = align_results_to_input(
        remove_repeated_words(documents(spark, rows)), rows
    )
    assert [row.kept_text for row in results] == [
        rows[0][1],
        rows[1][1],
        "a\tb\n\n\nc ",
    ]
