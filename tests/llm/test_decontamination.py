"""Tests for benchmark decontamination against brute-force n-gram matching."""

import math
import random
import re

import pytest
from pyspark.sql.functions import lit

from frostline.llm.decontamination import decontaminate
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    align_results_to_input,
    documents,
    get_span_positions,
    generate_text,
)


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def scan(spark, rows, items, **options):
    docs_df = documents(spark, rows).withColumn("item_ids", lit(0))
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    return align_results_to_input(
        decontaminate(docs_df, benchmark_df.withColumn("doc_id", lit(0)), **options),
        rows,
    )


def assert_matches_brute_force(
    spark, rows, items, window=10, item_coverage=1.0, **options
):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        size = min(window, math.ceil(item_coverage * len(words)))
        for start in range(len(words) - size + 1 if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + size], set()).add(
                item_id
            )
    for row in scan(
        spark, rows, items, window=window, item_coverage=item_coverage, **options
    ):
        words, hit_positions, item_ids = tokenize(row.text), set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        assert (row.n_words, row.n_hit, get_span_positions(row.hit_spans)) == (
            len(words),
            len(hit_positions),
            hit_positions,
        )
        assert row.item_ids == sorted(str(item_id) for item_id in item_ids - {None})
        assert tokenize(row.kept_text) == tuple(
            w for n, w in enumerate(words) if n not in hit_positions
        )


@pytest.mark.parametrize("shard_words", [45, 10**5])
def test_handles_edge_cases_with_single_or_multiple_shards(spark, shard_words):
    items = [
        (10, generate_text(1, 100)),
        (9, generate_text(1, 11)),
        (9, "cc, BY!"),
        (None, "word"),
        (2, "again"),
    ]
    items += [(3, None), (4, ""), (5, "?!"), (2, "again"), (6, "k")]
    assert_matches_brute_force(spark, EDGE_CASE_ROWS, items, shard_words=shard_words)


@pytest.mark.parametrize("item_coverage", [1.0, 0.6])
def test_handles_overlapping_and_nested_items(spark, item_coverage):
    rng = random.Random(1)

    def generate_rows(count, min_words, max_words):
        sizes = (rng.randint(min_words, max_words) for _ in range(count))
        return list(enumerate(" ".join(rng.choices("abc", k=size)) for size in sizes))

    assert_matches_brute_force(
        spark, generate_rows(200, 0, 25), generate_rows(25, 3, 12), 6, item_coverage
    )


def test_removes_matched_spans_and_flags_heavily_contaminated_documents(spark):
    rows = [
        (1, "Quiz: WHO wrote-it? Nobody here knows that."),
        (2, "Who wrote it, then"),
    ]
    results = scan(spark, rows, [(7, "Who wrote it?")])
    assert [row.kept_text for row in results] == [
        "Quiz: ? Nobody here knows that.",
        ", then",
    ]
    assert [row.discard for row in results] == [False, True]


def test_handles_long_item_with_single_repeated_word(spark):
    rows = [(1, "a " * 9), (2, "b " + "a " * 100_000)]
    assert [row.n_hit for row in scan(spark, rows, [(1, "a " * 150_000)])] == [
        0,
        100_000,
    ]


def test_empty_benchmark_produces_no_matches(spark):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS[:6], [])
