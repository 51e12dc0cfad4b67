"""Tests that tokenization and sequence packing preserve all tokens with little unused capacity."""

import math
import os
import zlib
from collections import Counter
from itertools import accumulate, combinations, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from frostline.llm.corpus import load
from frostline.llm.packing import (
    tokenize_and_split,
    assemble_sequences,
    minimum_slack_bins,
    pack_pieces,
    packed_sequences,
)
from frostline.llm.tokens import Encoder
from tests.comparing import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0　aZ7é世.'",
    "  ",
    "'s",
    " the",
    "\U0001f600",
    "<|endoftext|>",
]


def read_tokenizer_definition(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the count."""
    placements = collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    for _, pieces in groupby(placements, key=lambda placement: placement[0]):
        _, offsets, lengths = zip(*pieces)
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len({placement[0] for placement in placements})


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(name):
    encoder = Encoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts, pa.binary()))
        ] == expected

    assert_matches_tokenizer()


@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_bin_includes_longest_remaining_piece_and_minimizes_slack(lengths):
    remaining = sorted(lengths)
    for bin_lengths in minimum_slack_bins(Counter(lengths), 20):
        *others, longest = remaining
        sums = {
            longest + sum(c)
            for n in range(len(remaining))
            for c in combinations(others, n)
        }
        assert longest in bin_lengths and sum(bin_lengths) == max(
            s for s in sums if s <= 20
        )
        for length in bin_lengths:
            remaining.remove(length)
    assert not remaining


def test_edge_case_rows_round_trip_through_packing(spark, ids_of):
    rows = [*EDGE_CASE_ROWS, (30, " a" * 63), (31, " a" * 64), (32, " a" * 127)]
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, rows), capacity=64), 64, pool_pieces=900
    )
    count_sequences(packed_df, 64)
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            p.doc_id,
            p.piece,
            p.start,
            *sequences[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in packed_df.collect()
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = ids_of(text)
        bounds = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        expected.update(
            (doc_id, n, a, *ids[a:b])
            for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
        )
    assert actual == expected


def test_finds_exact_fit_missed_by_greedy_and_leaves_invalid_lengths_unassigned(spark):
    pieces_df = spark.createDataFrame(
        zip([5, 4, 4, 3, 2, 2, None, 0, 11]), "length long"
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"offset": lit("x"), "key": lit("kept")}), 10
    )
    assert count_sequences(packed_df.dropna(), 10) == 2
    unassigned = collect_sorted_rows(
        packed_df.filter("sequence_id IS NULL"), "length", "key"
    )
    assert unassigned == [(None, "kept"), (0, "kept"), (11, "kept")]


def test_sample_corpus_packing_is_near_optimal(spark, medium_dir, ids_of):
    packed_df = packed_sequences(spark, medium_dir)
    ids_by_doc = {
        row.doc_id: ids_of(row.text) for row in load(spark, medium_dir).collect()
    }
    pieces = collect_sorted_rows(packed_df, "doc_id", "start", "length", "ids_crc32")
    for doc_id, start, length, checksum in pieces:
        assert checksum == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4")
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece[2] for piece in pieces) == total_tokens
    assert count_sequences(packed_df, 2048) <= math.ceil(total_tokens / 2048) + 2
