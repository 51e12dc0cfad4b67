"""Tests for corpus queries on sample, edge-case and empty tables."""

import pytest

from frostline.llm.corpus import load
from frostline.llm.decontamination import benchmark_overlap
from frostline.llm.language import document_languages
from frostline.llm.licenses import license_mentions
from frostline.llm.neighbours import nearest_embeddings
from frostline.llm.packing import packed_sequences
from frostline.llm.ppm import language_model_scores
from frostline.llm.simhash import near_duplicate_groups
from frostline.llm.substring_dedup import repeated_passages
from frostline.llm.suffix_dedup import repeated_bytes
from frostline.plans.sql import get_equivalent_sql
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

QUERIES_WITH_SQL = [repeated_bytes, benchmark_overlap, repeated_passages]
QUERIES_WITHOUT_SQL = [
    language_model_scores,
    document_languages,
    license_mentions,
    packed_sequences,
    near_duplicate_groups,
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        query(spark, data_dir).toArrow(), run_sql(get_equivalent_sql(query), data_dir)
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_returns_one_row_per_edge_case_document(spark, odd_corpus, query):
    assert collect_sorted_rows(
        query(spark, odd_corpus), "doc_id"
    ) == collect_sorted_rows(load(spark, odd_corpus), "doc_id")


@pytest.mark.parametrize(
    "query", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL, nearest_embeddings]
)
def test_empty_tables_produce_no_rows(spark, corpus_with, query):
    assert query(spark, corpus_with()).collect() == []
