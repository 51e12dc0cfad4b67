"""Tests that each pipeline stage removes the expected data and leaves the rest unchanged."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from frostline.llm.corpus import load
from frostline.llm.packing import tokenize_and_split
from frostline.llm.scratch import store
from tests.comparing import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

BOILERPLATE = f"<{generate_text(20, 60)}>"
QUESTION = generate_text(21, 15)
TEXTS = {
    1: generate_text(1, 200),
    2: "1234 5678",
    3: None,
    4: generate_text(1, 200).replace(" ", "\n"),
    5: f"{generate_text(5, 200)}5{BOILERPLATE}",
    6: f"{generate_text(6, 200)}6{BOILERPLATE}",
    7: BOILERPLATE,
    8: f"{generate_text(8, 100)} {QUESTION} {generate_text(9, 100)}",
    9: generate_text(22, 12),
}


def test_documents_are_filtered_at_expected_stage(spark, corpus_with):
    rows = [(doc_id, text, "xx") for doc_id, text in TEXTS.items()]
    data_dir = corpus_with(documents=rows, benchmark=[(1, QUESTION), (2, TEXTS[9])])
    docs, ids_by_stage = load(spark, data_dir), []
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir), name).rows
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert ids_by_stage == [
        [1, 4, 5, 6, 7, 8, 9],
        [1, 5, 6, 7, 8, 9],
        [1, 5, 6, 8, 9],
        [1, 5, 6, 8],
    ]
    cleaned_texts = {
        6: f"{generate_text(6, 200)}6",
        8: f"{generate_text(8, 100)}  {generate_text(9, 100)}",
    }
    assert dict(collect_sorted_rows(docs, "doc_id", "text")) == {
        1: TEXTS[1],
        5: TEXTS[5],
        **cleaned_texts,
    }
    columns = "doc_id", "piece", "ids"
    assert collect_sorted_rows(run(spark, data_dir), *columns) == collect_sorted_rows(
        tokenize_and_split(docs), *columns
    )


@pytest.mark.parametrize(
    ("name", "cut_id"), [("suffix_array_dedup", 6), ("benchmark_decontamination", 8)]
)
def test_n_chars_is_recomputed_only_for_modified_text(spark, corpus_with, name, cut_id):
    rows = [(doc_id, TEXTS[doc_id], -1) for doc_id in (3, 5, 6, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    result_df = dict(STAGES)[name](spark, docs, corpus_with(benchmark=[(1, QUESTION)]))
    results = result_df.collect()
    assert result_df.dtypes == docs.dtypes and len(results) == len(rows)
    assert all(
        row.n_chars == (len(row.text) if row.doc_id == cut_id else -1)
        for row in results
    )


@pytest.mark.parametrize(
    ("name", "null_texts", "rows_of_id_20"),
    [
        ("language_id", 0, 3),
        ("simhash_near_dedup", 1, 2),
        ("suffix_array_dedup", 2, 3),
        ("benchmark_decontamination", 2, 3),
    ],
)
def test_stage_handles_edge_cases_and_preserves_columns(
    spark, odd_corpus, name, null_texts, rows_of_id_20
):
    result_columns = (
        "lang",
        "score",
        "n_removed",
        "discard",
        "fingerprint",
        "kept_text",
    )
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(result_columns, lit("own"))
    )
    result_df = dict(STAGES)[name](spark, docs, odd_corpus)
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes
    assert {tuple(row)[2:] for row in rows} == {tuple(docs.first())[2:]}
    assert sum(row.text is None for row in rows) == null_texts
    assert sum(row.doc_id == 20 for row in rows) == rows_of_id_20


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_task_retries_do_not_change_results(spark, small_dir, name, stage):
    def fail_first_attempts(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    docs = load(spark, small_dir)
    flaky_docs = docs.mapInArrow(fail_first_attempts, docs.schema)
    assert collect_sorted_rows(
        stage(spark, flaky_docs, small_dir)
    ) == collect_sorted_rows(stage(spark, docs, small_dir))


def test_packing_handles_edge_cases(spark, odd_corpus):
    first_chunks = STAGES[-1][1](
        spark, documents(spark, EDGE_CASE_ROWS), odd_corpus
    ).filter("piece = 0")
    assert Counter(row.doc_id for row in first_chunks.collect()) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )


def test_empty_corpus_produces_no_sequences(spark, corpus_with):
    assert run(spark, corpus_with()).isEmpty()
