"""Tests for language identification on held-out, mixed-language and edge-case documents."""

import pytest
from pyspark.sql.functions import col, lit

from frostline.llm.corpus import load
from frostline.llm.language import (
    document_languages,
    identify_languages,
    train_language_model,
)
from tests.llm.samples import EDGE_CASE_ROWS, align_results_to_input, documents


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return train_language_model(load(spark, medium_dir).filter("doc_id >= 100"))


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions_df = document_languages(spark, medium_dir).join(
        load(spark, medium_dir), "doc_id"
    )
    held_out = predictions_df.filter("held_out").collect()
    assert len(held_out) > 150
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out)


def test_excludes_held_out_labels_from_training(spark, corpus_with):
    rows = [(n, "some words", f"own-{n}") for n in range(30)]
    predictions = document_languages(spark, corpus_with(documents=rows)).collect()
    training_labels = {f"own-{row.doc_id}" for row in predictions if not row.held_out}
    assert len(training_labels) < 30
    assert {row.lang_pred for row in predictions} == {min(training_labels)}


def test_estimates_language_proportions_in_mixed_text(spark, medium_dir, model):
    held_out = (
        load(spark, medium_dir).filter("doc_id < 100").orderBy("doc_id").collect()
    )
    texts = {
        lang: " ".join(r.text for r in held_out if r.lang == lang)
        for lang in model.languages
    }
    rows = [
        (1, texts["de"][:3000] + texts["en"][:1500] + texts["es"][:500]),
        (2, texts["fr"][:2000]),
    ]
    mixed, monolingual = align_results_to_input(
        identify_languages(documents(spark, rows), model), rows
    )
    assert dict(mixed.languages) == pytest.approx(
        {"de": 0.6, "en": 0.3, "es": 0.1}, abs=0.07
    )
    assert (mixed.lang_pred, mixed.score) == mixed.languages[0]
    assert monolingual.languages == [("fr", 1.0)]


def test_handles_edge_case_rows(spark, model):
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumn("score", lit("replaced"))
    for row in align_results_to_input(
        identify_languages(docs_df, model), EDGE_CASE_ROWS
    ):
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
            assert sum(share for _, share in row.languages) == pytest.approx(1)
        else:
            assert (row.lang_pred, row.score, row.languages) == ("und", 0, [])


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS[:5]).withColumn("lang", lit(None))
    results = align_results_to_input(
        identify_languages(docs_df, train_language_model(docs_df)), EDGE_CASE_ROWS[:5]
    )
    assert {row.lang_pred for row in results} == {"und"}


def test_rejects_model_too_large_to_broadcast(spark):
    docs_df = spark.range(257).select(
        col("id").alias("lang"), lit("text").alias("text")
    )
    with pytest.raises(ValueError, match="256 languages"):
        train_language_model(docs_df)
