"""Tests for the distributed PPM and unigram models against pure-Python references."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from frostline.llm.corpus import load
from frostline.llm.ppm import PpmModel, language_model_scores, train_ppm
from frostline.llm.scoring import score_documents
from frostline.llm.unigram import train_unigram
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents


def contexts_and_symbols(text, order):
    padded = (*[256] * order, *(text or "").encode().lower(), 256)
    return [(padded[n - order : n], padded[n]) for n in range(order, len(padded))]


def train_reference_ppm(train_texts, order):
    trie = defaultdict(Counter)
    for text in train_texts:
        for context, symbol in contexts_and_symbols(text, order):
            for start in range(order + 1):
                trie[context[start:]][symbol] += 1

    def probability(context, symbol):
        escape_prob, excluded = 1, set()
        for start in range(order + 1):
            counts = {
                s: n for s, n in trie[context[start:]].items() if s not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
                excluded.update(counts)
        return escape_prob / (257 - len(excluded))

    return lambda text: sum(
        math.log10(probability(*e)) for e in contexts_and_symbols(text, order)
    )


def train_reference_unigram(train_texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def score_text(text):
        token_counts = [counts[token] for token in tokenize(text)]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((n + 0.1) / smoothed_total) for n in token_counts),
        )

    return counts.total(), score_text


@pytest.mark.parametrize(
    ("order", "frequent_events"), [(0, 9), (1, 0), (4, 40), (6, 10**6)]
)
def test_edge_case_scores_match_reference_for_any_broadcast_size(
    spark, order, frequent_events
):
    rows = EDGE_CASE_ROWS if order == 4 else EDGE_CASE_ROWS[:-2]
    train_rows = EDGE_CASE_ROWS[:15]
    train_docs = documents(spark, train_rows)
    ppm = PpmModel(train_ppm(train_docs, order).counts, order, task_events=300)
    docs = documents(spark, rows).withColumn("by_byte", lit("replaced"))
    models = {"by_byte": ppm, "by_word": train_unigram(train_docs)}
    scored = score_documents(
        docs.withColumn("copy", col("text")), models, frequent_events
    )
    assert scored.columns == ["doc_id", *CONFLICTING_COLUMNS, "copy", *models]
    results = scored.collect()
    assert Counter((row.doc_id, row.copy) for row in results) == Counter(rows)
    train_texts = [text for _, text in train_rows]
    score_ppm, (_, score_unigram) = train_reference_ppm(
        train_texts, order
    ), train_reference_unigram(train_texts)
    for row in results:
        assert row.by_byte.n_events == len((row.copy or "").encode()) + 1
        assert row.by_byte.log10p == pytest.approx(score_ppm(row.copy), rel=1e-9)
        assert tuple(row.by_word) == pytest.approx(score_unigram(row.copy), rel=1e-9)


@pytest.mark.parametrize("context", [b"aga", b"zga", b"zza", b"\1\1\1"])
def test_next_symbol_probabilities_sum_to_one(spark, context):
    model = train_ppm(documents(spark, EDGE_CASE_ROWS[:15]), order=3)
    first_event = sum(
        symbol << 9 * position for position, symbol in enumerate(reversed(context), 1)
    )
    results = model.probabilities(
        spark.range(first_event, first_event + 257).toDF("event")
    ).collect()
    assert sum(10**row.log10p for row in results) == pytest.approx(1)


def test_untrained_model_has_uniform_distribution(spark):
    models = {"model": train_ppm(documents(spark, []))}
    scored = score_documents(documents(spark, [(1, "abc")]), models).first()
    assert tuple(scored.model) == pytest.approx((4, 0, -4 * math.log10(257)))


def test_sample_corpus_scores_match_reference(spark, small_dir):
    texts = {row.doc_id: row.text for row in load(spark, small_dir).collect()}
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [texts[doc_id] for doc_id in texts.keys() - held_out]
    score_ppm, (train_token_count, score_unigram) = train_reference_ppm(
        train_texts, 4
    ), train_reference_unigram(train_texts)
    results = language_model_scores(spark, small_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        text = texts[row.doc_id]
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            train_token_count,
        )
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            score_unigram(text), rel=1e-9
        )
        assert row.score == pytest.approx(score_ppm(text), rel=1e-9)
