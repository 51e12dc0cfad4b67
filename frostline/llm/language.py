"""Identify the languages in a document and estimate their proportions.

Each language is modelled as a distribution over hashed byte n-grams, and each document as a mixture
of languages. Expectation-maximisation estimates the mixture weights, and a language is added only
if it improves the log-likelihood by more than a penalty (based on Lui, Lau and Baldwin, "Automatic
detection and language identification of multilingual documents", 2014).
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from frostline.llm.arrays import chunk_slices
from frostline.llm.corpus import (
    is_held_out,
    load,
    rowwise_arrow_udf,
    utf8_bytes,
    with_struct_fields,
)
from frostline.llm.words import ALPHABETIC

UNDETERMINED = "und"

_GRAM_BYTES = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 8 * 2**20
# Limits the size of the broadcast model, which takes four bytes per language and hash slot.
_MAX_MODEL_CELLS = 2**25
# Interpolation weight of the mean over all languages. Limits the impact of a single outlier n-gram.
_SMOOTHING = 0.01
_MAX_ITERATIONS = 50
_SHARE_TOLERANCE = 1e-3

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


class LanguageModel(NamedTuple):
    """N-gram likelihoods by hash slot and language, relative to the mean over all languages."""

    languages: list[str]
    log_priors: np.ndarray
    likelihoods: np.ndarray


def train_language_model(docs: DataFrame, slot_bits: int = 17) -> LanguageModel:
    """Train a model by counting ``text`` n-grams per ``lang`` in ``2**slot_bits`` hash slots.

    Texts are not truncated. Rows with a null ``lang`` are ignored, and rows are not deduplicated.
    The default ``slot_bits`` supports 256 languages; each bit removed doubles that limit.
    """
    labelled = docs.select(
        col("lang").cast("string"), utf8_bytes().alias("text")
    ).dropna()
    max_languages = _MAX_MODEL_CELLS >> slot_bits
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {slot_bits} slot_bits"
        )
    partial_counts = labelled.mapInArrow(
        partial(_count, slot_bits), "lang string, slot long, n long"
    )
    ngram_counts = (
        partial_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    )

    probs = np.zeros((2**slot_bits, len(doc_counts)), np.float32)
    lang_indices = pc.index_in(
        ngram_counts["lang"], pa.array(doc_counts, ngram_counts["lang"].type)
    )
    probs[ngram_counts["slot"].to_numpy(), lang_indices.to_numpy()] = ngram_counts[
        "n"
    ].to_numpy()
    probs /= np.maximum(probs.sum(axis=0, dtype=np.float64), 1)
    mean = probs.sum(axis=1, keepdims=True) / max(len(doc_counts), 1)
    ratios = np.divide(probs, mean, out=np.ones_like(probs), where=mean > 0)
    log_priors = np.log(np.fromiter(doc_counts.values(), float))
    return LanguageModel(
        list(doc_counts), log_priors, ratios * (1 - _SMOOTHING) + _SMOOTHING
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 0.02
) -> DataFrame:
    """Add a ``languages`` column with each text's languages and their shares, largest first.

    ``lang_pred`` and ``score`` are the top language and its share. Ties are broken by the higher
    training document count, then by name. Each additional language must improve the log-likelihood
    by ``penalty`` nats per n-gram on top of the Bayesian information criterion (BIC) penalty.
    Predictions use only the text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. All rows are preserved, and existing columns with the same names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return with_struct_fields(
        docs,
        rowwise_arrow_udf(
            partial(_identify_text, broadcast_model, penalty), _RESULT_SCHEMA
        )(utf8_bytes()),
    )


def _hash_ngrams(text: bytes, slot_bits: int) -> np.ndarray:
    """Return the hash slot of each byte n-gram, after joining and padding the words with spaces."""
    normalised = b"  %b " % b" ".join(text.translate(ALPHABETIC).split())
    ngrams = np.ndarray(len(normalised) - _GRAM_BYTES + 1, "<u4", normalised, strides=1)
    return (ngrams * _HASH_MULTIPLIER) >> np.uint32(32 - slot_bits)


def _count(
    slot_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        b[rows] for b in batches for rows in chunk_slices(b["text"], _CHUNK_BYTES)
    ):
        slots_by_lang = defaultdict(list)
        for row in chunk.to_pylist():
            slots_by_lang[row["lang"]].append(_hash_ngrams(row["text"], slot_bits))
        for lang, slot_arrays in slots_by_lang.items():
            slots, counts = np.unique(np.concatenate(slot_arrays), return_counts=True)
            columns = [pa.repeat(lang, len(slots)), slots.astype(np.int64), counts]
            yield pa.record_batch(columns, ["lang", "slot", "n"])


def _identify_text(shared: Broadcast, penalty: float, text: bytes) -> tuple:
    languages, log_priors, table = shared.value
    if not languages or not any(map(str.isalpha, text.decode(errors="replace"))):
        return UNDETERMINED, 0.0, []
    slots, counts = np.unique(
        _hash_ngrams(text, len(table).bit_length() - 1), return_counts=True
    )
    num_ngrams = int(counts.sum())
    likelihoods = table.take(slots, axis=0)
    weights = (counts / num_ngrams).astype(np.float32)
    # Each byte occurs in _GRAM_BYTES n-grams, so scale the BIC term (log(n) / 2 per parameter) too.
    min_gain = penalty + _GRAM_BYTES * math.log(num_ngrams + 1) / (2 * num_ngrams)

    monolingual_loglik = weights @ np.log(likelihoods)
    selected = [int(np.argmax(monolingual_loglik + log_priors / num_ngrams))]
    shares, loglik = np.ones(1), monolingual_loglik[selected[0]]
    all_shares = _estimate_shares(likelihoods, weights)
    for candidate in np.argsort(-all_shares, kind="stable").tolist():
        if candidate not in selected and all_shares[candidate] > _SHARE_TOLERANCE:
            trial_likelihoods = likelihoods[:, [*selected, candidate]]
            trial_shares = _estimate_shares(trial_likelihoods, weights)
            if (
                trial_loglik := weights @ np.log(trial_likelihoods @ trial_shares)
            ) - loglik > min_gain:
                selected, shares, loglik = (
                    [*selected, candidate],
                    trial_shares.astype(float),
                    trial_loglik,
                )
    shares = shares / shares.sum()
    mixture = [
        (languages[selected[i]], shares[i]) for i in np.argsort(-shares, kind="stable")
    ]
    return *mixture[0], mixture


def _estimate_shares(likelihoods: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Estimate each language's share of the n-grams by expectation-maximisation."""
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1], np.float32)
    for _ in range(_MAX_ITERATIONS):
        prev_shares = shares
        shares = shares * ((weights / (likelihoods @ shares)) @ likelihoods)
        if abs(shares - prev_shares).max() < _SHARE_TOLERANCE:
            break
    return shares


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's primary language and its share, training on an 80% split."""
    docs = load(spark, data_dir).withColumn("held_out", is_held_out(5))
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~col("held_out")))
    )
    num_languages = size("languages").cast("long").alias("n_languages")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", num_languages)
