"""Byte-level PPM (prediction by partial matching) language model, pretrained on a corpus.

Each symbol is predicted from the longest context in which it was observed. Every longer context
contributes an escape probability, estimated with method C: the escape count equals the number of
distinct symbols in that context. Symbols that a longer context could have predicted are excluded
from shorter contexts (Cleary and Witten, 1984; Moffat, 1990).

The full context trie is never materialized on one machine. It is stored as a table of full-order
contexts and their next symbols, from which all lower-order counts are derived. The top two levels
are broadcast, and the subtrees below them are hash-partitioned across tasks. At the default order
a subtree has at most 257^3 leaves, regardless of corpus size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10, shiftright

from frostline.llm.arrays import flatten_binary, run_bounds
from frostline.llm.corpus import is_held_out, load
from frostline.llm.scoring import EventReader, count_events, score_documents
from frostline.llm.scratch import hash_partition_id, num_partitions_for
from frostline.llm.unigram import train_unigram

# The alphabet is 256 bytes plus a boundary symbol that ends a text and pads its initial contexts.
# An event packs a context and its next symbol into one integer, latest symbol in the lowest bits.
_BOUNDARY_SYMBOL = 256
_ALPHABET_SIZE = 257
_SYMBOL_BITS = 9
_MAX_ORDER = 6
_TOP_ORDERS = 2


@dataclass(frozen=True)
class PpmModel:
    """Next-symbol counts for each context of ``order`` symbols, with ASCII letters lowercased.

    To persist a model, write ``counts`` to a table and reconstruct the model from it.
    """

    counts: DataFrame
    order: int
    task_events: int = 2**18

    @property
    def read_events(self) -> EventReader:
        return partial(_read_events, self.order)

    def probabilities(self, events: DataFrame) -> DataFrame:
        truncated_event = col("event").bitwiseAND(_mask(_TOP_ORDERS)).alias("event")
        top_counts = (
            self.counts.groupBy(truncated_event).agg(F.sum("n").alias("n")).toArrow()
        )
        predict = partial(
            _predict, self.order, events.sparkSession.sparkContext.broadcast(top_counts)
        )
        subtree_key = shiftright("event", _SYMBOL_BITS).bitwiseAND(_mask(_TOP_ORDERS))
        partition_id = hash_partition_id(
            num_partitions_for(self.counts.count(), self.task_events), subtree_key
        )
        grouped_counts = self.counts.select(
            partition_id.alias("task"), "event", "n"
        ).groupBy("task")
        grouped_queries = events.select(
            partition_id.alias("task"), col("event").alias("asked")
        ).groupBy("task")
        schema = "event long, log10p double, known boolean"
        return grouped_counts.cogroup(grouped_queries).applyInArrow(predict, schema)


def train_ppm(docs: DataFrame, order: int = 4) -> PpmModel:
    """Train a PPM model on the full text of every document, for use with ``score_documents``.

    Null text is treated as empty and contributes only an end symbol. Duplicate rows are counted
    each time. An empty corpus yields a uniform distribution over all 257 symbols.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 0 to {_MAX_ORDER}")
    return PpmModel(count_events(docs, partial(_read_events, order), "long"), order)


class _KeyedSums:
    """Vectorized lookup of values summed by key. Missing keys return zero."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        starts = run_bounds(keys[order])[:-1]
        self.keys = keys[order[starts]]
        self.sums = np.add.reduceat(values[order], starts)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys)
        return np.append(self.sums, 0)[indices] * (
            np.append(self.keys, -1)[indices] == keys
        )


def _predict(order: int, top: Broadcast, leaves: pa.Table, asked: pa.Table) -> pa.Table:
    """Score the events in ``asked``, backing off from the longest context to the empty one."""

    def counts_at_depth(depth: int) -> _KeyedSums:
        counts = top.value if depth < _TOP_ORDERS else leaves
        return _KeyedSums(
            counts["event"].to_numpy() & _mask(depth + 1), counts["n"].to_numpy()
        )

    events = np.sort(asked["asked"].to_numpy())
    edge_counts = counts_at_depth(order)
    known = edge_counts[events] > 0
    log10p = np.zeros(len(events))
    pending = np.ones(len(events), bool)
    excluded_count = excluded_symbols = np.zeros(len(events), np.int64)
    for depth in range(order, -1, -1):
        ngrams = events & _mask(depth + 1)
        context = ngrams >> _SYMBOL_BITS
        nodes = edge_counts.keys >> _SYMBOL_BITS
        count = edge_counts[ngrams]
        num_symbols = _KeyedSums(nodes, np.ones_like(nodes))[context]
        escapes = np.where(
            num_symbols < _ALPHABET_SIZE, num_symbols - excluded_symbols, 0
        )
        mass = _KeyedSums(nodes, edge_counts.sums)[context] - excluded_count + escapes
        active = pending & (mass > 0)
        log10p[active] += np.log10(
            np.where(count > 0, count, escapes)[active] / mass[active]
        )
        pending &= count == 0
        # A shorter context contains all of this context's symbols, so exactly these are excluded.
        backoff_counts = counts_at_depth(depth - 1)
        excluded_count = _KeyedSums(
            nodes, backoff_counts[edge_counts.keys & _mask(depth)]
        )[context]
        excluded_symbols = num_symbols
        edge_counts = backoff_counts
    log10p[pending] -= np.log10(_ALPHABET_SIZE - excluded_symbols[pending])
    return pa.table({"event": events, "log10p": log10p, "known": known})


def _read_events(order: int, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, bounds = flatten_binary(texts)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8).astype(np.int16)
    # Pad each text with ``order`` leading boundary symbols and one trailing end symbol.
    boundary_positions = np.repeat(bounds, order + 1)[1 : len(texts) * (order + 1) + 1]
    symbols = np.insert(lowercased, boundary_positions, _BOUNDARY_SYMBOL)
    events = np.zeros(len(symbols) - order, np.int64)
    for offset in range(order + 1):
        events <<= _SYMBOL_BITS
        events |= symbols[offset : offset + len(events)]
    ends = bounds[1:-1] + np.arange(len(texts) - 1) * (order + 1)
    padding = np.add.outer(ends, np.arange(1, order + 1))
    return pa.array(np.delete(events, padding.ravel())), bounds + np.arange(len(bounds))


def _mask(num_symbols: int) -> int:
    return (1 << _SYMBOL_BITS * num_symbols) - 1


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document log10 probabilities from byte and word models trained on a 90% split."""
    docs = load(spark, data_dir).select(
        "doc_id", "text", is_held_out(10).alias("held_out")
    )
    train_docs = docs.filter(~col("held_out"))
    unigram = train_unigram(train_docs)
    return score_documents(
        docs, {"words": unigram, "bytes": train_ppm(train_docs)}
    ).select(
        "doc_id",
        "held_out",
        col("words.n_events").alias("n_tokens"),
        col("words.n_known").alias("n_known"),
        lit(unigram.tokens).cast("long").alias("train_tokens"),
        col("words.log10p").alias("base_score"),
        col("bytes.log10p").alias("score"),
        (col("bytes.log10p") / log10(lit(0.5))).alias("code_bits"),
    )
