"""Word-level exact substring deduplication across documents, using suffix automata.

The corpus is matched against itself. Matching every document against every shard would be
quadratic, so the work is routed by anchor: a window's *leader* is the earliest document with the
same anchor. Leader passages are hash-partitioned into reference shards, a suffix automaton is built
per shard, and later passages are streamed through their leader's shard for matching statistics.

To handle skew, the automata of the hottest shards are broadcast, up to a fixed word budget, so even
a passage repeated in a third of the corpus is matched without a shuffle. The remaining shards are
cogrouped with their passages.

A window missing from its leader may still be duplicated among later documents. Such windows are
reprocessed, anchored on all their words, until none remain. Hashes are only used for routing; every
removal is based on an exact match of the words.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    desc,
    explode,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from frostline.llm.anchors import find_anchor_runs
from frostline.llm.arrays import bounds_from_sizes, chunk_slices
from frostline.llm.automaton import Automaton, build_automaton, matching_statistics
from frostline.llm.corpus import (
    DOC_KEY,
    select_keyed_text,
    load,
    rowwise_arrow_udf,
    utf8_bytes,
    join_doc_results,
)
from frostline.llm.scratch import (
    ScratchTable,
    hash_partition_id,
    num_partitions_for,
    store,
    total,
)
from frostline.llm.spans import (
    SPANS_TYPE,
    as_pairs,
    collect_spans_by_document,
    merge_spans,
    split_around_spans,
    total_span_length,
)
from frostline.llm.words import remove_word_spans

_CHUNK_BYTES = 2**20
_MAX_BROADCAST_SHARDS = 64
# Approximate cap on words streamed per task, as a multiple of the shard size. Hotter shards are
# replicated across several tasks.
_STREAMED_PER_SHARD_WORD = 8

# A passage is a slice of a document's ``text`` beginning at word offset ``start``.
_PASSAGE_KEY = (*DOC_KEY, "start")
_PASSAGE_KEY_FIELDS = {"doc": pa.int64(), "version": pa.int64(), "start": pa.int32()}
_RUNS_SCHEMA = pa.schema(
    {
        **_PASSAGE_KEY_FIELDS,
        "first": pa.int32(),
        "count": pa.int32(),
        "anchor": pa.int64(),
    }
)
_ROUTED_SCHEMA = pa.schema(
    {
        **_PASSAGE_KEY_FIELDS,
        "leader": pa.int64(),
        "words": pa.int32(),
        "text": pa.binary(),
    }
)
# The word span from ``start`` to ``stop`` is either matched (null ``text``) or still unresolved.
_OUTCOMES_SCHEMA = pa.schema(
    {**_PASSAGE_KEY_FIELDS, "stop": pa.int32(), "text": pa.binary()}
)
_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
)


def remove_repeated_words(
    docs: DataFrame,
    window: int = 50,
    keep_spacing: bool = True,
    shard_words: int = 20_000,
    broadcast_words: int = 200_000,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in an earlier document.

    Words are split on ASCII whitespace and compared without normalization. Matching uses the
    original input, and repeats within a document are kept. Adds ``n_words``, ``n_removed``, the
    maximal ``removed_spans`` as word offsets, and ``kept_text``, whose words are joined by single
    spaces unless ``keep_spacing`` is set. ``shard_words`` and ``broadcast_words`` limit memory use
    and do not affect the result.

    Null and empty texts have no words. Null ids sort last, and rows sharing an id are not
    deduplicated against each other. All rows are returned; conflicting columns are overwritten.
    """
    if window < 1:
        raise ValueError("window must be positive")
    passages = select_keyed_text(docs).withColumn("start", lit(0))
    gram = (window + 1) // 2
    matched = []
    with ExitStack() as stack:
        while not matched or not passages.isEmpty():
            with _route_passages(passages, window, gram) as routed:
                table = _match_passages(routed, window, shard_words, broadcast_words)
            outcomes = stack.enter_context(table)
            matched.append(outcomes.where(col("text").isNull()))
            passages, gram = (
                outcomes.where(col("text").isNotNull()).drop("stop"),
                window,
            )
        removed_spans = store(
            collect_spans_by_document(reduce(DataFrame.union, matched)), "word-spans"
        ).rows
    remove_udf = rowwise_arrow_udf(partial(_remove_spans, keep_spacing), _RESULT_SCHEMA)
    return join_doc_results(
        docs, removed_spans, lambda found: remove_udf(utf8_bytes(), found["spans"])
    )


def _route_passages(passages: DataFrame, window: int, gram: int) -> ScratchTable:
    """Extract passage segments whose anchors occur in multiple documents, with their ``leader``."""
    anchor_runs = passages.mapInArrow(
        partial(_find_runs, window, gram), from_arrow_schema(_RUNS_SCHEMA)
    )
    with store(anchor_runs, "anchors") as runs:
        doc_ranges = runs.groupBy("anchor").agg(
            F.min("doc").alias("leader"), F.max("doc").alias("last")
        )
        with store(
            doc_ranges.where("leader < last").drop("last"), "leaders"
        ) as leaders:
            sorted_runs = sort_array(collect_set(struct("first", "count", "leader")))
            passage_runs = (
                runs.join(leaders, "anchor")
                .groupBy(*_PASSAGE_KEY)
                .agg(sorted_runs.alias("runs"))
            )
            routed = passages.join(passage_runs, list(_PASSAGE_KEY)).mapInArrow(
                partial(_split_by_leader, window), from_arrow_schema(_ROUTED_SCHEMA)
            )
            return store(routed, "routed-passages")


def _match_passages(
    routed: DataFrame, window: int, shard_words: int, broadcast_words: int
) -> ScratchTable:
    """Match each non-leader passage against the automaton of its leader's shard."""
    is_leader = col("doc") == col("leader")
    schema = from_arrow_schema(_OUTCOMES_SCHEMA)
    num_shards = num_partitions_for(
        total(routed.where(is_leader), "words"), shard_words
    )
    routed = routed.withColumn("shard", hash_partition_id(num_shards, "leader"))
    reference = routed.where(is_leader).select("shard", "text")
    later = routed.where(~is_leader)
    shard_stats = routed.groupBy("shard").agg(
        F.sum(when(is_leader, col("words"))).alias("size"),
        F.sum(when(~is_leader, col("words"))).alias("load"),
    )
    is_broadcast = col("shard").isin(
        _select_broadcast_shards(shard_stats, broadcast_words)
    )

    broadcast_shards = reference.where(is_broadcast).groupBy("shard")
    serialized = broadcast_shards.applyInArrow(
        _serialize_automaton, "shard long, automaton binary"
    )
    automata = routed.sparkSession.sparkContext.broadcast(dict(serialized.collect()))
    broadcast_outcomes = later.where(is_broadcast).mapInArrow(
        partial(_match_broadcast_shards, automata, window), schema
    )

    num_salts = ceil(col("load") / (_STREAMED_PER_SHARD_WORD * shard_words))
    salt_counts = shard_stats.where(~is_broadcast).select(
        "shard", num_salts.alias("lanes")
    )
    with store(salt_counts, "lanes") as salt_counts:
        all_salts = explode(sequence(lit(0), col("lanes") - 1))
        replicated = reference.join(salt_counts, "shard").withColumn("lane", all_salts)
        salted = later.join(salt_counts, "shard").withColumn(
            "lane", hash_partition_id(col("lanes"), *_PASSAGE_KEY)
        )
        # Both sides derive from the same table, so re-alias one to avoid ambiguous columns.
        replicated = replicated.toDF(*replicated.columns)
        cogrouped = replicated.groupBy("shard", "lane").cogroup(
            salted.groupBy("shard", "lane")
        )
        shuffle_outcomes = cogrouped.applyInArrow(
            partial(_build_and_match, window), schema
        )
        outcomes = store(broadcast_outcomes.union(shuffle_outcomes), "matches")
    automata.destroy()
    return outcomes


def _select_broadcast_shards(shard_stats: DataFrame, word_budget: int) -> list[int]:
    """Greedily select the highest-load shards that fit within ``word_budget``."""
    selected = []
    for shard, size, _ in shard_stats.orderBy(desc("load"), "shard").take(
        _MAX_BROADCAST_SHARDS
    ):
        if size <= word_budget:
            selected.append(shard)
            word_budget -= size
    return selected


def _find_runs(
    window: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        b[rows] for b in batches for rows in chunk_slices(b["text"], _CHUNK_BYTES)
    ):
        texts = chunk["text"].to_pylist()
        word_hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ]
        runs = find_anchor_runs(
            np.concatenate(word_hashes),
            bounds_from_sizes(list(map(len, word_hashes))),
            window,
            gram,
        )
        key_columns = chunk.select(_PASSAGE_KEY).take(runs.row).columns
        run_columns = [
            runs.start,
            runs.count.astype(np.int32),
            runs.anchor.view(np.int64),
        ]
        yield pa.record_batch([*key_columns, *run_columns], schema=_RUNS_SCHEMA)


def _split_by_leader(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        b[rows] for b in batches for rows in chunk_slices(b["text"], _CHUNK_BYTES)
    ):
        routed = []
        for row in chunk.to_pylist():
            words = row["text"].split()
            runs_by_leader = defaultdict(list)
            for run in row["runs"]:
                runs_by_leader[run["leader"]].append(
                    (run["first"], run["first"] + run["count"])
                )
            for leader, runs in runs_by_leader.items():
                for start, stop in merge_spans(runs):
                    passage = words[start : stop + window - 1]
                    passage_key = row["doc"], row["version"], row["start"] + start
                    routed.append(
                        (*passage_key, leader, len(passage), b" ".join(passage))
                    )
        yield pa.RecordBatch.from_struct_array(
            pa.array(routed, pa.struct(_ROUTED_SCHEMA))
        )


def _build_shard_automaton(reference: pa.Table) -> Automaton:
    return build_automaton(text.split() for text in reference["text"].to_pylist())


def _serialize_automaton(reference: pa.Table) -> pa.Table:
    automaton = pickle.dumps(_build_shard_automaton(reference))
    return pa.table({"shard": reference["shard"][:1], "automaton": [automaton]})


def _match_broadcast_shards(
    pickled: Broadcast, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    automata = {shard: pickle.loads(data) for shard, data in pickled.value.items()}
    for chunk in (
        b[rows] for b in batches for rows in chunk_slices(b["text"], _CHUNK_BYTES)
    ):
        yield _match_batch(automata, window, chunk)


def _build_and_match(window: int, reference: pa.Table, later: pa.Table) -> pa.Table:
    automata = {reference["shard"][0].as_py(): _build_shard_automaton(reference)}
    return pa.table(_match_batch(automata, window, later))


def _match_batch(
    automata: Mapping[int, Automaton], window: int, later: pa.Table | pa.RecordBatch
) -> pa.RecordBatch:
    outcomes = []
    for row in later.to_pylist():
        words, doc_key, offset = (
            row["text"].split(),
            (row["doc"], row["version"]),
            row["start"],
        )
        statistics = matching_statistics(automata[row["shard"]], words, window)
        longest_matches = {stop - length: stop for stop, length, _ in statistics}
        outcomes += [
            (*doc_key, offset + start, offset + stop, None)
            for start, stop in longest_matches.items()
        ]
        matched_windows = merge_spans(
            (start, stop - window + 1) for start, stop in longest_matches.items()
        )
        for gap in filter(
            None, split_around_spans(range(len(words) - window + 1), matched_windows)
        ):
            start, stop = gap.start, gap.stop + window - 1
            outcomes.append(
                (*doc_key, offset + start, offset + stop, b" ".join(words[start:stop]))
            )
    return pa.RecordBatch.from_struct_array(
        pa.array(outcomes, pa.struct(_OUTCOMES_SCHEMA))
    )


def _remove_spans(keep_spacing: bool, text: bytes, found: list[dict] | None) -> tuple:
    words = text.split()
    spans = merge_spans(as_pairs(found))
    if keep_spacing:
        kept_text = remove_word_spans(text, spans)
    else:
        kept_text = b" ".join(
            b" ".join(run) for run in split_around_spans(words, spans) if run
        )
    return (
        len(words),
        total_span_length(spans),
        spans,
        kept_text.decode(errors="replace"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word sequences; return word counts and a hash of each document's kept text."""
    deduplicated = remove_repeated_words(load(spark, data_dir), keep_spacing=False)
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)
