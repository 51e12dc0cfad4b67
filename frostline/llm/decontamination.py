"""Detect and remove benchmark passages from training documents.

The normalized benchmark items are indexed in a generalized suffix automaton, which is broadcast.
Each document is scanned against it once, without shuffling the documents. A benchmark too large for
one automaton is split into shards of a fixed word count, at the cost of one scan per shard.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    flatten,
    inline,
    sha2,
    size,
)

from frostline.llm.automaton import build_automaton, matching_statistics
from frostline.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    load,
    rowwise_arrow_udf,
    utf8_bytes,
    with_struct_fields,
    join_doc_results,
)
from frostline.llm.scratch import store
from frostline.llm.spans import (
    SPANS_TYPE,
    Span,
    as_pairs,
    merge_spans,
    total_span_length,
)
from frostline.llm.words import ALPHANUMERIC, remove_word_spans

_HITS_SCHEMA = f"spans {SPANS_TYPE}, items array<string>"
_RESULT_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>, "
    "kept_text string, discard boolean"
)

# A benchmark item, or one chunk of a long item: (item id, window length, words).
_ItemChunk = tuple[str | None, int, list[bytes]]


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    item_coverage: float = 1.0,
    document_coverage: float = 0.5,
    shard_words: int = 200_000,
) -> DataFrame:
    """Remove word sequences that match a benchmark item and meet a length or coverage threshold.

    A match must span at least ``window`` words or the fraction ``item_coverage`` of the item's
    words, whichever is fewer. Words are runs of letters, digits and non-ASCII characters, with A-Z
    lowercased. ``benchmark`` must have ``item_id`` and ``text`` columns.

    Adds ``n_words``, ``n_hit``, the merged ``hit_spans`` as word offsets, the distinct ``item_ids``
    sorted as strings, ``kept_text``, and ``discard``, which is true if the fraction of matched
    words exceeds ``document_coverage``.

    Null and empty texts in either input have no words. Items sharing an id count as one; items with
    a null id still match but are omitted from ``item_ids``. Every document row is returned
    regardless of its id, even if the benchmark is empty. Conflicting columns are overwritten.
    """
    if not (0 < window <= shard_words and item_coverage > 0):
        raise ValueError(
            "window and item_coverage must be positive, and a window must fit a shard"
        )
    sc = docs.sparkSession.sparkContext
    shards = _build_shards(
        _chunk_items(benchmark, window, min(item_coverage, 1), shard_words), shard_words
    )
    shard = sc.broadcast(_build_index(next(shards)))
    earlier_hits = []
    for chunks in shards:
        hits = rowwise_arrow_udf(partial(_find_hits_in_text, shard), _HITS_SCHEMA)(
            utf8_bytes()
        )
        shard_hits = docs.select(*doc_key_columns(), inline(array(hits))).filter(
            size("spans") > 0
        )
        earlier_hits.append(store(shard_hits, "benchmark-hits").rows)
        shard.destroy()
        shard = sc.broadcast(_build_index(chunks))
    clean_udf = rowwise_arrow_udf(
        partial(_decontaminate_text, shard, document_coverage), _RESULT_SCHEMA
    )
    if not earlier_hits:
        return with_struct_fields(docs, clean_udf(utf8_bytes()))
    agg_exprs = [flatten(collect_set(name)).alias(name) for name in ("spans", "items")]
    hits_by_doc = (
        reduce(DataFrame.union, earlier_hits).groupBy(*DOC_KEY).agg(*agg_exprs)
    )
    return join_doc_results(
        docs,
        hits_by_doc,
        lambda hit: clean_udf(utf8_bytes(), hit["spans"], hit["items"]),
    )


def _chunk_items(
    benchmark: DataFrame, window: int, coverage: float, max_words: int
) -> Iterator[_ItemChunk]:
    """Tokenize items, splitting long ones into overlapping chunks so no window is missed."""
    items = benchmark.select(col("item_id").cast("string"), utf8_bytes())
    for item_id, text in items.toLocalIterator():
        if words := bytes(text).translate(ALPHANUMERIC).split():
            length = min(window, math.ceil(coverage * len(words)))
            for start in range(0, len(words) - length + 1, max_words - length + 1):
                yield item_id, length, words[start : start + max_words]


def _build_shards(
    chunks: Iterator[_ItemChunk], max_words: int
) -> Iterator[list[_ItemChunk]]:
    """Group chunks into shards of at most ``max_words``. Yields at least one, possibly empty."""
    shard, word_count = [], 0
    for item_id, length, words in chunks:
        if word_count + len(words) > max_words:
            yield shard
            shard, word_count = [], 0
        shard.append((item_id, length, words))
        word_count += len(words)
    yield shard


def _build_index(chunks: list[_ItemChunk]) -> tuple:
    """Return the automaton, the windows that can end in each state, and the minimum window length.

    Each window is represented by its length and the ids of the items that contain it.
    """
    automaton = _, links, lengths = build_automaton(words for _, _, words in chunks)
    ids_by_state = defaultdict(lambda: defaultdict(set))
    for item_id, length, words in chunks:
        for _, _, state in matching_statistics(
            automaton, words, length, longest=length
        ):
            ids_by_state[state][length].add(item_id)
    windows = [()] * len(links)
    for state in sorted(range(1, len(links)), key=lengths.__getitem__):
        state_windows = (
            (length, frozenset(ids - {None}))
            for length, ids in ids_by_state.pop(state, {}).items()
        )
        windows[state] = (*windows[links[state]], *state_windows)
    return automaton, windows, min((length for _, length, _ in chunks), default=1)


def _find_hits(shard: Broadcast, words: list[bytes]) -> tuple[list[Span], list[str]]:
    automaton, windows, min_length = shard.value
    spans, item_id_sets = [], set()
    for stop, match_length, state in matching_statistics(automaton, words, min_length):
        for length, item_ids in windows[state]:
            if length <= match_length:
                spans.append((stop - length, stop))
                item_id_sets.add(item_ids)
    return merge_spans(spans), sorted(set().union(*item_id_sets))


def _find_hits_in_text(shard: Broadcast, text: bytes) -> tuple[list[Span], list[str]]:
    return _find_hits(shard, text.translate(ALPHANUMERIC).split())


def _decontaminate_text(
    shard: Broadcast,
    coverage: float,
    text: bytes,
    earlier_spans: list[dict] | None = None,
    earlier_items: list[str] | None = None,
) -> tuple:
    """Scan a text against the last shard, merge in earlier shards' hits, and remove all matches."""
    words = text.translate(ALPHANUMERIC).split()
    spans, item_ids = _find_hits(shard, words)
    spans = merge_spans(spans + as_pairs(earlier_spans))
    item_ids = sorted({*item_ids, *(earlier_items or ())})
    kept_text = remove_word_spans(text, spans, ALPHANUMERIC).decode(errors="replace")
    return (
        len(words),
        total_span_length(spans),
        spans,
        item_ids,
        kept_text,
        total_span_length(spans) > coverage * len(words),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark, in matched words and items."""
    return decontaminate(
        load(spark, data_dir), load(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
