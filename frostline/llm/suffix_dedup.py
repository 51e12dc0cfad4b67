"""Byte-level exact substring deduplication across documents, using suffix ranking.

Ranking every position would shuffle many times the corpus size, so two lossless reductions run
first. Windows whose anchor occurs in no other document cannot be duplicates and are filtered out.
The rest are split into pieces by content-defined chunking, and identical pieces are ranked only
once, which keeps large duplicate clusters cheap. ``prefix_doubling`` then compares the actual bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from frostline.llm.anchors import find_anchor_runs
from frostline.llm.arrays import (
    coverage_mask,
    flatten_binary,
    mixed,
    pack_by_key,
    chunk_slices,
    run_bounds,
    find_true_runs,
)
from frostline.llm.corpus import (
    DOC_KEY,
    select_keyed_text,
    load,
    rowwise_arrow_udf,
    utf8_bytes,
    join_doc_results,
)
from frostline.llm.prefix_doubling import find_duplicate_spans
from frostline.llm.scratch import group_round_robin, num_partitions_for, store, total
from frostline.llm.spans import (
    SPANS_TYPE,
    as_pairs,
    collect_spans_by_document,
    merge_spans,
    split_around_spans,
    total_span_length,
)

_CHUNK_BYTES = 4 * 2**20
_BOUNDARY_SCAN_BYTES = 2**18
_MEAN_PIECE_WINDOWS = 512
_MIN_PIECE_WINDOWS = 32
_MAX_PIECE_WINDOWS = 2**16
# Sentinel anchor for runs already identified as shared on the map side.
_KNOWN_SHARED = 0

_RUN_COLUMNS = {"doc": np.int64, "start": np.int32, "count": np.uint16}
_SHARED_RUNS_SCHEMA = "bucket long, doc binary, start binary, count binary"
_RUNS_SCHEMA = f"{_SHARED_RUNS_SCHEMA}, anchor binary"
_PIECES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(DOC_KEY, pa.int64()),
        "offset": pa.int32(),
        "likeness": pa.int64(),
        "content": pa.binary(),
    }
)
_RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    whole_characters: bool = False,
    block_bytes: int = 2**20,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in an earlier document.

    Matching uses the original input and never crosses document boundaries; repeats within a
    document are kept. Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` and the
    remaining ``kept_bytes``. With ``whole_characters``, spans are expanded to character boundaries
    so the output stays valid UTF-8. ``block_bytes`` is the number of positions a task sorts at once.

    Null and empty texts have no bytes. Null ids sort last, and rows sharing an id are not
    deduplicated against each other. All rows are returned; conflicting columns are overwritten.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = select_keyed_text(docs)
    with store(
        _find_shared_runs(texts, length, block_bytes), "shared-runs"
    ) as shared_runs:
        candidates = texts.join(shared_runs, "doc")
        raw_pieces = candidates.mapInArrow(
            partial(_split_into_pieces, length), from_arrow_schema(_PIECES_SCHEMA)
        )
        hashed_pieces = store(
            raw_pieces.withColumn("name", unhex(sha2("content", 256))), "pieces"
        )
    with hashed_pieces as pieces:
        removed_spans = store(
            collect_spans_by_document(
                _find_spans_to_remove(pieces, length, block_bytes)
            ),
            "byte-spans",
        ).rows
    remove_udf = rowwise_arrow_udf(
        partial(_remove_spans, whole_characters), _RESULT_SCHEMA
    )
    return join_doc_results(
        docs, removed_spans, lambda found: remove_udf(utf8_bytes(), found["spans"])
    )


def _find_spans_to_remove(
    pieces: DataFrame, length: int, block_bytes: int
) -> DataFrame:
    """Return the byte spans to remove from each document.

    In the earliest document containing a piece, only spans that duplicate other pieces are removed.
    In later documents, the whole piece is removed.
    """
    distinct_pieces = pieces.groupBy("name", "content").agg(
        F.min("doc").alias("owner"), F.min("likeness").alias("likeness")
    )
    duplicate_spans = find_duplicate_spans(distinct_pieces, length, block_bytes).rows
    full_span = array(
        struct(lit(0).alias("start"), octet_length("content").alias("stop"))
    )
    occurrences = pieces.select(*DOC_KEY, "offset", "name", full_span.alias("whole"))
    to_remove = when(col("doc") > col("owner"), col("whole")).otherwise(col("spans"))
    spans = occurrences.join(duplicate_spans, "name").select(
        *DOC_KEY, "offset", inline(to_remove)
    )
    return spans.withColumns(
        {bound: col(bound) + col("offset") for bound in ("start", "stop")}
    )


def _find_shared_runs(texts: DataFrame, length: int, bucket_size: int) -> DataFrame:
    """Return, per ``doc``, the packed runs of windows whose anchor occurs in another document."""
    gram = max(1, length * 2 // 3)
    estimated_anchors = total(texts, octet_length("text")) * 2 // (length - gram + 2)
    buckets = num_partitions_for(estimated_anchors, bucket_size)
    runs = texts.select("doc", "text").mapInArrow(
        partial(_bucket_runs, length, gram, buckets), _RUNS_SCHEMA
    )
    by_anchor = group_round_robin(runs, "bucket", buckets)
    shared_runs = by_anchor.applyInArrow(
        lambda bucket: _filter_shared_runs(buckets, bucket), _SHARED_RUNS_SCHEMA
    )
    by_doc = group_round_robin(shared_runs, "bucket", buckets)
    return by_doc.applyInArrow(
        _pack_runs_by_doc, "doc long, start binary, count binary"
    )


def _bucket_runs(
    length: int, gram: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket runs by anchor, or by document if the anchor is already shared within the chunk.

    A locally shared anchor sends only two marker rows to its own bucket, which avoids skew from
    hot anchors.
    """
    for chunk in (
        b[rows] for b in batches for rows in chunk_slices(b["text"], _CHUNK_BYTES)
    ):
        row, start, count, anchor = find_anchor_runs(
            *flatten_binary(chunk["text"]), length, gram
        )
        doc = chunk["doc"].to_numpy()[row]
        is_shared = _is_shared_anchor(anchor, doc)
        markers = np.repeat(np.unique(anchor[is_shared]), 2)
        yield _pack_by_bucket(
            buckets,
            np.concatenate([np.where(is_shared, doc.view(np.uint64), anchor), markers]),
            doc=np.concatenate([doc, np.arange(len(markers)) % 2]),
            start=np.pad(start, (0, len(markers))),
            count=np.pad(count, (0, len(markers))),
            anchor=np.append(
                np.where(is_shared, _KNOWN_SHARED, anchor), markers
            ).astype(np.uint32),
        )


def _filter_shared_runs(buckets: int, runs: pa.Table) -> pa.Table:
    """Filter a bucket to its shared runs and re-bucket them by document."""
    (doc, start, count), anchor = (
        _unpack_runs(runs),
        flatten_binary(runs["anchor"], np.uint32)[0],
    )
    mask = ((anchor == _KNOWN_SHARED) | _is_shared_anchor(anchor, doc)) & (count > 0)
    return pa.table(
        _pack_by_bucket(
            buckets, doc[mask], doc=doc[mask], start=start[mask], count=count[mask]
        )
    )


def _pack_runs_by_doc(runs: pa.Table) -> pa.Table:
    doc, start, count = _unpack_runs(runs)
    order = np.argsort(doc)
    return pa.table(
        pack_by_key("doc", doc[order], start=start[order], count=count[order])
    )


def _pack_by_bucket(
    buckets: int, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    bucket = (mixed(keys.view(np.uint64), np.uint64(0)) >> 32) % buckets
    order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
    return pack_by_key(
        "bucket",
        bucket[order],
        **{name: values[order] for name, values in columns.items()},
    )


def _unpack_runs(runs: pa.Table) -> list[np.ndarray]:
    return [
        flatten_binary(runs[name], dtype)[0] for name, dtype in _RUN_COLUMNS.items()
    ]


def _is_shared_anchor(anchor: np.ndarray, doc: np.ndarray) -> np.ndarray:
    order = np.argsort(anchor)
    bounds = run_bounds(anchor[order])
    doc = doc[order]
    has_multiple_docs = np.minimum.reduceat(doc, bounds[:-1]) < np.maximum.reduceat(
        doc, bounds[:-1]
    )
    is_shared = np.empty(len(order), bool)
    is_shared[order] = np.repeat(has_multiple_docs, np.diff(bounds))
    return is_shared


def _split_into_pieces(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split shared windows into pieces, with the preceding boundary's hash as ``likeness``."""
    for chunk in (
        b[rows]
        for b in batches
        for rows in chunk_slices(b["text"], _BOUNDARY_SCAN_BYTES)
    ):
        data, bounds = flatten_binary(chunk["text"])
        is_shared = _shared_window_starts(chunk, bounds, length)
        split_points, split_hashes = map(
            np.concatenate, zip(*_content_defined_boundaries(data, bounds))
        )
        edges = np.unique(np.concatenate([split_points, *find_true_runs(is_shared)]))
        starts, stops = (
            offsets[is_shared[edges[:-1]]]
            for offsets in (edges[:-1], edges[1:] + length - 1)
        )
        rows, text = np.searchsorted(bounds, starts, "right") - 1, data.tobytes()
        columns = [
            (starts - bounds[rows]).astype(np.int32),
            split_hashes[np.searchsorted(split_points, starts, "right") - 1].view(
                np.int64
            ),
            [text[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        ]
        yield pa.record_batch(
            [*chunk.select(DOC_KEY).take(rows).columns, *columns], schema=_PIECES_SCHEMA
        )


def _shared_window_starts(
    docs: pa.RecordBatch, bounds: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions where shared windows start.

    Runs are clipped to the text, because another text with the same id may have added longer ones.
    """
    (start, run_offsets), (count, _) = (
        flatten_binary(docs[n], _RUN_COLUMNS[n]) for n in ("start", "count")
    )
    row = np.repeat(np.arange(len(docs)), np.diff(run_offsets))
    start = start + bounds[row]
    stop = np.minimum(start + count, bounds[row + 1] - length + 1)
    return coverage_mask(start[start < stop], stop[start < stop], bounds[-1])


def _content_defined_boundaries(
    data: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield content-defined split points and their hashes.

    Splits occur at the start of each text and where the next 16 bytes hash below a threshold.
    """
    words = np.ndarray(len(data) + 8, "<u8", np.pad(data, (0, 16)), strides=1)
    for offset in range(0, len(data) + 1, _MAX_PIECE_WINDOWS):
        block = words[offset : offset + _MAX_PIECE_WINDOWS + 8].copy()
        hashes = mixed(block[:-8], block[8:])
        text_starts = np.maximum(bounds - offset, 0)
        split_points = np.flatnonzero(hashes < 2**64 // _MEAN_PIECE_WINDOWS)
        spaced_points = split_points[
            np.diff(split_points, prepend=0) >= _MIN_PIECE_WINDOWS
        ]
        split_points = np.union1d(spaced_points, text_starts[text_starts < len(hashes)])
        yield split_points + offset, hashes[split_points]


def _remove_spans(
    whole_characters: bool, text: bytes, found: list[dict] | None
) -> tuple:
    spans = merge_spans(as_pairs(found))
    if whole_characters:
        align = partial(_align_to_char_boundary, text)
        spans = merge_spans((align(start, -1), align(stop, 1)) for start, stop in spans)
    return (
        len(text),
        total_span_length(spans),
        spans,
        b"".join(split_around_spans(text, spans)),
    )


def _align_to_char_boundary(text: bytes, place: int, direction: int) -> int:
    while 0 < place < len(text) and text[place] & 0xC0 == 0x80:
        place += direction
    return place


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte substrings; return counts and a hash of each document's kept bytes."""
    return remove_repeated_bytes(load(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
