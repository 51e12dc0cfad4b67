"""Cluster near-duplicate documents using SimHash and multi-index hashing.

Two fingerprints with a small Hamming distance have an even smaller distance in at least one
segment. Each segment therefore gets an index table in which every value probes a small Hamming
ball around itself, and candidates are verified on all 64 bits (Norouzi, Punjani and Fleet, "Fast
search in Hamming space with multi-index hashing", 2012). The search has no false negatives.

Fingerprints are deduplicated before the search. Hot index entries are split into fixed-size cells
that are compared in separate tasks, and each task emits one edge per fingerprint, not every pair.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from frostline.llm.arrays import bounds_from_sizes, run_bounds
from frostline.llm.components import connected_components, spanning_stars
from frostline.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    load,
    rowwise_arrow_udf,
    utf8_bytes,
    join_doc_results,
)
from frostline.llm.scratch import ScratchTable, store

_BITS = 64
_SHINGLES_PER_BATCH = 2**15
_PAIRS_PER_BATCH = 2**19
_MAX_PROBES = 1024


class _Segment(NamedTuple):
    """A ``bits``-wide fingerprint slice at offset ``shift``, probed within Hamming ``radius``."""

    shift: int
    bits: int
    radius: int

    def ball_size(self) -> int:
        return sum(math.comb(self.bits, flips) for flips in range(self.radius + 1))

    def ball(self) -> list[int]:
        """Return all XOR masks that flip at most ``radius`` bits."""
        bit_sets = (
            c for n in range(self.radius + 1) for c in combinations(range(self.bits), n)
        )
        return [sum(1 << bit for bit in flipped) for flipped in bit_sets]


def simhash(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute a binary text's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than
    ``shingle_words`` words forms a single shingle, and a text with no words hashes to zero.
    """
    return rowwise_arrow_udf(
        partial(_compute_fingerprint, shingle_words, seed), "long"
    )(text)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id`` columns to each document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum ``doc_id`` in the connected component.

    Null and empty texts have fingerprint zero and are linked normally, as are rows with a null id.
    A component containing only null ids has a null ``component_id``. All rows are returned,
    including duplicates, and existing columns with the same names are replaced.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    fields = "fingerprint", "component_id"
    return join_doc_results(
        docs,
        components,
        lambda result: struct(*(result[name].alias(name) for name in fields)),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` component, with its columns unchanged.

    The row with the lowest id is kept. Ties between different texts are broken by hash, and ties
    between rows with the same id and text are broken arbitrarily.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    canonical_keys = components.filter(struct(*DOC_KEY) == col("first")).select(
        *DOC_KEY
    )
    keyed_docs = docs.select(*doc_key_columns(), struct("*").alias("row"))
    return (
        keyed_docs.join(canonical_keys, list(DOC_KEY), "semi")
        .dropDuplicates(list(DOC_KEY))
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``fingerprint``, ``component_id`` and the component's ``first`` key per document key."""
    fingerprint = simhash(utf8_bytes(), shingle_words).alias("fingerprint")
    with store(
        docs.select("doc_id", *doc_key_columns(), fingerprint), "fingerprints"
    ) as fingerprints:
        with hamming_components(
            fingerprints.select("fingerprint"), max_distance
        ) as roots:
            with_roots = fingerprints.join(
                roots.toDF("fingerprint", "root"), "fingerprint", "left"
            )
            with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
            grouped = with_roots.groupBy(*DOC_KEY, "fingerprint", "root")
            members = store(
                grouped.agg(F.min("doc_id").alias("doc_id")), "members"
            ).rows
    representatives = members.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.min(struct(*DOC_KEY)).alias("first")
    )
    return members.join(store(representatives, "components").rows, "root")


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int | None = None,
    cell_size: int = 256,
) -> ScratchTable:
    """Find the connected components of a fingerprint column, as in ``connected_components``.

    ``segments`` ranges from 2 to ``max_distance + 1`` and only affects performance. The default
    minimizes the estimated cost for the number of fingerprints: larger inputs use longer segments.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    layout = _plan_segments(
        segments or _choose_segment_count(fingerprints.count(), max_distance),
        max_distance,
    )
    with store(
        _build_cells(fingerprints.distinct(), layout, cell_size), "segment-tables"
    ) as cells:
        cell_pairs = _join_matching_cells(cells, layout, max_distance)
        edges = cell_pairs.mapInArrow(
            partial(_verify_links, max_distance), "one long, other long"
        )
        return connected_components(edges)


def _compute_fingerprint(shingle_words: int, seed: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _plan_segments(num_segments: int, max_distance: int) -> list[_Segment]:
    """Plan segments so that the sum of ``radius + 1`` over them exceeds ``max_distance``."""
    widths = [
        (_BITS + num_segments - 1 - i) // num_segments for i in range(num_segments)
    ]
    radii = [(max_distance - i) // num_segments for i in range(num_segments)]
    segments = map(_Segment, bounds_from_sizes(widths).tolist(), widths, radii)
    return [segment for segment in segments if segment.radius >= 0]


def _choose_segment_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose the segment count that minimizes probes and expected collisions per fingerprint."""

    def estimate_cost(num_segments: int) -> tuple[bool, float]:
        layout = _plan_segments(num_segments, max_distance)
        cost = sum(s.ball_size() * (1 + num_fingerprints / 2**s.bits) for s in layout)
        return sum(s.ball_size() for s in layout) > _MAX_PROBES, cost

    return min(range(2, max(2, max_distance) + 1), key=estimate_cost)


def _build_cells(
    fingerprints: DataFrame, layout: list[_Segment], cell_size: int
) -> DataFrame:
    """Index fingerprints by ``segment`` and ``value``, in cells of up to ``cell_size`` members."""
    values = [
        shiftright("fingerprint", s.shift).bitwiseAND(2**s.bits - 1) for s in layout
    ]
    entries = fingerprints.select(
        posexplode(array(*values)).alias("segment", "value"), "*"
    )
    # Range partitioning spreads hot values across tasks; the full sort keeps ids stable on retry.
    sorted_entries = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    numbered = sorted_entries.withColumn("place", monotonically_increasing_id())
    cell = (col("place") - col("place") % cell_size).alias("cell")
    members = collect_list("fingerprint").alias("members")
    return numbered.groupBy("segment", "value", cell).agg(members)


def _join_matching_cells(
    cells: DataFrame, layout: list[_Segment], max_distance: int
) -> DataFrame:
    """Return each pair of cells within the probe radius once, if it contains a near-duplicate."""
    probe_masks = array(
        *(lit(np.array(segment.ball(), np.int64)) for segment in layout)
    )
    exploded = cells.withColumn("flips", explode(probe_masks[col("segment")]))
    probe_value = col("value").bitwiseXOR(col("flips"))
    probes = exploded.filter(probe_value >= col("value")).select(
        "segment",
        probe_value.alias("value"),
        when(col("flips") == 0, col("cell")).otherwise(0).alias("from_cell"),
        col("members").alias("probing"),
    )

    def has_neighbor(fingerprint: Column) -> Column:
        return exists(
            "members",
            lambda member: bit_count(fingerprint.bitwiseXOR(member)).between(
                1, max_distance
            ),
        )

    candidates = probes.join(cells, ["segment", "value"]).filter("from_cell <= cell")
    return candidates.filter(exists("probing", has_neighbor)).select(
        "probing", "members"
    )


def _verify_links(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair_counts = np.prod(
            [column.value_lengths().to_numpy() for column in batch.columns], axis=0
        )
        bounds = run_bounds(bounds_from_sizes(pair_counts)[:-1] // _PAIRS_PER_BATCH)
        for start, stop in zip(bounds, bounds[1:]):
            probes, members = batch[start:stop].columns
            candidates = members.take(
                np.repeat(np.arange(stop - start), probes.value_lengths())
            )
            left = np.repeat(probes.flatten().to_numpy(), candidates.value_lengths())
            right = candidates.flatten().to_numpy()
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                list(spanning_stars(left[is_match], right[is_match])), ["one", "other"]
            )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and component (Hamming distance <= 4)."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), _BITS // 4, "0")).alias(
        "fingerprint"
    )
    return group_near_duplicates(load(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )
