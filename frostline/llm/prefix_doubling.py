"""Rank the suffixes of many strings using distributed prefix doubling.

A position's rank identifies the prefix starting there. Sorting the pairs (rank at a position, rank
at a later offset) yields ranks for prefixes twice as long, and this repeats up to the target
length. A position is retired as soon as its prefix is unique (Dementiev, Kärkkäinen, Mehnert and
Sanders, "Better external memory suffix array construction", 2008).

Each step is a bucket sort with two shuffles. Strings are packed into blocks of bounded size. Each
block sorts and deduplicates its pairs before sending them to buckets, so even a frequent pair is
sent only once per block. Each bucket sorts its pairs and returns new ranks in request order, so
positions never need to be shuffled. Buckets are assigned by hash to avoid skew. As a result, rank
order groups equal prefixes together but is not lexicographic.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
)

from frostline.llm.arrays import (
    binary,
    coverage_mask,
    flatten_binary,
    mixed,
    pack_by_key,
    chunk_slices,
    find_true_runs,
)
from frostline.llm.scratch import (
    ScratchTable,
    group_round_robin,
    hash_partition_id,
    num_partitions_for,
    store,
    total,
)
from frostline.llm.spans import SPANS_TYPE

# Prefixes up to this length use their raw bytes as their rank.
_LITERAL_BYTES = 8
_RETIRED_RANK = 0
_INITIAL_WAVES = 2
# Rank width allows for a bucket with this many times the average number of distinct pairs.
_RANK_HEADROOM = 8

_BLOCK_FIELDS = (
    "names array<binary>, owners array<long>, bounds array<long>, ranks binary"
)
_BLOCKS_SCHEMA = f"{_BLOCK_FIELDS}, block long"
_REQUESTS_SCHEMA = "bucket long, left binary, right binary, note binary, block long"
_RESPONSES_SCHEMA = "block long, bucket long, answer binary"
_RESULT_SCHEMA = f"name binary, owner long, spans {SPANS_TYPE}"


class _DoublingStep(NamedTuple):
    """One step from prefix length ``known``, with ``width``-byte ranks, to length ``reach``."""

    known: int
    reach: int
    goal: int
    width: int
    next_width: int
    buckets: int
    is_first: bool

    @property
    def is_last(self) -> bool:
        return self.reach == self.goal

    @property
    def waves(self) -> int:
        """Number of passes. The first step has no retired positions, so it is split to save disk."""
        return _INITIAL_WAVES if self.is_first else 1


class _RankPairs(NamedTuple):
    """A block's distinct rank pairs in request order, with the pair index of each position."""

    bucket: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positions: np.ndarray
    codes: np.ndarray


def find_duplicate_spans(
    strings: DataFrame, length: int, block_bytes: int
) -> ScratchTable:
    """Find the spans of each string that also occur in strings with a lower owner id.

    Expects ``name``, ``owner``, ``content`` and ``likeness`` columns. ``likeness`` is a clustering
    key that only affects performance: strings with the same value share a block, which sends their
    common pairs once. Returns ``name``, ``owner`` and ``spans``, where the spans cover every
    ``length``-byte substring that also occurs under a lower owner id.
    """
    with store(strings, "suffix-strings") as strings:
        total_bytes = total(strings, octet_length("content"))
        sorted_strings = strings.sort("likeness", "name")
        initial_blocks = sorted_strings.mapInArrow(
            partial(_build_blocks, block_bytes), _BLOCK_FIELDS
        )
        # Offset ids per partition, or every partition's first block would go to the same task.
        block_id = monotonically_increasing_id() + hash_partition_id(
            2**30, spark_partition_id()
        )
        table = store(initial_blocks.withColumn("block", block_id), "suffix-blocks")
    for step in _plan_steps(
        length, total_bytes, num_partitions_for(total_bytes, block_bytes)
    ):
        with table as blocks:
            table = _run_doubling_step(blocks, step)
    return table


def _run_doubling_step(blocks: DataFrame, step: _DoublingStep) -> ScratchTable:
    def run_wave(wave: int) -> ScratchTable:
        requests = blocks.mapInArrow(
            partial(_emit_rank_requests, step, wave), _REQUESTS_SCHEMA
        )
        buckets = group_round_robin(
            requests, "bucket", num_partitions_for(step.buckets, step.waves)
        )
        return store(
            buckets.applyInArrow(
                lambda group: _resolve_rank_requests(step, group), _RESPONSES_SCHEMA
            ),
            "ranks",
        )

    with ExitStack() as stack:
        responses = reduce(
            DataFrame.union, map(stack.enter_context, map(run_wave, range(step.waves)))
        )
        update, schema = (
            (_extract_spans, _RESULT_SCHEMA)
            if step.is_last
            else (_rerank, _BLOCKS_SCHEMA)
        )
        grouped_blocks, grouped_responses = (
            group_round_robin(df, "block", step.buckets) for df in (blocks, responses)
        )
        cogrouped = grouped_blocks.cogroup(grouped_responses)
        return store(
            cogrouped.applyInArrow(partial(update, step), schema), "suffix-blocks"
        )


def _plan_steps(length: int, size: int, num_buckets: int) -> Iterator[_DoublingStep]:
    prefix_lengths = [(length + 1) // 2, length]
    while prefix_lengths[0] > _LITERAL_BYTES:
        prefix_lengths.insert(0, (prefix_lengths[0] + 1) // 2)
    rank_width = ((size + 1) * _RANK_HEADROOM).bit_length() // 8 + 1
    for i, (current_length, next_length) in enumerate(pairwise(prefix_lengths)):
        width = rank_width if i else current_length
        yield _DoublingStep(
            current_length,
            next_length,
            length,
            width,
            rank_width,
            num_buckets,
            is_first=not i,
        )


def _build_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for strings in (
        b[rows] for b in batches for rows in chunk_slices(b["content"], size)
    ):
        content, bounds = flatten_binary(strings["content"])
        yield pa.record_batch(
            {
                "names": [strings["name"].to_pylist()],
                "owners": [strings["owner"].to_numpy()],
                "bounds": [bounds],
                "ranks": binary(content, bounds[[0, -1]]),
            }
        )


def _emit_rank_requests(
    step: _DoublingStep, wave: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each pair with an in-block duplicate flag or, on the last step, its minimum owner."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        pairs = _build_rank_pairs(step, block)
        metadata = (
            _get_owners(block, pairs)[1]
            if step.is_last
            else np.bincount(pairs.codes) > 1
        )
        left = _pack_ranks(pairs.left, step.width)
        right = _pack_ranks(pairs.right, step.width)
        requests = pack_by_key(
            "bucket", pairs.bucket, left=left, right=right, note=metadata
        )
        requests = requests.filter(
            requests["bucket"].to_numpy() * step.waves // step.buckets == wave
        )
        yield requests.append_column(
            "block", pa.repeat(block["block"][0], len(requests))
        )


def _resolve_rank_requests(step: _DoublingStep, requests: pa.Table) -> pa.Table:
    """Assign each pair a new rank or, on the last step, flag whether a lower owner also has it."""
    left, right = (
        _unpack_ranks(flatten_binary(requests[side])[0], step.width)
        for side in ("left", "right")
    )
    order, is_new = _sort_pairs(left, right)
    codes = np.empty_like(order)
    codes[order] = np.cumsum(is_new) - 1
    metadata, bounds = flatten_binary(
        requests["note"], np.int64 if step.is_last else bool
    )
    if step.is_last:
        response = _min_per_group(metadata, codes, is_new.sum())[codes] < metadata
    else:
        is_duplicate = np.bincount(codes) > 1
        is_duplicate[codes[metadata]] = True
        ranks = np.cumsum(is_duplicate) * step.buckets + requests["bucket"][0].as_py()
        if int(ranks[-1]) >= 256**step.next_width:
            raise OverflowError("the pairs do not spread over their buckets")
        response = _pack_ranks(
            np.where(is_duplicate, ranks, _RETIRED_RANK)[codes], step.next_width
        )
    return requests.select(["block", "bucket"]).append_column(
        "answer", binary(response, bounds)
    )


def _rerank(step: _DoublingStep, block: pa.Table, answers: pa.Table) -> pa.Table:
    pairs = _build_rank_pairs(step, block)
    pair_ranks = _unpack_ranks(
        flatten_binary(answers.sort_by("bucket")["answer"])[0], step.next_width
    )
    ranks = np.full(_list_to_numpy(block, "bounds")[-1], _RETIRED_RANK, np.uint64)
    ranks[pairs.positions] = pair_ranks[pairs.codes]
    # Any string containing a unique substring is unique, so also retire short active runs.
    starts, stops = find_true_runs(ranks != _RETIRED_RANK)
    is_short = stops - starts <= step.goal - step.reach
    ranks[coverage_mask(starts[is_short], stops[is_short], len(ranks))] = _RETIRED_RANK
    packed = binary(_pack_ranks(ranks, step.next_width), [0, len(ranks)])
    return block.select(["block", "names", "owners", "bounds"]).append_column(
        "ranks", packed
    )


def _extract_spans(step: _DoublingStep, block: pa.Table, answers: pa.Table) -> pa.Table:
    pairs = _build_rank_pairs(step, block)
    bounds = _list_to_numpy(block, "bounds")
    owners, min_owners = _get_owners(block, pairs)
    has_remote_match = flatten_binary(answers.sort_by("bucket")["answer"], bool)[0]
    duplicate_positions = np.sort(
        pairs.positions[
            has_remote_match[pairs.codes] | (min_owners[pairs.codes] < owners)
        ]
    )
    string_ids = np.searchsorted(bounds, duplicate_positions, "right") - 1
    # Adding the string index inserts a gap between strings, so runs never cross a boundary.
    is_start = np.diff(duplicate_positions + string_ids, prepend=-2) > 1
    string_ids, starts, last_positions = (
        string_ids[is_start],
        duplicate_positions[is_start],
        duplicate_positions[np.roll(is_start, -1)],
    )
    endpoints = [
        (pos - bounds[string_ids]).astype(np.int32)
        for pos in (starts, last_positions + step.goal)
    ]
    spans = pa.ListArray.from_arrays(
        np.searchsorted(string_ids, np.arange(len(bounds))),
        pa.StructArray.from_arrays(endpoints, ["start", "stop"]),
    )
    names = block["names"][0].values
    owners = block["owners"][0].values
    return pa.table({"name": names, "owner": owners, "spans": spans})


def _build_rank_pairs(
    step: _DoublingStep, block: pa.Table | pa.RecordBatch
) -> _RankPairs:
    packed = flatten_binary(block["ranks"])[0]
    bounds = _list_to_numpy(block, "bounds")
    ranks = _unpack_ranks(packed, step.width, stride=1 if step.is_first else step.width)
    stops = np.maximum(bounds[:-1], bounds[1:] - step.reach + 1)
    is_active = coverage_mask(bounds[:-1], stops, len(ranks))
    offset = step.reach - step.known
    if not step.is_first:
        has_rank = ranks != _RETIRED_RANK
        is_active &= has_rank & np.roll(has_rank, -offset)
    positions = np.flatnonzero(is_active)
    left = ranks[positions]
    right = ranks[positions + offset]
    order, is_new = _sort_pairs(left, right)
    first_indices = order[is_new]
    left = left[first_indices]
    right = right[first_indices]
    bucket = ((mixed(left, right) >> 33) * step.buckets >> 31).view(np.int64)
    return _RankPairs(bucket, left, right, positions[order], np.cumsum(is_new) - 1)


def _sort_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices sorting pairs by hash, then value, and a first-occurrence mask in that order."""
    # Packing each pair's index into the bits below its hash makes a plain sort a cheap argsort.
    index_bits = len(left).bit_length()
    keys = np.sort(
        (mixed(left, right) >> index_bits + 1).view(np.int64) << index_bits
        | np.arange(len(left))
    )
    order = keys & (1 << index_bits) - 1
    hashes = keys >> index_bits
    is_new = _change_mask(left[order]) | _change_mask(right[order])
    collisions = np.flatnonzero(
        np.isin(hashes, hashes[is_new & ~_change_mask(hashes)], kind="sort")
    )
    order[collisions] = order[collisions][
        np.lexsort(
            (right[order[collisions]], left[order[collisions]], hashes[collisions])
        )
    ]
    is_new[collisions] = _change_mask(left[order[collisions]]) | _change_mask(
        right[order[collisions]]
    )
    return order, is_new


def _change_mask(values: np.ndarray) -> np.ndarray:
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return changes


def _get_owners(
    block: pa.Table | pa.RecordBatch, pairs: _RankPairs
) -> tuple[np.ndarray, np.ndarray]:
    """Return the owner of each active position and the minimum owner of each distinct pair."""
    sizes = np.diff(_list_to_numpy(block, "bounds"))
    owners = np.repeat(_list_to_numpy(block, "owners"), sizes)[pairs.positions]
    return owners, _min_per_group(owners, pairs.codes, len(pairs.bucket))


def _min_per_group(
    values: np.ndarray, codes: np.ndarray, num_groups: int
) -> np.ndarray:
    min_values = np.full(num_groups, np.iinfo(np.int64).max)
    np.minimum.at(min_values, codes, values)
    return min_values


def _list_to_numpy(block: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return block[column][0].values.to_numpy()


def _pack_ranks(ranks: np.ndarray, width: int) -> np.ndarray:
    """Return the low ``width`` bytes of each rank."""
    return np.ndarray(len(ranks), f"V{width}", ranks.astype("<u8"), strides=8).copy()


def _unpack_ranks(
    data: np.ndarray, width: int, stride: int | None = None
) -> np.ndarray:
    """Decode a ``width``-byte integer every ``stride`` bytes. The stride defaults to ``width``."""
    stride = stride or width
    words = np.ndarray(len(data) // stride, "<u8", np.pad(data, (0, 8)), strides=stride)
    return words & np.uint64(256**width - 1)
