"""Pack tokenised documents into training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece. A bitset subset-sum over the other lengths
finds the combination that leaves the least slack, and those pieces are removed (Gupta and Ho,
1999; Fleszar and Hindi, 2002). Pieces are hash-partitioned into evenly sized pools that are packed
in parallel. Only lengths are shuffled to the pools; token ids are shuffled once, after packing.
"""

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from frostline.llm.arrays import chunk_slices
from frostline.llm.corpus import load, utf8_bytes
from frostline.llm.scratch import hash_partition_id, num_partitions_for, store
from frostline.llm.tokens import TOKEN_ID_DTYPE, Encoder

SEQUENCE_TOKENS = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK_BYTES = 16 * 2**20
_PIECES_PER_BATCH = 512
_MAX_TOKENIZER_BYTES = 256 * 2**20
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PLACEMENT_TYPE = pa.struct(
    {"key": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split only documents longer than ``capacity``.

    Every piece after a document's first has exactly ``capacity`` tokens. Returns ``doc_id``, a
    0-based ``piece`` index, ``start`` and ``length`` in tokens, and ``ids`` as little-endian 32-bit
    integers. ``tokenizer_file`` is read on the driver, by default from ``TOKENIZER_DIR``.

    A null or empty text produces one piece containing only ``end_id``. Rows are split
    independently, even if their ids are null or duplicated. Other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    if path.stat().st_size > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    definition = docs.sparkSession.sparkContext.broadcast(path.read_text("utf-8"))
    valid_utf8 = make_valid_utf8(utf8_bytes().cast("string")).cast("binary")
    texts = docs.select(col("doc_id").cast("long"), valid_utf8.alias("text"))
    return texts.mapInArrow(
        partial(_tokenize_batches, definition, capacity, end_id),
        from_arrow_schema(_PIECES_SCHEMA),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = 2**16
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset``.

    Sequences are contiguous and hold at most ``capacity`` tokens. Larger pools pack slightly more
    efficiently, since each pool ends with a partially filled sequence. Rows of equal length are
    interchangeable, and duplicate rows are placed separately. Rows whose length is null or outside
    1 to ``capacity`` get a null placement. Existing ``sequence_id`` and ``offset`` columns are
    overwritten; other columns pass through.
    """
    input_df = pieces.drop("sequence_id", "offset")
    keyed = input_df.select(
        monotonically_increasing_id().alias("key"), struct("*").alias("row")
    )
    stored_pieces = store(keyed, "pieces").rows
    lengths = stored_pieces.select("key", "row.length").where(
        col("length").between(1, capacity)
    )
    num_pools = num_partitions_for(lengths.count(), pool_pieces)
    pools = lengths.withColumn("pool", hash_partition_id(num_pools, "key")).groupBy(
        "pool"
    )
    schema = "key long, sequence_id long, offset long"
    placements = pools.applyInArrow(
        lambda pool: _pack_pool(capacity, num_pools, pool), schema
    )
    return stored_pieces.join(placements, "key", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, per-piece ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id")
    return sequences.agg(pieces.alias("pieces")).select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def minimum_slack_bins(length_counts: Counter, capacity: int) -> Iterator[list[int]]:
    """Yield the piece lengths in each bin, given the number of pieces of each length."""
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = [longest, *_best_subset_sum(remaining, capacity - longest)]
        remaining[longest] += 1
        # No later bin can be fuller, so reuse this pattern while enough pieces remain.
        pattern_counts = Counter(pattern)
        num_bins = min(
            remaining[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del remaining[length]
        yield from [pattern] * num_bins


def _best_subset_sum(length_counts: dict[int, int], target: int) -> list[int]:
    """Return the lengths with the largest sum that does not exceed ``target``.

    Bit s of ``reachable`` is set if some subset sums to s. Long pieces are tried first, saving the
    short ones for gaps that nothing else can fill.
    """
    reachable, mask, steps = 1, (2 << target) - 1, []
    for length, count in length_counts.items():
        if reachable >> target:
            break
        for _ in range(min(count, target // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & mask
    remaining_sum = reachable.bit_length() - 1
    selected = []
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining_sum & 1:
            selected.append(length)
            remaining_sum -= length
    return selected


def _tokenize_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Tokenise on a single thread, since Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = Encoder(definition.value)
    end_token = TOKEN_ID_DTYPE.type(end_id)
    for chunk in (
        b[rows] for b in batches for rows in chunk_slices(b["text"], _CHUNK_BYTES)
    ):
        pieces = (
            (doc_id, *piece)
            for doc_id, token_ids in zip(
                chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
            )
            for piece in _split_token_ids(np.append(token_ids, end_token), capacity)
        )
        while batch := list(islice(pieces, _PIECES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(batch, pa.struct(_PIECES_SCHEMA))
            )


def _split_token_ids(token_ids: np.ndarray, capacity: int) -> Iterator[tuple]:
    boundaries = [0, *reversed(range(len(token_ids), 0, -capacity))]
    for piece_index, (start, stop) in enumerate(pairwise(boundaries)):
        yield piece_index, start, stop - start, token_ids[start:stop].tobytes()


def _pack_pool(capacity: int, num_pools: int, pool: pa.Table) -> pa.Table:
    # Sort by key so that placements are deterministic across task retries.
    pool = pool.sort_by("key")
    keys_by_length = defaultdict(list)
    for key, length in zip(pool["key"].to_pylist(), pool["length"].to_pylist()):
        keys_by_length[length].append(key)
    length_counts = Counter(
        {length: len(keys) for length, keys in keys_by_length.items()}
    )
    placements, pool_id = [], pool["pool"][0].as_py()
    for bin_index, lengths in enumerate(minimum_slack_bins(length_counts, capacity)):
        offset = 0
        for length in lengths:
            placements.append(
                (keys_by_length[length].pop(), pool_id + bin_index * num_pools, offset)
            )
            offset += length
    return pa.Table.from_struct_array(pa.array(placements, _PLACEMENT_TYPE))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement and checksum."""
    pieces = tokenize_and_split(load(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
