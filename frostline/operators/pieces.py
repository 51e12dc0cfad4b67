"""Detect hot keys and split their rows into contiguous chunks of roughly equal size.

Chunk boundaries are sampled positions in the full sort order. They keep chunks balanced under any
time distribution, even if a third of the rows share one timestamp. Sampling only affects how the
work is partitioned, never the results.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lead,
    lit,
    octet_length,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
)

from frostline.session import get_shuffle_partitions

# Use many chunks per shuffle partition so that hash partitioning balances the load.
MIN_PIECE_ROWS_SETTING = "spark.frostline.minPieceRows"
MIN_PIECE_ROWS = 20_000
MAX_PIECE_ROWS = 1_000_000
PIECES_PER_PARTITION = 64

# Splitting adds overhead, so it requires a key that fills this many chunks and would also cause a
# straggler task. A newly started application may report fewer cores than it will be allocated.
HOT_KEY_PIECES = 5
MIN_CORES = 8

# Sampled rows per chunk. Every chunk except a key's last therefore has at least this many rows.
SAMPLES_PER_CHUNK = 16

# Cap the number and size of boundaries, and hence every per-chunk table, regardless of input size.
# Past either limit, chunks get larger rather than more numerous.
MAX_CUTS = 2**18
MAX_CUT_BYTES = 32 * 2**20

# Chunks are numbered from 1 across all hot keys. Rows of any other key have 0 in all three columns.
CHUNK_COL = "_piece"
FIRST_CHUNK_COL = "_first_piece"
LAST_CHUNK_COL = "_last_piece"


@dataclass(frozen=True)
class ChunkBoundaries:
    """The chunk boundaries of each hot key, stored as the sampled rows that end its chunks."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    table: DataFrame
    most_per_key: int

    def assign(self, rows: DataFrame) -> DataFrame:
        """Assign each row a chunk ID by binary search over its key's boundaries."""
        key_aliases = {key: f"_hot_{key}" for key in self.keys}
        join_condition = reduce(
            and_, (col(a).eqNullSafe(col(b)) for a, b in key_aliases.items())
        )
        positions = transform(
            "_cuts",
            lambda boundary: struct(
                *(boundary[name].alias(name) for name in self.order)
            ),
        )
        boundaries_df = self.table.withColumn("_cuts", positions).withColumnsRenamed(
            key_aliases
        )
        rows = (
            rows.join(broadcast(boundaries_df), join_condition, "left")
            .drop(*key_aliases.values())
            .fillna(0, [FIRST_CHUNK_COL, LAST_CHUNK_COL])
            .withColumns({"_position": struct(*self.order), "_passed": lit(0)})
        )
        for bit in reversed(range(self.most_per_key.bit_length())):
            is_past_boundary = f"get(_cuts, _passed + {2**bit - 1}) < _position"
            rows = rows.withColumn(
                "_passed", expr(f"_passed + if({is_past_boundary}, {2**bit}, 0)")
            )
        # Going through a generator stops the optimizer from inlining the search into later filters.
        chunk_id = explode(array(col(FIRST_CHUNK_COL) + col("_passed")))
        return (
            rows.drop("_cuts", "_position")
            .withColumn(CHUNK_COL, chunk_id)
            .drop("_passed")
        )

    def rows_before_pieces(self) -> DataFrame:
        """Return the row immediately preceding each chunk, except for each key's first chunk."""
        boundaries_df = self.table.select(
            FIRST_CHUNK_COL, posexplode("_cuts").alias("_number", "_row")
        )
        return boundaries_df.select(
            (col(FIRST_CHUNK_COL) + col("_number") + 1).alias(CHUNK_COL), "_row.*"
        )


def find_chunk_boundaries(
    rows: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]
) -> ChunkBoundaries | None:
    """Return chunk boundaries for keys too large for one task, or None if there are no hot keys.

    A first scan of the key, string and binary columns estimates sizes without retaining rows. Only
    if a key is hot does a second scan sample full rows, ``SAMPLES_PER_CHUNK`` per boundary. The
    number of boundaries is capped.
    """
    spark = rows.sparkSession
    min_chunk_rows = int(spark.conf.get(MIN_PIECE_ROWS_SETTING, str(MIN_PIECE_ROWS)))
    min_chunk_rows = max(min_chunk_rows, SAMPLES_PER_CHUNK)
    fraction = SAMPLES_PER_CHUNK / min_chunk_rows
    sampled_sizes = rows.select(
        *keys, _estimate_row_bytes(rows).alias("_bytes")
    ).sample(fraction, seed=1)
    key_sizes = sampled_sizes.groupBy(*keys).agg(
        (F.count("*") / fraction).alias("_rows"),
        (F.sum("_bytes") / fraction).alias("_bytes"),
    )
    total_rows, max_key_rows, total_bytes = key_sizes.agg(
        F.sum("_rows"), F.max("_rows"), F.sum("_bytes")
    ).first()
    if not total_rows:
        return None
    balanced_chunk_rows = total_rows / (
        get_shuffle_partitions(spark) * PIECES_PER_PARTITION
    )
    min_rows_for_limits = max(total_rows / MAX_CUTS, total_bytes / MAX_CUT_BYTES)
    chunk_rows = max(
        min_chunk_rows, min(balanced_chunk_rows, MAX_PIECE_ROWS), min_rows_for_limits
    )
    rows_per_core = total_rows / max(spark.sparkContext.defaultParallelism, MIN_CORES)
    if max_key_rows <= max(
        HOT_KEY_PIECES * chunk_rows, min(rows_per_core, HOT_KEY_PIECES * MAX_PIECE_ROWS)
    ):
        return None
    return _boundaries_from_sample(
        rows.sample(SAMPLES_PER_CHUNK / chunk_rows, seed=1), keys, order
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    variable_width_cols = (
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    )
    lengths = (coalesce(octet_length(name), lit(0)) for name in variable_width_cols)
    return sum(lengths, lit(8 * len(rows.columns)))


def _boundaries_from_sample(
    sample: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]
) -> ChunkBoundaries | None:
    window = Window.partitionBy(*keys).orderBy(*order)
    is_chunk_end = row_number().over(window) % SAMPLES_PER_CHUNK == 0
    has_next_row = lead(lit(True), 1, False).over(window)
    row_struct = struct(*dict.fromkeys([*order, *sample.columns]))
    boundaries_df = (
        sample.withColumn("_is_cut", is_chunk_end & has_next_row)
        .filter("_is_cut")
        .groupBy(*keys)
        .agg(sort_array(collect_list(row_struct)).alias("_cuts"))
    )
    # Collect the boundaries to the driver so that retried tasks assign each row to the same chunk.
    arrow_table = boundaries_df.toArrow()
    counts = pc.list_value_length(arrow_table["_cuts"]).to_pylist()
    if not counts:
        return None
    last_chunk_ids = list(accumulate(count + 1 for count in counts))
    first_chunk_ids = [
        last_id - count for last_id, count in zip(last_chunk_ids, counts, strict=True)
    ]
    arrow_table = arrow_table.append_column(
        FIRST_CHUNK_COL, pa.array(first_chunk_ids, pa.int32())
    )
    arrow_table = arrow_table.append_column(
        LAST_CHUNK_COL, pa.array(last_chunk_ids, pa.int32())
    )
    schema = (
        boundaries_df.schema.toNullable()
        .add(FIRST_CHUNK_COL, "integer")
        .add(LAST_CHUNK_COL, "integer")
    )
    return ChunkBoundaries(
        keys,
        order,
        sample.sparkSession.createDataFrame(arrow_table, schema),
        max(counts),
    )
