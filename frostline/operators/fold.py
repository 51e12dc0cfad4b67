"""Apply a user-defined stateful function to each key's rows in order.

An arbitrary stateful function must run sequentially. It processes each key in one sorted pass,
streamed so that no task holds a whole key in memory, and only ever sees that key's actual state.
If states are mergeable, hot keys are split into chunks that are processed in parallel.
"""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from frostline.operators.pieces import FIRST_CHUNK_COL, LAST_CHUNK_COL, CHUNK_COL
from frostline.operators.routing import connect_streams
from frostline.operators.timeline import ARRIVAL_ORDER, Timeline
from frostline.session import register_module_by_value

register_module_by_value(__name__)

State = tuple | None

_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Fold:
    """A keyed stateful function with its output and state schemas.

    ``step(row, state)`` takes the ``inputs`` columns as a named tuple and the state as a tuple, or
    None when unset. It returns any number of output tuples and the new state; None clears the state.

    Providing ``merge`` also allows ``step`` to run from an unset state over any chunk of at least
    16 rows, with its outputs discarded. ``merge(before, alone)`` must return the actual state after
    the chunk, given the actual state ``before`` it and the chunk's partial state ``alone``.
    """

    step: Callable[[Any, State], tuple[Iterable[tuple], State]]
    inputs: tuple[str, ...]
    output_schema: str
    state_schema: str
    merge: Callable[[State, State], State] | None = None


def forgetting(before: State, alone: State) -> State:
    """Merge by discarding prior state, for folds whose state depends on at most the last 16 rows."""
    return alone


def run_fold(
    rows: DataFrame,
    fold: Fold,
    initial_states: DataFrame | None = None,
    key: str = "sensor_id",
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return a keyed row per emitted ``output``, plus one per key with only its final ``state``.

    ``initial_states`` holds the ``state`` each key resumes from. Keys with no input rows are omitted.
    """
    state_type = StructType.fromDDL(fold.state_schema)
    rows = rows.select(*dict.fromkeys([key, *order, *fold.inputs]))
    if initial_states is None:
        initial_states = rows.select(
            key, lit(None).cast(state_type).alias("state")
        ).limit(0)
    seeds = initial_states.select(
        key, lit(0).alias(CHUNK_COL), col("state").alias("_seed")
    )
    if fold.merge and (timeline := Timeline.of(rows, [key], order)).is_split:
        rows = timeline.rows
        seeds = _add_piece_seeds(timeline, seeds, fold)
    else:
        rows = rows.withColumns(dict.fromkeys((CHUNK_COL, LAST_CHUNK_COL), lit(0)))
    rows = rows.withColumn("_reports", col(CHUNK_COL) == col(LAST_CHUNK_COL))
    return _fold_pieces(connect_streams(seeds, rows), key, order, fold).drop(CHUNK_COL)


def emitted(folded: DataFrame) -> DataFrame:
    """Return the fold's output rows, with the key as the first column."""
    return folded.where(isnotnull("output")).select(folded.columns[0], "output.*")


def get_final_states(folded: DataFrame) -> DataFrame:
    """Return the final ``state`` (null if unset) of each key that had input rows."""
    return folded.where(isnull("output")).drop("output")


def _add_piece_seeds(timeline: Timeline, seeds: DataFrame, fold: Fold) -> DataFrame:
    """Add the initial state of each hot-key chunk by merging the partial states of earlier chunks."""
    (key,), hot_rows = timeline.keys, timeline.hot_rows
    non_final_chunks = hot_rows.where(col(CHUNK_COL) < col(LAST_CHUNK_COL)).withColumn(
        "_reports", lit(True)
    )
    partial_states = get_final_states(
        _fold_pieces(
            connect_streams(seeds.limit(0), non_final_chunks), key, timeline.order, fold
        )
    )
    first_chunks = timeline.cuts.table.select(col(key).alias("_hot"), FIRST_CHUNK_COL)
    chunk_seeds = seeds.join(first_chunks, col(key).eqNullSafe(col("_hot")), "left")
    chunk_seeds = chunk_seeds.select(
        key, coalesce(FIRST_CHUNK_COL, CHUNK_COL).alias(CHUNK_COL), "_seed"
    )
    states_to_merge = connect_streams(
        chunk_seeds.where(col(CHUNK_COL) > 0).withColumn("_is_saved", lit(True)),
        partial_states.select(
            key, (col(CHUNK_COL) + 1).alias(CHUNK_COL), col("state").alias("_seed")
        ),
    )
    sorted_states = states_to_merge.repartition(key).sortWithinPartitions(
        key, CHUNK_COL
    )
    merged = _map_rows(
        sorted_states, partial(_merge_states, fold.merge), chunk_seeds.schema
    )
    return chunk_seeds.where(col(CHUNK_COL) == 0).unionByName(merged)


def _merge_states(merge: Callable, links: Iterator[tuple]) -> Iterator[tuple]:
    for key, chunks in groupby(links, itemgetter(0)):
        state = None
        for _, chunk_id, incoming_state, is_saved in chunks:
            state = (
                _as_state(incoming_state)
                if is_saved
                else merge(state, _as_state(incoming_state))
            )
            yield key, chunk_id, state


def _fold_pieces(
    rows: DataFrame, key: str, order: Sequence[str], fold: Fold
) -> DataFrame:
    """Fold each chunk from its ``_seed`` row, which sorts first because its ``_reports`` is null."""
    schema = (
        StructType([rows.schema[key], rows.schema[CHUNK_COL]])
        .add("output", StructType.fromDDL(fold.output_schema))
        .add("state", StructType.fromDDL(fold.state_schema))
    )
    input_cols = (col(name).alias(f"_input_{name}") for name in fold.inputs)
    sorted_df = rows.repartition(CHUNK_COL, key).sortWithinPartitions(
        key, CHUNK_COL, "_reports", *order
    )
    projected_df = sorted_df.select(key, CHUNK_COL, "_reports", "_seed", *input_cols)
    return _map_rows(projected_df, partial(_fold_rows, fold.step, fold.inputs), schema)


def _fold_rows(
    step: Callable, inputs: tuple[str, ...], rows: Iterator[tuple]
) -> Iterator[tuple]:
    make_row = namedtuple("Row", inputs)._make
    for group_key, chunk_rows in groupby(rows, itemgetter(0, 1)):
        state = None
        for _, _, emit_state, seed, *values in chunk_rows:
            if emit_state is None:
                state = _as_state(seed)
                continue
            outputs, state = step(make_row(values), state)
            for output in outputs:
                yield *group_key, output, None
        if emit_state:
            yield *group_key, None, state


def _map_rows(rows: DataFrame, function: Callable, schema: StructType) -> DataFrame:
    """Stream each partition through a tuple generator, using Arrow batches for input and output."""
    schema = schema.toNullable()
    arrow_type = to_arrow_type(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = function(
            row for batch in batches for row in zip(*map(_as_list, batch.columns))
        )
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, arrow_type))

    return rows.mapInArrow(map_partition, schema)


def _as_state(fields: dict[str, Any] | None) -> State:
    return None if fields is None else tuple(fields.values())


def _as_list(values: pa.Array) -> list:
    """Convert an Arrow array to a list, using the much faster NumPy path when it is lossless."""
    if values.null_count == len(values):
        return [None] * len(values)
    numpy_safe_types = (pa.bool_(), pa.int32(), pa.int64(), pa.float64(), pa.string())
    is_numpy_safe = values.type in numpy_safe_types and not values.null_count
    return (
        values.to_numpy(zero_copy_only=False).tolist()
        if is_numpy_safe
        else values.to_pylist()
    )
