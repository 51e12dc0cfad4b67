"""Apply user-defined Python functions to readings, with example implementations as defaults."""

import math
from contextlib import AbstractContextManager, nullcontext
from typing import Any

import pandas as pd
import pyarrow as pa
from pandas.arrays import ArrowExtensionArray
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from frostline.functions.readings import is_complete
from frostline.functions.temperatures import JUMP_THRESHOLD
from frostline.operators.enrichment import RichMap, map_with_resource
from frostline.operators.fold import (
    Fold,
    State,
    emitted,
    get_final_states,
    forgetting,
    run_fold,
)
from frostline.session import register_module_by_value
from frostline.sinks.datasets import TOMBSTONE_COL, KeyedStore, AppendLog
from frostline.sources.tables import READINGS
from frostline.streaming.intake import start_readings_stream
from frostline.streaming.job import Job, Writes
from frostline.streaming.replay import replay

register_module_by_value(__name__)


def classify_jump(reading: Any, state: State) -> tuple[list[tuple], State]:
    """Classify a jump as a ``spike`` if the next reading reverts, otherwise as a ``shift``.

    A non-finite reading is a ``fault``. It clears the state and marks an immediately preceding jump
    as ``unresolved``.
    """
    baseline, previous, previous_id = state or (None, None, None)
    has_jumped = baseline is not None and abs(previous - baseline) > JUMP_THRESHOLD
    if not math.isfinite(reading.temperature):
        unresolved = [(previous_id, "unresolved")] if has_jumped else []
        return [*unresolved, (reading.reading_id, "fault")], None
    verdicts = []
    if has_jumped:
        has_reverted = abs(reading.temperature - baseline) <= JUMP_THRESHOLD
        verdicts.append((previous_id, "spike" if has_reverted else "shift"))
    return verdicts, (previous, reading.temperature, reading.reading_id)


def track_drift(reading: Any, state: State) -> tuple[list[tuple], State]:
    """Emit ``open`` and ``close`` events as a sensor drifts between temperature levels.

    A level opens at a finite reading and closes at the first one not within ``JUMP_THRESHOLD`` of it.
    """
    if state and abs(reading.temperature - state[0]) <= JUMP_THRESHOLD:
        return [], (state[0], state[1] + 1)
    new_state = (reading.temperature, 1) if math.isfinite(reading.temperature) else None
    events = (("close", state), ("open", new_state))
    return [
        (reading.reading_id, event, *level) for event, level in events if level
    ], new_state


def load_scale(
    task: TaskContext, freezing_point: float, divisor: float
) -> AbstractContextManager:
    """Create a per-task temperature converter in a no-op context, as it needs no cleanup."""
    if not divisor:
        raise ValueError(
            f"task {task.partitionId()} cannot convert with a divisor of zero"
        )
    return nullcontext(lambda degrees: (degrees - freezing_point) / divisor)


def add_celsius(convert: Any, readings: pd.DataFrame) -> pd.DataFrame:
    """Convert temperatures to Celsius, using an Arrow array so that NaN does not become null."""
    celsius = pa.array(convert(readings["temperature"].to_numpy()), from_pandas=False)
    return readings[["reading_id", "sensor_id", "ts"]].assign(
        celsius=ArrowExtensionArray(celsius)
    )


JUMP_VERDICTS = Fold(
    classify_jump,
    inputs=("reading_id", "temperature"),
    output_schema="reading_id bigint, verdict string",
    state_schema="before double, last double, last_id bigint",
    merge=forgetting,
)
DRIFT_EVENTS = Fold(
    track_drift,
    inputs=("reading_id", "temperature"),
    output_schema="reading_id bigint, event string, level double, reading_count bigint",
    state_schema="level double, reading_count bigint",
)
TO_CELSIUS = RichMap(
    load_scale,
    add_celsius,
    output_schema="reading_id bigint, sensor_id string, ts bigint, celsius double",
    parameters={"freezing_point": 32.0, "divisor": 1.8},
)


def fold_readings(readings: DataFrame, fold: Fold) -> DataFrame:
    """Apply a fold to each sensor's complete readings in arrival order and return its output."""
    return emitted(run_fold(readings.where(is_complete()), fold))


def custom_keyed_fold(
    spark: SparkSession, data_dir: str, fold: Fold = JUMP_VERDICTS
) -> DataFrame:
    """Apply a keyed fold to all readings. The default fold classifies jumps and faults."""
    return fold_readings(READINGS.load(spark, data_dir), fold)


def get_fold_output_log(fold: Fold) -> AppendLog:
    """Return the append log that :func:`start_fold` writes a fold's output to."""
    return AppendLog("emitted", f"sensor_id string, {fold.output_schema}")


def start_fold(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    fold: Fold = JUMP_VERDICTS,
    every: str | None = None,
) -> StreamingQuery:
    """Run a fold over a stream of readings, persisting its state with every micro-batch."""
    state_type = StructType.fromDDL(fold.state_schema).simpleString()
    state_store = KeyedStore("states", f"sensor_id string, state {state_type}")

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        readings = readings.where(is_complete())
        folded = job.cache(run_fold(readings, fold, job.look_up(state_store, readings)))
        state_updates = get_final_states(folded).withColumn(
            TOMBSTONE_COL, isnull("state")
        )
        return {get_fold_output_log(fold): emitted(folded), state_store: state_updates}

    return start_readings_stream(spark, source, output, process_batch, every)


def custom_keyed_fold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay readings through the drift fold and return each sensor's level open and close events."""
    job = replay(spark, start_fold, data_dir, READINGS, fold=DRIFT_EVENTS)
    events = job.read(get_fold_output_log(DRIFT_EVENTS))
    return events.select("reading_id", "event", "sensor_id", "level", "reading_count")


def rich_map_lifecycle(
    spark: SparkSession, data_dir: str, mapping: RichMap = TO_CELSIUS
) -> DataFrame:
    """Apply a mapping with per-task setup to complete readings. The default converts to Celsius."""
    readings = READINGS.load(spark, data_dir).where(is_complete())
    return map_with_resource(readings.drop("received_at"), mapping)
