"""State with deadlines on the arrival clock, which advances on a reading from any sensor.

A deadline can expire while its sensor is idle, so a job tracks the sensors with pending deadlines.
Each batch loads state for those sensors and for the sensors in its input. Other state is untouched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from frostline.operators.picking import max_as_literal
from frostline.operators.routing import union
from frostline.sinks.datasets import KeyedStore, SnapshotStore
from frostline.streaming.job import Job, Writes

PENDING_SENSORS = SnapshotStore("waiting_sensors", "sensor_id string")
ARRIVAL_CLOCK = SnapshotStore("arrival_clock", "received_at timestamp_ntz")


def get_affected_state(job: Job, store: KeyedStore, readings: DataFrame) -> DataFrame:
    """Look up state for the sensors in ``readings`` and those with a pending deadline."""
    return job.look_up(
        store, union(readings.select("sensor_id"), job.read(PENDING_SENSORS))
    )


def arrival_clock(job: Job, rows: DataFrame) -> Column:
    """Return the latest arrival time across ``rows`` and all previous batches, as a literal."""
    return max_as_literal(
        union(rows.select("received_at"), job.read(ARRIVAL_CLOCK)), "received_at"
    )


def build_pending_state_writes(
    store: KeyedStore, rows: DataFrame, is_pending: Column, now: Column
) -> Writes:
    """Build writes for a resumed timeline's pending rows, each sensor's last row, and the clock."""
    return {
        store: rows.filter(is_pending | col("is_last")),
        PENDING_SENSORS: rows.filter(is_pending),
        ARRIVAL_CLOCK: rows.sparkSession.range(1, numPartitions=1).select(
            now.alias("received_at")
        ),
    }
