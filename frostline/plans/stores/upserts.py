"""Streaming upserts into stores that hold the current temperature of each sensor.

Each micro-batch is first deduplicated to one row per sensor, so a hot key needs only one update. The
reading behind each value is kept in state, so late files never overwrite it with stale data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, length, lit, when
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.numbers import double_text
from frostline.functions.readings import (
    freeze_message,
    is_complete,
    has_finite_temperature,
    has_event_time,
)
from frostline.functions.temperatures import is_finite, is_freezing
from frostline.operators.picking import latest_per_key
from frostline.operators.routing import split_side_output, union
from frostline.sinks.datasets import KeyedStore, AppendLog
from frostline.sinks.jdbc import JdbcUpsertSink
from frostline.sources.tables import (
    READING_LINES,
    READINGS,
    SENSOR_TEMPERATURE,
    TEMPERATURES,
)
from frostline.streaming.intake import (
    PARSED_READINGS,
    REJECTED_READINGS,
    start_lines_stream,
    start_readings_stream,
)
from frostline.streaming.job import Job, Writes
from frostline.streaming.replay import replay

HASH_STORE = KeyedStore(SENSOR_TEMPERATURE.name, SENSOR_TEMPERATURE.schema)
TABLE_STORE = KeyedStore(TEMPERATURES.name, TEMPERATURES.schema, keys=("sensor",))
NEWEST_READINGS = KeyedStore("newest_readings", READINGS.schema)
ARCHIVE = AppendLog("archive", READINGS.schema)
LATEST_READINGS = KeyedStore("latest_readings", READINGS.schema)
FREEZE_LOG = AppendLog("freeze_alerts", f"{READINGS.schema}, message string")

# The relational table declares its sensor column as varchar(20).
MAX_SENSOR_ID_LENGTH = 20


def start_hash_upsert(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    initial: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each sensor's last received temperature as text into a hash seeded from ``initial``."""

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        latest = _get_latest_arrivals(job, readings)
        entries = latest.withColumn("temperature", double_text(col("temperature")))
        return {HASH_STORE: entries, LATEST_READINGS: latest, PARSED_READINGS: readings}

    if initial:
        Job(spark, output).seed(
            lambda: {HASH_STORE: SENSOR_TEMPERATURE.read(spark, initial)}
        )
    return start_lines_stream(spark, source, output, process_batch, every)


def hash_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all reading lines and return the resulting key-value hash."""
    initial = SENSOR_TEMPERATURE.path(data_dir)
    return replay(
        spark, start_hash_upsert, data_dir, READING_LINES, initial=initial
    ).read(HASH_STORE)


def start_table_upsert(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    initial: str | None = None,
    jdbc_url: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each sensor's last received temperature into the table, updating all matching rows.

    The table is seeded from ``initial``. Readings that violate its column constraints are
    quarantined. If ``jdbc_url`` is set, the same changes are applied to that database's
    ``temperatures`` table.
    """

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        valid, rejected = split_side_output(
            readings.withColumn("reason", _rejection_reason()), isnotnull("reason")
        )
        latest = _get_latest_arrivals(job, valid.drop("reason"))
        changes = latest.select("sensor_id", "temperature").toDF(*TABLE_STORE.columns)
        # The left join preserves an existing sensor's row count and yields one row for a new sensor.
        upserts = changes.join(
            job.look_up(TABLE_STORE, changes).select("sensor"), "sensor", "left"
        )
        writes: Writes = {
            TABLE_STORE: upserts,
            LATEST_READINGS: latest,
            REJECTED_READINGS: rejected,
        }
        if jdbc_url:
            writes[JdbcUpsertSink(jdbc_url, TABLE_STORE.name, "sensor", "temp")] = (
                changes
            )
        return writes

    if initial:
        Job(spark, output).seed(
            lambda: {TABLE_STORE: TEMPERATURES.read(spark, initial)}
        )
    return start_lines_stream(spark, source, output, process_batch, every)


def table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all reading lines and return the resulting relational table."""
    initial = TEMPERATURES.path(data_dir)
    return replay(
        spark, start_table_upsert, data_dir, READING_LINES, initial=initial
    ).read(TABLE_STORE)


def start_newest_reading_upsert(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert each sensor's latest reading by event time, so late data never overwrites it."""

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        readings = readings.filter(has_event_time() & has_finite_temperature())
        candidates = union(job.look_up(NEWEST_READINGS, readings), readings)
        latest = latest_per_key(candidates, ["sensor_id"], ["ts", *READINGS.arrival])
        return {NEWEST_READINGS: latest}

    return start_readings_stream(spark, source, output, process_batch, every)


def newest_reading_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest reading by ``ts``, breaking ties by latest arrival."""
    job = replay(spark, start_newest_reading_upsert, data_dir, READINGS)
    return job.read(NEWEST_READINGS).select(
        "sensor_id", "reading_id", "ts", "temperature"
    )


def start_multi_sink_fan_out(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Fan out to an archive, a latest-value store and a freeze log, keeping all three consistent."""

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        readings = readings.filter(is_complete())
        return {
            LATEST_READINGS: _get_latest_arrivals(job, readings),
            ARCHIVE: readings,
            FREEZE_LOG: readings.filter(is_freezing()).withColumn(
                "message", freeze_message()
            ),
        }

    return start_readings_stream(spark, source, output, process_batch, every)


def multi_sink_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's archived row count, freeze alert count and latest reading."""
    job = replay(spark, start_multi_sink_fan_out, data_dir, READINGS)
    archived = (
        job.read(ARCHIVE).groupBy("sensor_id").agg(count("*").alias("archived_rows"))
    )
    alerts = (
        job.read(FREEZE_LOG).groupBy("sensor_id").agg(count("*").alias("alert_rows"))
    )
    latest = job.read(LATEST_READINGS).select(
        "sensor_id",
        col("reading_id").alias("latest_reading_id"),
        col("temperature").alias("latest_temperature"),
    )
    counts = archived.join(alerts, "sensor_id", "left").fillna(0, ["alert_rows"])
    return counts.join(latest, "sensor_id", "left")


def _get_latest_arrivals(job: Job, readings: DataFrame) -> DataFrame:
    """Return each sensor's last reading in the batch, unless the stored reading arrived later."""
    candidates = union(
        job.look_up(LATEST_READINGS, readings).withColumn("is_new", lit(False)),
        readings.withColumn("is_new", lit(True)),
    )
    return job.cache(
        latest_per_key(candidates, ["sensor_id"], READINGS.arrival).filter("is_new")
    )


def _rejection_reason() -> Column:
    too_long = length("sensor_id") > MAX_SENSOR_ID_LENGTH
    return when(too_long, "id_too_long").when(
        ~is_finite(col("temperature")), "not_finite"
    )
