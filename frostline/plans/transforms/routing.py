"""Route readings to multiple branches and merge branches back together."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count_if, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.readings import is_complete, is_watched
from frostline.functions.temperatures import is_freezing, is_high
from frostline.operators.parsing import (
    get_valid_readings,
    parse_lines,
    get_rejected_lines,
)
from frostline.operators.rolling import offsetting_reduce, value_where
from frostline.operators.routing import (
    connect_streams,
    split_side_output,
    build_level_rules,
    filter_by_tags,
    build_status_reports,
    tag,
    union,
)
from frostline.operators.timeline import Timeline, resume_timeline
from frostline.plans.ingest.lines import QUARANTINE
from frostline.session import run_concurrently
from frostline.sinks.datasets import KeyedStore, AppendLog, Report
from frostline.sources.lines import read_numbered_lines
from frostline.sources.tables import READING_LINES, READINGS
from frostline.storage import materialize, create_scratch_folder
from frostline.streaming.intake import start_lines_stream, start_readings_stream
from frostline.streaming.job import Job, Writes, build_result_and_state_writes
from frostline.streaming.replay import replay

_LINE_READING_SCHEMA = "line_id bigint, sensor_id string, ts bigint, temperature double"
_LINE_STATUS_SCHEMA = (
    "line_id bigint, sensor_id string, temperature double, status string"
)
_BRANCH_SCHEMAS = {
    **dict.fromkeys(
        ["reduced", "high", "low", "all", "union", "prefix"], _LINE_READING_SCHEMA
    ),
    "status": _LINE_STATUS_SCHEMA,
}

BRANCH_REPORTS = {
    name: Report(name, schema) for name, schema in _BRANCH_SCHEMAS.items()
}
BRANCH_LOGS = {
    name: AppendLog(name, schema) for name, schema in _BRANCH_SCHEMAS.items()
}
LAST_REDUCED = KeyedStore("last_reduced", _LINE_READING_SCHEMA)
TAGGED_READINGS = Report(
    "tagged", f"{READINGS.schema}, tag string", partition_by=("tag",)
)
STATUS_BOARD = KeyedStore(
    "status_board",
    "sensor_id string, status string, temperature double, status_since timestamp_ntz,"
    " warning_count bigint, health_count bigint, flips bigint",
)

SELECTED_TAGS = ("freezing", "watched")


def fan_out_lines(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse lines once and write seven branches to separate directories.

    ``high`` and ``low`` split the readings, ``all`` selects both tags and ``union`` recombines the
    two. ``status`` combines warnings and health reports, ``prefix`` contains the watched sensors and
    ``reduced`` is the rolling reduce. Returns the union of all branches with a ``branch`` column.
    """
    parsed = materialize(parse_lines(read_numbered_lines(spark, source)), "parsed")
    readings = get_valid_readings(parsed)
    reduced = offsetting_reduce(
        Timeline.of(readings, ["sensor_id"], READING_LINES.arrival)
    )
    branches = {"reduced": reduced.to_frame(), **_build_stateless_branches(readings)}
    outputs = {QUARANTINE: get_rejected_lines(parsed)} | {
        BRANCH_REPORTS[name]: df for name, df in branches.items()
    }
    run_concurrently(
        spark, [partial(sink.replace, df, output) for sink, df in outputs.items()]
    )
    return _union_branches(
        {name: sink.read(spark, output) for name, sink in BRANCH_REPORTS.items()}
    )


def transform_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch fan-out and return one row per valid line and matching branch."""
    return fan_out_lines(
        spark, READING_LINES.path(data_dir), create_scratch_folder(spark, "branches")
    )


def start_fan_out(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Stream lines to the seven branches of ``fan_out_lines``, with exactly-once writes to each."""

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        readings = readings.withColumnRenamed("reading_id", "line_id")
        previous_state = job.look_up(LAST_REDUCED, readings)
        reduced = offsetting_reduce(
            resume_timeline(previous_state, readings, arrival=READING_LINES.arrival)
        )
        writes = build_result_and_state_writes(
            job, reduced.to_frame(), BRANCH_LOGS["reduced"], LAST_REDUCED
        )
        return writes | {
            BRANCH_LOGS[name]: df
            for name, df in _build_stateless_branches(readings).items()
        }

    return start_lines_stream(spark, source, output, process_batch, every)


def transform_fan_out_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming fan-out and return one row per valid line and matching branch."""
    job = replay(spark, start_fan_out, data_dir, READING_LINES)
    return _union_branches({name: job.read(log) for name, log in BRANCH_LOGS.items()})


def route_by_tags(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write each reading to a partition for each of its tags and return the tagged readings."""
    rules = {**build_level_rules(), "freezing": is_freezing(), "watched": is_watched()}
    tagged = tag(READINGS.read(spark, source).filter(is_complete()), rules)
    TAGGED_READINGS.replace(tagged.withColumn("tag", explode("tags")), output)
    return tagged


def multi_tag_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reading tagged ``freezing`` or ``watched``, listing all of its tags."""
    tagged = route_by_tags(
        spark, READINGS.path(data_dir), create_scratch_folder(spark, "tags")
    )
    selected = filter_by_tags(tagged, *SELECTED_TAGS)
    return selected.drop("received_at").withColumn("tags", array_join("tags", ","))


def start_status_board(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain each sensor's current status, status start time and transition count."""
    return start_readings_stream(spark, source, output, _update_status_board, every)


def warning_health_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all readings and return the resulting status board."""
    return replay(spark, start_status_board, data_dir, READINGS).read(STATUS_BOARD)


def _build_stateless_branches(readings: DataFrame) -> dict[str, DataFrame]:
    tagged = tag(readings, build_level_rules())
    high = filter_by_tags(tagged, "high")
    low = filter_by_tags(tagged, "low")
    return {
        "high": high,
        "low": low,
        "all": filter_by_tags(tagged, "high", "low"),
        "union": union(high, low),
        "prefix": readings.filter(is_watched()),
        "status": build_status_reports(high, low),
    }


def _union_branches(branches: dict[str, DataFrame]) -> DataFrame:
    return connect_streams(
        *(df.select(lit(name).alias("branch"), "*") for name, df in branches.items())
    )


def _update_status_board(job: Job, readings: DataFrame) -> Writes:
    low, high = split_side_output(readings.filter(is_complete()), is_high())
    # Treat each sensor's stored row as the report that started its current status.
    previous_state = job.look_up(STATUS_BOARD, readings).withColumnRenamed(
        "status_since", "received_at"
    )
    is_warning = col("status") == "warning"
    reports = resume_timeline(
        previous_state, build_status_reports(high, low)
    ).with_previous(warned=is_warning)
    warning_flag = col("warns")
    is_new = col("is_new")
    is_last = col("is_last")
    status_changed_at = when(
        ~warning_flag.eqNullSafe(col("warned")), col("received_at")
    )
    increments = {
        "warning_count": is_new & warning_flag,
        "health_count": is_new & ~warning_flag,
        "flips": warning_flag != col("warned"),
    }
    updated = (
        reports.with_columns(warns=is_warning)
        .to_frame()
        .fillna(0, list(increments))
        .groupBy("sensor_id")
        .agg(
            value_where(is_last, "warns").alias("warns"),
            value_where(is_last, "temperature").alias("temperature"),
            F.max(status_changed_at).alias("status_since"),
            *(
                (F.sum(name) + count_if(condition)).alias(name)
                for name, condition in increments.items()
            ),
        )
    )
    status = when(warning_flag, "warning").otherwise("health")
    return {STATUS_BOARD: updated.withColumn("status", status)}
