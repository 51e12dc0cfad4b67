"""Most frequent words in a stream: exact hourly top-N and approximate all-time counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    spark_partition_id,
)

from frostline.functions.clocks import HOUR, floor_to, from_epoch, to_epoch
from frostline.functions.words import solid_words
from frostline.operators.picking import top_per_group, upsert
from frostline.operators.routing import union
from frostline.sinks.datasets import KeyedStore, SnapshotStore
from frostline.sources.lines import stream_lines
from frostline.sources.tables import TEXT_LINES
from frostline.streaming.intake import start_with_replayable_source
from frostline.streaming.job import Job, RunningQuery, Step, Writes
from frostline.streaming.replay import replay

HOURLY_COUNTS = KeyedStore(
    "hourly_counts",
    "hour bigint, word string, word_count bigint",
    keys=("hour", "word"),
    sorted_by="hour",
)
TOP_WORDS = KeyedStore(
    "top_words",
    "hour_start timestamp_ntz, place int, word string, word_count bigint",
    keys=("hour_start",),
)
WORD_SKETCH = SnapshotStore(
    "word_sketch",
    "total_words bigint, sketch struct<sketch: binary, maxItemsTracked: int, itemDataType: string,"
    " itemDataTypeDDL: string>",
)
FREQUENT_WORDS = SnapshotStore(
    "frequent_words", "word string, estimated_count bigint, total_words bigint"
)

# A frequent-items sketch of this size overestimates a count by at most 0.022% of all words.
MAX_TRACKED_WORDS = 10_000

# A batch's per-task sketches are merged into this many groups before the final single-task merge.
SKETCH_GROUPS = 128

# Minimum estimated share of all occurrences for a word to be reported; fewer than 800 can qualify.
MIN_FREQUENT_SHARE = 0.0015
MAX_FREQUENT_WORDS = 800


def start_top_words(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    places: int = 10,
    every: str | None = None,
) -> RunningQuery:
    """Maintain the most frequent words per arrival hour, breaking ties by code point order.

    Hourly counts are persisted, so lines in late-arriving files still count towards the right hour.
    """

    def select_top_words(counts: DataFrame) -> DataFrame:
        return top_per_group(
            counts, "hour_start", [desc("word_count"), asc("word")], places
        )

    def process_batch(job: Job, words: DataFrame) -> Writes:
        hour = floor_to(to_epoch(col("received_at")), HOUR).alias("hour")
        batch_counts = job.cache(
            words.groupBy(hour, "word").agg(count("*").alias("word_count"))
        )
        grouped_counts = union(
            job.look_up(HOURLY_COUNTS, batch_counts), batch_counts
        ).groupBy(*HOURLY_COUNTS.keys)
        updates = job.cache(grouped_counts.agg(F.sum("word_count").alias("word_count")))
        # Counts never decrease, so only the current top N and the top N updated words need ranking.
        candidates = job.cache(
            select_top_words(updates.withColumn("hour_start", from_epoch(col("hour"))))
        )
        top_words = select_top_words(
            upsert(job.look_up(TOP_WORDS, candidates), candidates, "hour_start", "word")
        )
        return {HOURLY_COUNTS: updates, TOP_WORDS: top_words}

    return _start_word_stream(spark, source, output, process_batch, every)


def top_words_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per hour."""
    return replay(spark, start_top_words, data_dir, TEXT_LINES).read(TOP_WORDS)


def start_frequent_words(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> RunningQuery:
    """Track the stream's frequent words (heavy hitters), using one small sketch as state."""
    return _start_word_stream(spark, source, output, _update_sketch, every)


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word with at least 0.15% of all occurrences, and none with less than 0.12%."""
    return replay(spark, start_frequent_words, data_dir, TEXT_LINES).read(
        FREQUENT_WORDS
    )


def _update_sketch(job: Job, words: DataFrame) -> Writes:
    groups = words.withColumn("group", spark_partition_id() % SKETCH_GROUPS).groupBy(
        "group"
    )
    batch_sketches = groups.agg(
        count("*").alias("total_words"),
        expr(f"approx_top_k_accumulate(word, {MAX_TRACKED_WORDS})").alias("sketch"),
    )
    # Group by a constant so that empty input produces no row.
    sketches = union(job.read(WORD_SKETCH), batch_sketches.drop("group")).groupBy(
        lit("all")
    )
    merged = sketches.agg(
        F.sum("total_words").alias("total_words"),
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_WORDS})").alias("sketch"),
    )
    merged = job.cache(merged)
    top_words = inline(expr(f"approx_top_k_estimate(sketch, {MAX_FREQUENT_WORDS})"))
    estimates = merged.select(top_words.alias("word", "estimated_count"), "total_words")
    is_frequent = col("estimated_count") >= MIN_FREQUENT_SHARE * col("total_words")
    return {WORD_SKETCH: merged, FREQUENT_WORDS: estimates.filter(is_frequent)}


def _start_word_stream(
    spark: SparkSession,
    source: str,
    output: str,
    process_batch: Step,
    every: str | None,
) -> RunningQuery:
    def start_query(source_path: str) -> RunningQuery:
        word = explode(solid_words(col("line"))).alias("word")
        words = stream_lines(spark, source_path, TEXT_LINES).select("received_at", word)
        return Job(spark, output).start(words, process_batch, every)

    return start_with_replayable_source(spark, source, output, every, start_query)
