"""Exact word counts: batch, streaming, running and per language."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    replace,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.readings import tuple_text
from frostline.functions.words import line_words, solid_words
from frostline.operators.scans import running_row_count, running_sum
from frostline.operators.timeline import Timeline, resume_timeline
from frostline.sinks.datasets import KeyedStore, AppendLog
from frostline.sources.lines import RECORDED_PREFIX, is_socket, read_lines, stream_lines
from frostline.sources.tables import DOCUMENTS, TEXT_LINES
from frostline.streaming.intake import start_with_replayable_source, with_line_ids
from frostline.streaming.job import (
    Job,
    RunningQuery,
    Writes,
    build_result_and_state_writes,
)
from frostline.streaming.replay import replay

COUNT_UPDATES = AppendLog("counts", "word string, word_count bigint")
COUNT_UPDATE_LINES = AppendLog("count_lines", "line string", format="text")
LINE_COUNT_UPDATES = AppendLog(
    "counts", "word string, word_count bigint, line_count bigint"
)
RUNNING_COUNTS = AppendLog(
    "running_counts",
    "line_id bigint, word_no bigint, word string, running_count bigint",
)
LAST_COUNTS = KeyedStore(
    "last_counts", "word string, running_count bigint", keys=("word",)
)

_WORD_ORDER = (*TEXT_LINES.arrival, "word_no")


def compute_word_counts(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each word in a batch or streaming DataFrame of lines."""
    words = lines.select(explode(line_words(col("line"))).alias("word"))
    return words.groupBy("word").agg(count("*").alias("word_count"))


def count_words(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in the lines stored at ``source``."""
    return compute_word_counts(read_lines(spark, source, TEXT_LINES))


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the text lines table."""
    return count_words(spark, TEXT_LINES.path(data_dir))


def start_word_count(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> RunningQuery:
    """Emit each batch's updated word counts as rows and as ``(word,count)`` lines."""

    def process_batch(job: Job, updates: DataFrame) -> Writes:
        updates = job.cache(updates)
        line = tuple_text(col("word"), col("word_count"))
        return {
            COUNT_UPDATES: updates,
            COUNT_UPDATE_LINES: updates.withColumn("line", line),
        }

    def start_query(source_path: str) -> StreamingQuery:
        counts = compute_word_counts(stream_lines(spark, source_path, TEXT_LINES))
        return Job(spark, output).start(counts, process_batch, every, mode="update")

    return start_with_replayable_source(spark, source, output, every, start_query)


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream and return each word's latest count, which is also its maximum."""
    updates = replay(spark, start_word_count, data_dir, TEXT_LINES).read(COUNT_UPDATES)
    return updates.groupBy("word").agg(F.max("word_count").alias("word_count"))


def start_socket_word_count(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> RunningQuery:
    """Maintain per-word occurrence and line counts from ``socket://host:port`` across restarts.

    One query assigns IDs to incoming lines and persists them. A second processes each persisted
    line exactly once and emits the updated counts for every word in a batch.
    """

    def process_batch(job: Job, updates: DataFrame) -> Writes:
        return {LINE_COUNT_UPDATES: updates}

    def start_query(source_path: str) -> StreamingQuery:
        lines = stream_lines(spark, source_path, TEXT_LINES)
        counts = _count_term_and_doc_frequencies(
            lines, line_words(col("line")), "line_count"
        )
        return Job(spark, output).start(counts, process_batch, every, mode="update")

    return start_with_replayable_source(spark, source, output, every, start_query)


def socket_word_count(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Replay the text lines as simulated socket input and return each word's latest counts."""
    replay_options = {"batches": num_batches, "prefix": RECORDED_PREFIX}
    job = replay(spark, start_socket_word_count, data_dir, TEXT_LINES, **replay_options)
    max_counts = (F.max(name).alias(name) for name in ("word_count", "line_count"))
    return job.read(LINE_COUNT_UPDATES).groupBy("word").agg(*max_counts)


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of each word at every occurrence."""
    timeline = Timeline.of(
        _explode_word_occurrences(TEXT_LINES.load(spark, data_dir)),
        ["word"],
        _WORD_ORDER,
    )
    return (
        timeline.scan(running_count=running_row_count())
        .to_frame()
        .select(RUNNING_COUNTS.columns)
    )


def start_running_word_count(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Emit a running count for every word occurrence rather than once per batch."""

    def process_batch(job: Job, lines: DataFrame) -> Writes:
        lines, counter_writes = with_line_ids(job, lines)
        occurrences = _explode_word_occurrences(lines).withColumn(
            "running_count", lit(1)
        )
        timeline = resume_timeline(
            job.look_up(LAST_COUNTS, occurrences), occurrences, "word", _WORD_ORDER
        )
        counts = timeline.scan(running_count=running_sum("running_count")).to_frame()
        return (
            build_result_and_state_writes(job, counts, RUNNING_COUNTS, LAST_COUNTS)
            | counter_writes
        )

    lines = stream_lines(spark, source, TEXT_LINES)
    return Job(spark, output).start(
        lines, process_batch, every, replayable=not is_socket(source)
    )


def running_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream and return the running count emitted for each word occurrence."""
    return replay(spark, start_running_word_count, data_dir, TEXT_LINES).read(
        RUNNING_COUNTS
    )


def corpus_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus term frequency and document frequency of each word, per language."""
    text = col("text")
    for line_break in "\n\r":
        text = replace(text, lit(line_break), lit(" "))
    documents = DOCUMENTS.load_spread(spark, data_dir)
    return _count_term_and_doc_frequencies(
        documents, solid_words(text), "doc_count", "lang"
    )


def _count_term_and_doc_frequencies(
    df: DataFrame, words: Column, doc_count_col: str, *keys: str
) -> DataFrame:
    """Count occurrences (``word_count``) and containing rows (``doc_count_col``) per key and word."""
    # Append each row's distinct words to its word array so one aggregation yields both counts.
    exploded_words = posexplode(concat("words", array_distinct("words"))).alias(
        "position", "word"
    )
    is_occurrence = col("position") < col("length")
    return (
        df.select(*keys, words.alias("words"))
        .withColumn("length", size("words"))
        .select(*keys, "length", exploded_words)
        .groupBy(*keys, "word")
        .agg(
            count_if(is_occurrence).alias("word_count"),
            count_if(~is_occurrence).alias(doc_count_col),
        )
    )


def _explode_word_occurrences(lines: DataFrame) -> DataFrame:
    words = posexplode(line_words(col("line"))).alias("word_no", "word")
    zero_indexed = lines.select(*TEXT_LINES.arrival, words)
    return zero_indexed.withColumn("word_no", col("word_no").cast("bigint") + 1)
