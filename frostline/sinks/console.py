"""Console sink that prints tables, streams and job outputs as ``label> (value,value)`` lines.

All rows are printed, untruncated, unless the caller sets a limit. Rows are fetched one partition
at a time. Output is at-least-once: a batch retried after a failure is printed again.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.readings import tuple_text
from frostline.sinks.datasets import TOMBSTONE_COL, Dataset

# Comma-separated datasets that streaming jobs print on write, each as ``name`` or ``name=label``.
PRINT_SETTING = "spark.frostline.print"


@dataclass(frozen=True)
class ConsoleSink:
    """A sink that prints the ``line`` column, up to ``limit`` rows per batch."""

    limit: int | None = None

    def write(self, df: DataFrame, output: str = "", batch_id: int = 0) -> None:
        lines = df.select("line")
        for (line,) in (
            lines if self.limit is None else lines.limit(self.limit)
        ).toLocalIterator():
            print(line)


def format_with_label(df: DataFrame, label: str) -> DataFrame:
    """Format rows as ``label`` and ``line``, rendering one column as is and several as a tuple."""
    columns = [coalesce(col(name).cast("string"), lit("null")) for name in df.columns]
    line = concat(
        lit(f"{label}> "), columns[0] if len(columns) == 1 else tuple_text(*columns)
    )
    return df.select(lit(label).alias("label"), line.alias("line"))


def show(df: DataFrame, label: str, limit: int | None = None) -> StreamingQuery | None:
    """Print a batch DataFrame, or start a query that prints each micro-batch of a stream."""
    lines = format_with_label(df, label)
    console = ConsoleSink(limit)
    if not df.isStreaming:
        return console.write(lines)
    writer = lines.writeStream.foreachBatch(lambda batch_df, _: console.write(batch_df))
    return writer.start(outputMode="update", queryName=label)


def print_configured_writes(
    spark: SparkSession, writes: Mapping[object, DataFrame]
) -> None:
    """Print a batch's writes for the datasets listed in the ``PRINT_SETTING`` session config."""
    entries = (
        entry.partition("=") for entry in spark.conf.get(PRINT_SETTING, "").split(",")
    )
    labels = {name.strip(): (label or name).strip() for name, _, label in entries}
    for dataset, df in writes.items():
        if isinstance(dataset, Dataset) and dataset.name in labels:
            active_rows = (
                df.filter(f"{TOMBSTONE_COL} IS NOT TRUE")
                if TOMBSTONE_COL in df.columns
                else df
            )
            show(active_rows.select(dataset.columns), labels[dataset.name])
