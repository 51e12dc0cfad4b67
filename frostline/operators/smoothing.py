"""Exponential smoothing over each key's timeline.

Each step is an affine map of the previous value, and affine maps compose. Each hot-key chunk thus
reduces to a single map, and the same recurrence over those maps gives each chunk's start value.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, row_number, when

from frostline.operators.pieces import FIRST_CHUNK_COL, CHUNK_COL
from frostline.operators.timeline import Timeline
from frostline.session import register_module_by_value

register_module_by_value(__name__)


def smooth(timeline: Timeline, value_col: str, weight: float) -> DataFrame:
    """Add ``smoothed``, the exponential moving average ``(1 - weight) * smoothed + weight * value``.

    The average starts at each key's first value. Values must be finite.
    """
    if not 0 < weight <= 1:
        raise ValueError("the weight of a new value must be above 0 and at most 1")
    decay = 1 - weight
    columns = timeline.to_frame().columns
    timeline = timeline.with_columns(
        _opens=timeline.opens_piece,
        _term=col(value_col) * when(timeline.is_first, 1.0).otherwise(weight),
    )
    start_value = lit(0.0)
    if timeline.is_split:
        timeline = timeline.with_piece_values(
            _compute_chunk_start_values(timeline, decay)
        )
        start_value = coalesce("_start", start_value)
    coefficients = timeline.sorted_pieces().select(
        *columns,
        when(col("_opens"), 0.0).otherwise(decay).alias("_factor"),
        (col("_term") + when(col("_opens"), decay * start_value).otherwise(0.0)).alias(
            "_term"
        ),
    )
    return _solve_linear_recurrence(coefficients).withColumnRenamed("_term", "smoothed")


def _compute_chunk_start_values(timeline: Timeline, decay: float) -> DataFrame:
    """Return the previous chunk's final smoothed value for each hot-key chunk."""
    chunk_window = Window.partitionBy(*timeline.grouping)
    rows_after = count("*").over(chunk_window) - row_number().over(
        chunk_window.orderBy(*timeline.order)
    )
    chunk_decay = when(col(CHUNK_COL) == col(FIRST_CHUNK_COL), 0.0).otherwise(
        F.pow(lit(decay), count("*"))
    )
    coefficients = (
        timeline.hot_rows.withColumn(
            "_term", col("_term") * F.pow(lit(decay), rows_after)
        )
        .groupBy(FIRST_CHUNK_COL, CHUNK_COL)
        .agg(chunk_decay.alias("_factor"), F.sum("_term").alias("_term"))
    )
    end_values = _solve_linear_recurrence(
        coefficients.repartition(FIRST_CHUNK_COL).sortWithinPartitions(CHUNK_COL)
    )
    previous_end = lag("_term").over(
        Window.partitionBy(FIRST_CHUNK_COL).orderBy(CHUNK_COL)
    )
    return end_values.select(CHUNK_COL, previous_end.alias("_start"))


def _solve_linear_recurrence(coefficients: DataFrame) -> DataFrame:
    """Replace ``_term`` with ``x[i] = _factor * x[i - 1] + _term``, in row order per partition."""
    return coefficients.mapInArrow(
        _prefix_scan, coefficients.drop("_factor").schema.toNullable()
    )


def _prefix_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compose the rows' affine maps with a vectorised Hillis-Steele scan, one batch at a time."""
    carry = 0.0
    for batch in batches:
        factor = np.array(batch["_factor"])
        term = np.array(batch["_term"])
        term[0] += factor[0] * carry
        stride = 1
        while stride < len(term):
            term[stride:] += factor[stride:] * term[:-stride]
            factor[stride:] *= factor[:-stride]
            stride *= 2
        carry = term[-1]
        yield batch.drop_columns(["_factor", "_term"]).append_column(
            "_term", pa.array(term)
        )
