"""Rolling reductions, run detection and exact quantiles over a timeline."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from frostline.functions.numbers import wrapping_add
from frostline.operators.scans import (
    first_value,
    next_non_null,
    running_row_count,
    running_sum,
    total,
)
from frostline.operators.timeline import Timeline

# Offsets that offsetting_reduce adds to the previous result's timestamp and to each new temperature.
REDUCE_SECONDS = 1
REDUCE_DEGREES = 10.0


def offsetting_reduce(
    timeline: Timeline,
    offset_seconds: int = REDUCE_SECONDS,
    offset_degrees: float = REDUCE_DEGREES,
) -> Timeline:
    """Reduce each sensor's readings pairwise, emitting every intermediate result.

    The first reading is unchanged. Each later result has the previous result's ``ts`` plus
    ``offset_seconds`` (with 64-bit wraparound) and the new temperature plus ``offset_degrees``.
    """
    numbered = timeline.scan(_no=running_row_count(), _first_ts=first_value("ts"))
    steps = col("_no") - 1
    temperature = col("temperature")
    return numbered.with_columns(
        ts=wrapping_add(col("_first_ts"), steps * offset_seconds),
        temperature=when(steps == 0, temperature).otherwise(
            temperature + offset_degrees
        ),
    ).drop("_no", "_first_ts")


def runs(timeline: Timeline, label: str, clock: str = "received_at") -> DataFrame:
    """Return the first row of each run of consecutive equal labels. Labels must not be null.

    Adds the per-key ``run_no``, the run's ``reading_count``, and the ``clock`` values of its last
    row (``ended_at``) and of the following row (``next_started_at``).
    """
    row_number = col("_no")
    is_run_start = col("_opens")
    is_last = col("_is_last")
    # A run ends on the row before the next run starts, or on its key's last row.
    end_at_previous = _ending(row_number - 1, col("_before_at"), col(clock))
    end_at_current = _ending(row_number, col(clock), lit(None))
    annotated = (
        timeline.with_columns(_is_last=timeline.is_last)
        .with_previous(_before=label, _before_at=clock)
        .scan(_no=running_row_count())
        .with_columns(_opens=~col(label).eqNullSafe(col("_before")))
        .scan(
            run_no=running_sum(is_run_start.cast("int")),
            _ending=next_non_null(
                when(is_run_start, end_at_previous).when(is_last, end_at_current)
            ),
        )
    )
    run_end = coalesce("_ending", end_at_current)
    return annotated.rows.filter(is_run_start).select(
        *timeline.to_frame().columns,
        "run_no",
        (run_end["last_no"] - row_number + 1).alias("reading_count"),
        run_end["last_at"].alias("ended_at"),
        run_end["next_at"].alias("next_started_at"),
    )


def value_where(condition: Column, column: str) -> Column:
    """Aggregate a group to the column's value on the single row that matches the condition."""
    return F.max(when(condition, col(column)))


def exact_quantiles(
    rows: DataFrame, key: str, value: str, row_id: str, **quantiles: Fraction
) -> DataFrame:
    """Return each key's ``value_count`` n and, for each ``name=q``, the value at rank ceil(q * n)."""
    by_value = Timeline.of(rows.select(key, value, row_id), [key], [value, row_id])
    ranked = by_value.scan(_rank=running_row_count(), _count=total(lit(1))).to_frame()

    def quantile(q: Fraction) -> Column:
        reaches_rank = col("_rank") * q.denominator >= col("_count") * q.numerator
        return F.min(when(reaches_rank, col(value)))

    return ranked.groupBy(key).agg(
        count("*").alias("value_count"),
        *(quantile(q).alias(name) for name, q in quantiles.items()),
    )


def _ending(last_no: Column, last_at: Column, next_at: Column) -> Column:
    return struct(
        last_no.alias("last_no"), last_at.alias("last_at"), next_at.alias("next_at")
    )
