"""Skew-tolerant window functions over each key's ordered rows.

``Window.partitionBy(key)`` sends all rows of a key to one task. A :class:`Timeline` partitions by
key and chunk instead (see :mod:`frostline.operators.pieces`). Cross-chunk context, such as the
previous value or the running sum, is aggregated to one row per chunk and joined back. Any number
of window functions share one shuffle and one sort, and without a hot key the plan is the same as
for a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from frostline.operators.pieces import (
    FIRST_CHUNK_COL,
    LAST_CHUNK_COL,
    CHUNK_COL,
    SAMPLES_PER_CHUNK,
    ChunkBoundaries,
    find_chunk_boundaries,
)
from frostline.operators.scans import Scan, Value

ARRIVAL_ORDER = ("received_at", "reading_id")

_GLOBAL_KEY_COL = "_whole_stream"
_CROSS_CHUNK_COL = "_outside"


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a key.

    Methods that add columns take them as ``name=value`` and return a new timeline.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: ChunkBoundaries | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        payload: Sequence[str] = (),
    ) -> Self:
        """Sample ``df`` and split hot keys into chunks. With no keys, all rows form one timeline.

        ``df`` is read more than once, so materialize it first if it is expensive or could change.
        ``payload`` lists large pass-through columns to exclude from the sample.
        """
        if not keys:
            # A literal key would be constant-folded, eliminating the equi-join on the key.
            df = df.withColumn(_GLOBAL_KEY_COL, isnotnull(order[-1]))
            keys = [_GLOBAL_KEY_COL]
        keys, order = tuple(keys), tuple(order)
        if boundaries := find_chunk_boundaries(df.drop(*payload), keys, order):
            return cls(boundaries.assign(df), keys, order, boundaries)
        single_chunk_cols = dict.fromkeys(
            (FIRST_CHUNK_COL, LAST_CHUNK_COL, CHUNK_COL), lit(0)
        )
        return cls(df.withColumns(single_chunk_cols), keys, order, None)

    def to_frame(self) -> DataFrame:
        """Return the rows without the internal chunking columns."""
        return self.rows.drop(
            _GLOBAL_KEY_COL, CHUNK_COL, FIRST_CHUNK_COL, LAST_CHUNK_COL
        )

    def sorted_pieces(self) -> DataFrame:
        """Repartition by chunk and sort within partitions for sequential processing."""
        partitioned_df = self.rows.repartition(*self.grouping)
        return partitioned_df.sortWithinPartitions(*self.grouping, *self.order)

    @property
    def is_split(self) -> bool:
        return self.cuts is not None

    @property
    def grouping(self) -> tuple[str, ...]:
        """The columns that identify a chunk, used as the shuffle key."""
        return (CHUNK_COL, *self.keys) if self.is_split else self.keys

    @property
    def hot_rows(self) -> DataFrame:
        """Rows of the keys that were split into chunks."""
        return self.rows.filter((col(FIRST_CHUNK_COL) > 0) & (col(CHUNK_COL) > 0))

    @property
    def ordinary_rows(self) -> DataFrame:
        """Rows of the keys small enough for one task."""
        return self.rows.filter(col(FIRST_CHUNK_COL) == 0)

    @property
    def opens_piece(self) -> Column:
        return lag(lit(False), 1, True).over(self._window)

    @property
    def closes_piece(self) -> Column:
        return lead(lit(False), 1, True).over(self._window)

    @property
    def is_first(self) -> Column:
        """True on each key's first row."""
        return self.opens_piece & (col(CHUNK_COL) == col(FIRST_CHUNK_COL))

    @property
    def is_last(self) -> Column:
        """True on each key's last row."""
        return self.closes_piece & (col(CHUNK_COL) == col(LAST_CHUNK_COL))

    def with_columns(self, **columns: Column) -> Self:
        return replace(self, rows=self.rows.withColumns(columns))

    def drop(self, *names: str) -> Self:
        return replace(self, rows=self.rows.drop(*names))

    def with_previous(self, **values: Value) -> Self:
        """Add lag columns. ``values`` may only reference columns the timeline was created with."""
        lag_cols = {
            name: lag(value).over(self._window) for name, value in values.items()
        }
        if self.cuts is None:
            return self.with_columns(**lag_cols)
        boundary_df = self.cuts.rows_before_pieces().select(
            CHUNK_COL, _pack_struct(values)
        )
        joined = self.with_columns(
            **lag_cols, _is_edge=self.opens_piece
        ).with_piece_values(boundary_df)
        resolved_cols = {
            name: when(col("_is_edge"), col(_CROSS_CHUNK_COL)[name]).otherwise(
                col(name)
            )
            for name in values
        }
        return joined.with_columns(**resolved_cols).drop("_is_edge", _CROSS_CHUNK_COL)

    def scan(self, **scans: Scan) -> Self:
        """Add window functions from :mod:`frostline.operators.scans`.

        Each call makes an extra pass over the hot keys, so add independent columns in one call.
        """
        source = self.with_columns(
            **{name: _to_column(s.value) for name, s in scans.items()}
        )
        # Reference existing columns by their own names to avoid shuffling a copy.
        inputs = {
            name: s.value if isinstance(s.value, str) else name
            for name, s in scans.items()
        }
        local_cols = {
            name: s.within(inputs[name], self._window) for name, s in scans.items()
        }
        local_result = source.with_columns(**local_cols)
        if self.cuts is None:
            return local_result

        sort_key = struct(*self.order)
        chunk_window = Window.partitionBy(FIRST_CHUNK_COL).orderBy(CHUNK_COL)
        summaries = [
            s.summary(inputs[name], sort_key).alias(name) for name, s in scans.items()
        ]
        per_chunk_df = (
            source.hot_rows.groupBy(CHUNK_COL)
            .agg(F.min(FIRST_CHUNK_COL).alias(FIRST_CHUNK_COL), *summaries)
            .select(
                CHUNK_COL,
                _pack_struct(
                    {name: s.across(name, chunk_window) for name, s in scans.items()}
                ),
            )
        )
        combined_cols = {
            n: s.combine(col(n), col(_CROSS_CHUNK_COL)[n]) for n, s in scans.items()
        }
        return (
            local_result.with_piece_values(per_chunk_df)
            .with_columns(**combined_cols)
            .drop(_CROSS_CHUNK_COL)
        )

    def nearby(
        self,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        *,
        before: int = 0,
        after: int = 0,
    ) -> Self:
        """Add window columns that use at most ``before`` preceding and ``after`` following rows.

        Each chunk is temporarily padded with that many overlap rows from adjacent chunks.
        """
        if max(before, after) > SAMPLES_PER_CHUNK:
            raise ValueError(f"a piece can borrow at most {SAMPLES_PER_CHUNK} rows")
        df = self.rows.withColumn("_borrowed", lit(False))
        if self.is_split and before:
            df = df.unionByName(self._lend(before, desc, 1))
        if self.is_split and after:
            df = df.unionByName(self._lend(after, asc, -1))
        df = df.withColumns(build_columns(self._window)).filter(~col("_borrowed"))
        return replace(self, rows=df.drop("_borrowed"))

    def with_piece_values(self, per_chunk_df: DataFrame) -> Self:
        """Left-join one row per chunk. The chunk count is capped, so it is safe to broadcast."""
        added_cols = [name for name in per_chunk_df.columns if name != CHUNK_COL]
        joined_df = self.rows.join(broadcast(per_chunk_df), CHUNK_COL, "left")
        return replace(self, rows=joined_df.select(*self.rows.columns, *added_cols))

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.grouping).orderBy(*self.order)

    def _lend(
        self, num_rows: int, sort_fn: Callable[[str], Column], chunk_offset: int
    ) -> DataFrame:
        boundary_window = Window.partitionBy(CHUNK_COL).orderBy(
            *map(sort_fn, self.order)
        )
        return (
            self.hot_rows.withColumn("_depth", row_number().over(boundary_window))
            .filter(col("_depth") <= num_rows)
            .drop("_depth")
            .withColumns(
                {CHUNK_COL: col(CHUNK_COL) + chunk_offset, "_borrowed": lit(True)}
            )
        )


def build_arrival_timeline(readings: DataFrame) -> Timeline:
    """Build a timeline of each sensor's readings in arrival order."""
    return Timeline.of(readings, ["sensor_id"], ARRIVAL_ORDER)


def resume_timeline(
    state_df: DataFrame,
    new_df: DataFrame,
    key: str = "sensor_id",
    arrival: Sequence[str] = ARRIVAL_ORDER,
) -> Timeline:
    """Build a timeline of each key's state from earlier batches, then new rows in arrival order.

    ``is_new`` flags the new rows, and columns missing from either input are filled with nulls.
    ``is_last`` flags each key's last row, which is usually the state to save for the next batch.
    """
    combined_df = state_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    timeline = Timeline.of(combined_df, [key], ["is_new", *arrival])
    return timeline.with_columns(is_last=timeline.is_last)


def _to_column(value: Value) -> Column:
    return col(value) if isinstance(value, str) else value


def _pack_struct(values: dict[str, Value]) -> Column:
    return struct(
        *(_to_column(value).alias(name) for name, value in values.items())
    ).alias(_CROSS_CHUNK_COL)
