"""Test that Timeline matches native window functions while splitting hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    lag,
    lead,
    lit,
    raise_error,
    repeat,
    row_number,
    when,
)

from frostline.operators import pieces, scans
from frostline.operators.timeline import Timeline
from frostline.plans.alerts.rises import rise_alert_event_time
from tests.comparing import collect_sorted_rows


@pytest.fixture
def rows(spark):
    """Return skewed data with two hot keys (one null), mostly tied timestamps and sparse values."""
    row_id = col("id")
    key = when(row_id % 5 < 2, "hot").when(
        row_id % 5 == 2, (row_id % 40).cast("string")
    )
    return spark.range(1500).select(
        "id",
        key.alias("key"),
        when(row_id % 7 == 0, row_id * 37 % 11).otherwise(5).alias("instant"),
        when((row_id % 3 == 0) & ~row_id.between(300, 700), row_id * 31 % 101).alias(
            "value"
        ),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_scans_match_native_window_functions(rows, keys, either_way):
    window = Window.partitionBy(*keys).orderBy("instant", "id")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    cases = [
        (
            scans.next_non_null("value"),
            first("value", True).over(window.rowsBetween(1, end)),
        ),
        (scans.first_value("value"), first("value", True).over(window)),
        (
            scans.preceding_max("value"),
            F.max("value").over(window.rowsBetween(start, -1)),
        ),
        (scans.running_min("value"), F.min("value").over(window)),
        (scans.running_sum("value"), F.sum("value").over(window)),
        (scans.total("value"), F.sum("value").over(window.rowsBetween(start, end))),
        (scans.running_row_count(), row_number().over(window)),
    ]
    timeline = Timeline.of(rows, keys, ["instant", "id"])
    actual = timeline.scan(**{f"c{n}": scan for n, (scan, _) in enumerate(cases)})
    expected = rows.withColumns(
        {f"c{n}": native_expr for n, (_, native_expr) in enumerate(cases)}
    )
    assert collect_sorted_rows(actual.to_frame()) == collect_sorted_rows(expected)


def test_bounded_frames_lag_and_boundary_flags_match_native_window_functions(
    rows, either_way
):
    def build_rolling_sum(window):
        return {"around": F.sum("value").over(window.rowsBetween(-16, 3))}

    window = Window.partitionBy("key").orderBy("instant", "id")
    timeline = Timeline.of(rows, ["key"], ["instant", "id"])
    actual = (
        timeline.nearby(build_rolling_sum, before=16, after=3)
        .with_previous(before="value")
        .with_columns(first=timeline.is_first, last=timeline.is_last)
    )
    native_exprs = {
        "before": lag("value").over(window),
        "first": lag("id").over(window).isNull(),
        "last": lead("id").over(window).isNull(),
    }
    assert collect_sorted_rows(actual.to_frame()) == collect_sorted_rows(
        rows.withColumns(build_rolling_sum(window) | native_exprs)
    )


def test_nearby_rejects_overlap_larger_than_guaranteed_chunk_size(rows):
    with pytest.raises(ValueError, match="borrow"):
        Timeline.of(rows, ["key"], ["id"]).nearby(
            dict, before=pieces.SAMPLES_PER_CHUNK + 1
        )


def test_hot_keys_are_split_evenly_despite_tied_timestamps(rows, splitting):
    timeline = Timeline.of(rows, ["key"], ["instant", "id"])
    assert (
        timeline.rows.groupBy(*timeline.grouping).count().agg(F.max("count")).first()[0]
        == 16
    )


def test_chunk_size_grows_to_stay_within_broadcast_limit(rows, splitting, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_CUTS", 20)
    boundaries = Timeline.of(rows, [], ["id"]).cuts
    assert 10 <= boundaries.rows_before_pieces().count() <= 25


def test_chunk_boundaries_respect_byte_limit_and_exclude_payload(
    rows, splitting, monkeypatch
):
    monkeypatch.setattr(pieces, "MAX_CUT_BYTES", 20_000)
    wide_df = rows.withColumn("line", repeat(lit("x"), 1000))
    assert (
        10 <= Timeline.of(wide_df, [], ["id"]).cuts.rows_before_pieces().count() <= 25
    )
    boundary_df = Timeline.of(
        wide_df, [], ["id"], payload=["line"]
    ).cuts.rows_before_pieces()
    assert "line" not in boundary_df.columns and boundary_df.count() > 90


def test_sampling_skips_value_columns_without_hot_keys(spark):
    failing_column = raise_error("the value was read").cast("double").alias("value")
    df = spark.range(50_000).select(
        "id", (col("id") % 100).alias("key"), failing_column
    )
    assert not Timeline.of(df, ["key"], ["id"]).is_split


def test_timer_rule_plan_has_one_shuffle_and_one_sort(spark, small_dir, capsys):
    rise_alert_event_time(spark, small_dir).explain("formatted")
    plan_tree, _, plan_details = capsys.readouterr().out.partition("\n\n")
    assert (plan_tree.count("Exchange"), plan_tree.count("Sort")) == (1, 1)
    assert "LessThan(ts,4294967296)" in plan_details
