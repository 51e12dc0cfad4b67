"""Test edge cases of column expressions. The malformed inputs are synthetic."""

import math
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from frostline.functions.clocks import (
    from_utc_ntz,
    from_epoch,
    to_utc_ntz,
    period_start,
    to_epoch,
)
from frostline.functions.elements import parse_json_element
from frostline.functions.numbers import double_text, parse_double, parse_long
from frostline.functions.temperatures import (
    is_freezing,
    is_high,
    is_jump,
    min_propagating_nan,
)
from frostline.functions.words import line_words, solid_words
from frostline.operators.parsing import (
    get_valid_readings,
    parse_lines,
    parse_or_fail,
    get_rejected_lines,
)
from frostline.operators.windows import Windows
from tests.comparing import collect_sorted_rows


@pytest.fixture
def assert_maps(spark):
    def check(column_fn, input_type: str, cases: dict) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {input_type}"
        )
        actual = [row[0] for row in input_df.select(column_fn(col("value"))).collect()]
        assert list(map(repr, actual)) == list(map(repr, cases.values()))

    return check


def test_parse_double_follows_java_syntax(assert_maps):
    valid = {
        "7.": 7.0,
        ".5": 0.5,
        "1e2": 100.0,
        "\t7F\r": 7.0,
        "0x1p3": 8.0,
        "-0": -0.0,
    }
    special = {
        "NaN": math.nan,
        "-NaN": math.nan,
        "+Infinity": math.inf,
        "-1e999": -math.inf,
    }
    invalid = dict.fromkeys(
        ["", ".", "nan", "inf", "7C", "1e", "0x1", "NaNf", "\u00a07", "1 2", None]
    )
    assert_maps(parse_double, "string", valid | special | invalid)


def test_parse_long_requires_ascii_digits_within_64_bits(assert_maps):
    valid = {"+005": 5, "\x00-1 ": -1, str(-(2**63)): -(2**63), "0" * 30 + "7": 7}
    invalid = dict.fromkeys(
        ["", "+", "5.0", "5.", "1e3", "\uff15", "5\x7f", str(2**63), None]
    )
    assert_maps(parse_long, "string", valid | invalid)


def test_double_text_uses_shortest_java_notation(assert_maps):
    plain = {
        31.0: "31.0",
        0.001: "0.001",
        -0.0: "-0.0",
        35.80018327300259: "35.80018327300259",
    }
    scientific = {1e7: "1.0E7", 5e-4: "5.0E-4", 2e23: "2.0E23"}
    special = {math.nan: "NaN", -math.inf: "-Infinity", None: None}
    assert_maps(double_text, "double", plain | scientific | special)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(-1e308, 1e308, allow_subnormal=False)), st.randoms())
def test_double_text_round_trips_with_fewest_digits(spark, values, rng):
    significand = rng.randrange(1, 10 ** rng.randint(1, 17))
    values = [*values, *(float(f"{significand}e{n}") for n in range(-300, 290))]
    values += [2.0**n for n in range(-1022, 1024)]
    df = spark.createDataFrame(zip(values), "value double")
    for value, text in df.select("value", double_text(col("value"))).collect():
        assert Decimal(text) == Decimal(repr(value))


def test_line_words_drops_only_trailing_empty_tokens(assert_maps):
    cases = {
        "": [""],
        "   ": [],
        "a  b ": ["a", "", "b"],
        " a": ["", "a"],
        "a\t": ["a\t"],
    }
    assert_maps(line_words, "string", cases)


def test_solid_words_drops_all_empty_tokens(assert_maps):
    assert_maps(solid_words, "string", {"": [], " a  b\tc ": ["a", "b\tc"]})


def test_elements_are_parsed_as_strict_json(assert_maps):
    long_text = '"' + "a\\n" * 50_000 + '"'
    valid = {
        " 1\n": "integer",
        "2.0": "double",
        str(2**63): "double",
        long_text: "string",
    }
    invalid = dict.fromkeys(
        ["007", "+1", "NaN", "'a'", '"a"b', '"\t"', '"\\x"', None], "other"
    )
    assert_maps(
        lambda literal: parse_json_element(literal)["kind"], "string", valid | invalid
    )


def test_timestamp_functions_ignore_session_time_zone_dst(assert_maps):
    dst_gap = datetime(2025, 3, 9, 2, 30, 7)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    assert_maps(to_epoch, "timestamp_ntz", {dst_gap: 1741487407, before_epoch: -1})
    assert_maps(from_epoch, "bigint", {1741487407: dst_gap})
    assert_maps(
        lambda ts: to_utc_ntz(from_utc_ntz(ts)), "timestamp_ntz", {dst_gap: dst_gap}
    )
    hour_start = datetime(2025, 3, 9, 2)
    assert_maps(
        lambda ts: period_start(ts, 3600), "timestamp_ntz", {dst_gap: hour_start}
    )


def test_thresholds_are_exclusive_and_never_match_nan(spark):
    rows = [
        (1, 30.0, 20.0),
        (2, 32.0, 21.9),
        (3, math.nan, 0.0),
        (4, math.inf, math.inf),
    ]
    readings_df = spark.createDataFrame(
        rows, "n int, temperature double, last_temperature double"
    )
    flagged_df = readings_df.withColumns(
        {"high": is_high(), "cold": is_freezing(), "jump": is_jump()}
    )
    assert collect_sorted_rows(flagged_df, "n", "high", "cold", "jump") == [
        (1, False, True, False),
        (2, True, False, True),
        (3, False, False, False),
        (4, True, False, False),
    ]
    assert math.isnan(readings_df.agg(min_propagating_nan("temperature")).first()[0])


def test_each_line_is_accepted_or_rejected_with_first_parse_error(spark):
    lines = ["\ts ,+1,\t2.,x,y", ",1,2", "s,1", "s,x,y", "s,1,"]
    parsed_df = parse_lines(
        spark.createDataFrame([(line,) for line in lines], "line string")
    )
    assert collect_sorted_rows(get_valid_readings(parsed_df)) == [
        ("", 1, 2.0),
        ("s", 1, 2.0),
    ]
    assert collect_sorted_rows(get_rejected_lines(parsed_df)) == [
        ("s,1", "too_few_fields"),
        ("s,1,", "bad_temperature"),
        ("s,x,y", "bad_ts"),
    ]


def test_strict_parsing_fails_on_first_malformed_line(spark):
    lines_df = spark.createDataFrame([("s,1,2",), ("s,1,ERR",)], "line string")
    assert collect_sorted_rows(parse_or_fail(lines_df.limit(1))) == [("s", 1, 2.0)]
    with pytest.raises(PySparkException, match="bad_temperature: s,1,ERR"):
        parse_or_fail(lines_df).count()


@pytest.mark.parametrize(
    "windows", [Windows(15, 5), Windows(10, 10, -28_803), Windows(7, 3, 1)]
)
def test_timestamps_are_assigned_to_exactly_their_enclosing_windows(spark, windows):
    timestamps_df = spark.range(-4, 20)
    window_starts = [
        start
        for start in range(-30, 30)
        if (start - windows.offset) % windows.slide == 0
    ]
    expected = [
        (ts, start)
        for ts in range(-4, 20)
        for start in window_starts
        if start <= ts < start + windows.size
    ]
    assert collect_sorted_rows(windows.assign(timestamps_df, col("id"))) == expected

    ended_df = timestamps_df.withColumn(
        "ended", windows.count_ended(col("id"), by=lit(15))
    )
    closed_window_ts = [ts for ts, start in expected if start + windows.size <= 15]
    assert collect_sorted_rows(ended_df) == [
        (ts, closed_window_ts.count(ts) or None) for ts in range(-4, 20)
    ]


def test_windows_reject_slide_larger_than_size():
    with pytest.raises(ValueError, match="slide"):
        Windows(size=5, slide=10)
