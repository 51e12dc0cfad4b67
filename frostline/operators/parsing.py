"""From ``sensor_id, ts, temperature`` lines to typed readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat_ws,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    split,
    substring,
    when,
)

from frostline.functions.numbers import parse_double, parse_long, trim_padding
from frostline.functions.readings import RECORD_FORMAT

READING_FIELDS = ("sensor_id", "ts", "temperature")


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct into columns, evaluating it once per row.

    The generator blocks predicate pushdown, so downstream filters cannot trigger repeated parsing.
    """
    return inline(array(struct))


def parse_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add the three parsed fields and a rejection ``reason``, which is null for valid lines.

    Fields are comma-separated and may be padded; any after the third are ignored. The reason is
    the first of ``too_few_fields``, ``bad_ts`` and ``bad_temperature`` that applies. Only invalid
    lines keep their raw text, so that the result is cheap to cache.
    """
    fields = col("_fields")
    reading = F.struct(
        trim_padding(get(fields, 0)).alias("sensor_id"),
        parse_long(get(fields, 1)).alias("ts"),
        parse_double(get(fields, 2)).alias("temperature"),
        get(fields, 2).isNull().alias("_is_short"),
    )
    reason = (
        when(col("_is_short"), "too_few_fields")
        .when(isnull("ts"), "bad_ts")
        .when(isnull("temperature"), "bad_temperature")
    )
    return (
        lines.withColumn("_fields", split(column, ",", len(READING_FIELDS) + 1))
        .select(*lines.columns, expand_struct_once(reading))
        .withColumns({"reason": reason, column: when(reason.isNotNull(), col(column))})
        .drop("_is_short")
    )


def parse_records(records: DataFrame, column: str) -> DataFrame:
    """Parse readings published in ``RECORD_FORMAT``, with the same output as :func:`parse_lines`."""
    prefix, *_, suffix = RECORD_FORMAT.split("{}")
    text = col(column)
    payload = substring(text, len(prefix) + 1, length(text) - len(prefix + suffix))
    line = when(text.startswith(prefix) & text.endswith(suffix), payload)
    parsed = parse_lines(records.withColumn("_line", line), "_line").drop("_line")
    return parsed.withColumn(column, when(isnotnull("reason"), text))


def get_valid_readings(parsed: DataFrame, column: str = "line") -> DataFrame:
    """Return the successfully parsed readings."""
    return parsed.filter(isnull("reason")).drop("reason", column)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw invalid lines with their rejection reasons."""
    return parsed.filter(isnotnull("reason")).drop(*READING_FIELDS)


def parse_or_fail(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse lines into readings, failing the query on the first invalid line."""
    error_message = concat_ws(": ", lit("invalid reading"), "reason", column)
    validity_check = assert_true(isnull("reason"), error_message).isNull()
    return parse_lines(lines, column).filter(validity_check).drop("reason", column)
