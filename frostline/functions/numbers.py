"""Parse and format numbers in the Java notation used by the sensors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    java_method,
    length,
    lit,
    try_add,
    when,
)

# Every character up to U+0020 counts as padding around a field.
PADDING_CHARS = "".join(map(chr, range(0x21)))

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_HEXADECIMAL = r"0[xX](?:\p{XDigit}+(?:\.\p{XDigit}*)?|\.\p{XDigit}+)[pP][+-]?[0-9]+"
_DOUBLE = rf"[+-]?(?:(?:{_DECIMAL}|{_HEXADECIMAL})[fFdD]?|NaN|Infinity)"

# Before Java 19, a cast prints extra digits for some values (2e23 as 1.9999999999999998E23).
# This formatter ships with Spark and prints the shortest form on every Java version.
_SHORTEST_FORMATTER = "com.fasterxml.jackson.core.io.NumberOutput"
# No two decimals of up to 15 digits parse to the same normal double, so a cast result of at most
# 15 digits plus a decimal point is already the shortest form.
_ALWAYS_SHORTEST_LENGTH = 16
_SMALLEST_NORMAL = 2.0**-1022

_SIGN_BIT = -(2**63)


def trim_padding(text: Column) -> Column:
    """Strip leading and trailing padding characters."""
    return btrim(text, lit(PADDING_CHARS))


def parse_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null if invalid or out of range."""
    return when(_matches_with_padding(text, _INTEGER), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a Java floating-point literal (``7.``, ``1e2``, ``7F``, ``0x1p3``, ``NaN``).

    Returns null for any other text, including ``nan`` and ``inf``, which a plain cast would accept.
    """
    return when(_matches_with_padding(text, _DOUBLE), text.try_cast("double"))


def double_text(value: Column) -> Column:
    """Format a double as its shortest round-trip string: ``31.0``, ``1.25E7``, ``-Infinity``."""
    shortest = java_method(lit(_SHORTEST_FORMATTER), lit("toString"), value, lit(True))
    text = value.cast("string")
    is_subnormal = (value != 0) & (F.abs(value) < _SMALLEST_NORMAL)
    return when(
        (length(text) > _ALWAYS_SHORTEST_LENGTH) | is_subnormal, shortest
    ).otherwise(text)


def wrapping_add(left: Column, right: Column) -> Column:
    """Add two bigints, wrapping around on overflow."""
    # Overflow requires matching signs. Flipping both sign bits shifts such a sum by exactly 2**64.
    flipped = (
        operand.cast("bigint").bitwiseXOR(_SIGN_BIT) for operand in (left, right)
    )
    return coalesce(try_add(left, right), try_add(*flipped))


def _matches_with_padding(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A[\x00-\x20]*+{pattern}[\x00-\x20]*+\z")
