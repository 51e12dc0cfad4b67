"""Type inference for stream elements that may be integers, doubles or strings."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, struct, when

# Strict JSON scalars (RFC 8259). Spark's JSON readers also accept NaN and trailing text.
# Possessive quantifiers keep matching linear and avoid stack overflows on long strings.
_JSON_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_JSON_NUMBER = rf"{_JSON_INTEGER}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'


def parse_json_element(literal: Column) -> Column:
    """Parse a JSON literal into a struct with a ``kind`` tag and one value field per type.

    ``kind`` is ``integer`` for an integer literal that fits in 64 bits, ``double`` for any other
    number, ``string`` for a string and ``other`` otherwise. Only the matching value field is set.
    """
    integer = when(
        _matches_json_pattern(literal, _JSON_INTEGER), literal.try_cast("bigint")
    )
    string = get(from_json(concat(lit("["), literal, lit("]")), "array<string>"), 0)
    return (
        when(integer.isNotNull(), _element_struct("integer", integer))
        .when(
            _matches_json_pattern(literal, _JSON_NUMBER),
            _element_struct("double", literal.try_cast("double")),
        )
        .when(
            _matches_json_pattern(literal, _JSON_STRING),
            _element_struct("string", string),
        )
        .otherwise(_element_struct("other"))
    )


def _matches_json_pattern(literal: Column, pattern: str) -> Column:
    return literal.rlike(rf"\A[ \t\n\r]*+{pattern}[ \t\n\r]*+\z")


def _element_struct(kind: str, value: Column | None = None) -> Column:
    sql_types = {"integer": "bigint", "double": "double", "string": "string"}
    fields = [
        (value if name == kind else lit(None).cast(sql_type)).alias(f"{name}_value")
        for name, sql_type in sql_types.items()
    ]
    return struct(lit(kind).alias("kind"), *fields)
