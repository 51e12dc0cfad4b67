"""Split text into words, preserving case, punctuation, tabs and Unicode normalization form."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, rtrim, split, when


def line_words(line: Column) -> Column:
    """Split a line on single spaces, dropping trailing empty tokens.

    Leading and consecutive spaces produce empty tokens. An empty line yields one empty token, while
    a line containing only spaces yields none.
    """
    trimmed = rtrim(line)
    is_blank = (trimmed == "") & (line != "")
    return when(is_blank, array().cast("array<string>")).otherwise(split(trimmed, " "))


def solid_words(text: Column) -> Column:
    """Split text on spaces, dropping all empty tokens."""
    return array_remove(split(text, " "), "")
