"""Synthetic texts and edge-case rows that every document operator must handle."""

import random

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "version",
    "key",
    "row",
    "start",
    "spans",
    "name",
    "event",
    "words",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. For a given seed, shorter texts are prefixes of longer ones."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzAZéß世"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with randomly selected words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    generate_text(1, 120),
    None,
    "",
    " \t\n\x0b\x0c\r",
    "Word",
    "12 + 34 = 46",
    "\x00" * 60,
    "\x00" * 70 + " \x1c no break K İ \U0001f600 CC-BY",
    generate_text(1, 120),
    generate_text(1, 120).upper(),
    f"{generate_text(2, 9)}\n{generate_text(1, 70).replace(' ', '  ')}\t{generate_text(3, 9)}",
    "again " * 200,
    "again " * 60,
]

# Duplicate rows, different texts sharing an ID, null IDs, and very long texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, -2),
    *[(20, generate_text(4, 80))] * 2,
    (20, f"{generate_text(5, 20)} {generate_text(4, 80)} {generate_text(1, 60)}"),
    *[(21, generate_text(4, 90))] * 2,
    (None, generate_text(6, 70)),
    (None, generate_text(6, 70) + " " + generate_text(4, 55)),
    (None, None),
    (2**62, generate_text(7, 40_000)),
    (2**62 + 1, replace_random_words(generate_text(7, 40_000), 0, 30)),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding conflicting columns, one of them null."""
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return df.withColumns(
        {
            name: lit(_extra_column_value(name)).cast("string")
            for name in CONFLICTING_COLUMNS
        }
    )


def align_results_to_input(result_df: DataFrame, rows: list[tuple]) -> list[Row]:
    """Assert that all input data is preserved and return the result rows in input order."""
    results = result_df.collect()
    assert sorted(repr((row.doc_id, row.text)) for row in results) == sorted(
        map(repr, rows)
    )
    assert all(
        row[name] == _extra_column_value(name)
        for row in results
        for name in CONFLICTING_COLUMNS
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    lookup = {(row.doc_id, row.text): row for row in results}
    assert all(lookup[row.doc_id, row.text] == row for row in results)
    return [lookup[row] for row in rows]


def find_duplicate_positions(rows: list[tuple], window: int) -> list[set[int]]:
    """Find, by brute force, each row's positions covered by an n-gram seen under an earlier ID."""
    ranked = [
        (float("inf") if doc_id is None else doc_id, items) for doc_id, items in rows
    ]
    first_seen = {}
    for rank, items in sorted(ranked):
        for start in range(len(items) - window + 1):
            first_seen.setdefault(items[start : start + window], rank)
    positions = []
    for rank, items in ranked:
        starts = (
            s
            for s in range(len(items) - window + 1)
            if first_seen[items[s : s + window]] < rank
        )
        positions.append(
            set().union(*(range(start, start + window) for start in starts))
        )
    return positions


def get_span_positions(spans: list[Row]) -> set[int]:
    """Assert that the spans are sorted and fully merged, and return the positions they cover."""
    assert all(
        previous.stop < current.start for previous, current in zip(spans, spans[1:])
    )
    return {position for start, stop in spans for position in range(start, stop)}


def _extra_column_value(name: str) -> str | None:
    return None if name == "key" else name.upper()
