"""Helpers for half-open ``[start, stop)`` ranges of bytes or words to remove from a text."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct

from frostline.llm.corpus import DOC_KEY

SPANS_TYPE = "array<struct<start: int, stop: int>>"

Span = tuple[int, int]


def collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect distinct ``(start, stop)`` pairs into a ``spans`` array for each document key."""
    return spans.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "stop")).alias("spans")
    )


def as_pairs(spans: list[dict] | None) -> list[Span]:
    """Convert a spans column value to ``(start, stop)`` tuples, treating null as empty."""
    return [(span["start"], span["stop"]) for span in spans or ()]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in ascending order."""
    merged: list[Span] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def split_around_spans(content: Sequence, spans: list[Span]) -> list[Sequence]:
    """Return the slices of ``content`` before, between and after already merged spans."""
    starts = [0, *(stop for _, stop in spans)]
    stops = [*(start for start, _ in spans), len(content)]
    return [content[start:stop] for start, stop in zip(starts, stops)]


def total_span_length(spans: list[Span]) -> int:
    return sum(stop - start for start, stop in spans)
