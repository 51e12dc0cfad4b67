"""Test helpers for long-running streaming queries."""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql.streaming import StreamingQuery


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    try:
        yield query
    finally:
        query.stop()


def count_input_rows(query: StreamingQuery) -> int:
    """Return the total input row count of the query's recently completed micro-batches."""
    return sum(progress.numInputRows for progress in query.recentProgress)


def wait_until(condition: Callable[[], bool], timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.05)
