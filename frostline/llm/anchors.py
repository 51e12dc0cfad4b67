"""Anchors (winnowing fingerprints) find candidate duplicate windows with no false negatives.

A window's anchor is the minimum hash of its n-grams. Identical windows have the same anchor, and
adjacent windows usually share one, so there are far fewer anchors than windows (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). Matching anchors do not guarantee matching windows.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from frostline.llm.arrays import mixed

# Windows hashed per chunk: small enough to fit in the CPU cache and keep counts within 16 bits.
_CHUNK_SIZE = 2**15


class AnchorRuns(NamedTuple):
    """Runs of ``count`` consecutive windows sharing an anchor, from ``start`` in text ``row``."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(
    symbols: np.ndarray, bounds: np.ndarray, window: int, ngram_size: int
) -> AnchorRuns:
    """Assign every window of the texts delimited by ``bounds`` to exactly one anchor run."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for base in range(0, len(symbols) - window + 1, _CHUNK_SIZE):
        chunk = symbols[base : base + _CHUNK_SIZE + window - 1].astype(np.uint64)
        min_hashes = _sliding_reduce(
            _sliding_reduce(chunk, ngram_size, mixed),
            window - ngram_size + 1,
            np.minimum,
        )
        is_start = np.concatenate([[True], min_hashes[1:] != min_hashes[:-1]])
        is_start[
            bounds[slice(*np.searchsorted(bounds, [base, base + len(min_hashes)]))]
            - base
        ] = True
        positions = np.flatnonzero(is_start)
        starts.append(positions + base)
        anchors.append(min_hashes[positions])
    start = np.concatenate(starts)
    anchor = np.concatenate(anchors)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(start, bounds)))
    count = np.minimum(
        np.diff(start, append=len(symbols)), bounds[row + 1] - window + 1 - start
    )
    valid = count > 0
    start = (start - bounds[row]).astype(np.int32)
    return AnchorRuns(
        row[valid], start[valid], count[valid].astype(np.uint16), anchor[valid]
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining halves that may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
