"""Byte-level helpers for finding word boundaries and removing word spans."""

import string

import numpy as np

from frostline.llm.arrays import find_true_runs
from frostline.llm.spans import Span, split_around_spans


def build_translation_table(word_characters: str) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps non-word ASCII to spaces.

    Non-ASCII characters are always treated as word characters.
    """
    word_bytes = word_characters.encode()
    return bytes(
        b if b in word_bytes or b > 127 else ord(" ") for b in bytes(range(256)).lower()
    )


ALPHANUMERIC = build_translation_table(string.ascii_lowercase + string.digits)
ALPHABETIC = build_translation_table(string.ascii_lowercase)


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def remove_word_spans(
    text: bytes, spans: list[Span], table: bytes | None = None
) -> bytes:
    """Remove the given maximal word spans, locating words after translating with ``table``.

    Separators outside the spans are preserved, so the remaining words are never merged.
    """
    if not spans:
        return text
    starts, stops = find_true_runs(
        non_whitespace_mask(np.frombuffer(text.translate(table), np.uint8))
    )
    return b"".join(
        split_around_spans(
            text, [(starts[first], stops[end - 1]) for first, end in spans]
        )
    )
