"""A word unigram model with additive smoothing, as a baseline for other language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, log10

from frostline.llm.arrays import binary, bounds_from_sizes, find_true_runs
from frostline.llm.scoring import count_events
from frostline.llm.scratch import total
from frostline.llm.words import non_whitespace_mask


@dataclass(frozen=True)
class UnigramModel:
    """Unigram counts over ``tokens`` training tokens, with a vocabulary of size ``distinct``.

    Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an
    end-of-sequence (EOS) token. All out-of-vocabulary words share one extra vocabulary entry.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    smoothing: float

    @staticmethod
    def read_events(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the tokens and per-text offsets, using the empty string as the EOS token."""
        lines = [text.lower() + b"\n" for text in texts.to_pylist()]
        data = np.frombuffer(b"".join(lines), np.uint8)
        is_word_byte = non_whitespace_mask(data)
        starts, stops = find_true_runs(is_word_byte)
        bounds = np.searchsorted(starts, bounds_from_sizes(list(map(len, lines))))
        sizes = np.insert(stops - starts, bounds[1:], 0)
        return binary(data[is_word_byte], bounds_from_sizes(sizes)), bounds + np.arange(
            len(bounds)
        )

    def probabilities(self, events: DataFrame) -> DataFrame:
        smoothed_total = self.tokens + self.smoothing * (self.distinct + 1)
        log10p = log10((coalesce("n", lit(0)) + self.smoothing) / smoothed_total).alias(
            "log10p"
        )
        in_vocabulary = col("n").isNotNull().alias("known")
        return events.join(self.counts, "event", "left").select(
            "event", log10p, in_vocabulary
        )


def train_unigram(docs: DataFrame, smoothing: float = 0.1) -> UnigramModel:
    """Train a unigram model. A null text is treated as empty and adds only an EOS token."""
    counts = count_events(docs, UnigramModel.read_events, "binary")
    return UnigramModel(counts, total(counts, "n"), counts.count(), smoothing)
