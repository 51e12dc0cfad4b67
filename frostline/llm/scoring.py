"""Score documents with count-based models that are too large to broadcast.

A model converts a text into a sequence of events, whose log probabilities sum to that of the text.
The most frequent events, up to a fixed limit, are broadcast and summed during the scan. Only rare
events are joined with the model, which keeps hot keys out of the join and avoids skew.
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from frostline.llm.arrays import bounds_from_sizes, chunk_slices
from frostline.llm.corpus import utf8_bytes
from frostline.llm.scratch import store

_CHUNK_BYTES = 2**20
_COUNT_CHUNK_BYTES = 8 * 2**20
_MAX_FREQUENT_EVENT_LENGTH = 32
_SUM_FIELDS = ("n_events", "n_known", "log10p")

# Maps binary texts to a flat event array (at least one event per text) and per-text offsets.
EventReader = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


class CountModel(Protocol):
    """A model whose ``counts`` table holds each training ``event`` and its frequency ``n``."""

    counts: DataFrame
    read_events: EventReader

    def probabilities(self, events: DataFrame) -> DataFrame:
        """Return ``log10p`` and ``known`` (seen in training) for each distinct ``event``."""


def count_events(
    docs: DataFrame, read_events: EventReader, event_type: str
) -> DataFrame:
    """Count events of the given SQL type over all full texts, pre-aggregating before the shuffle."""

    def count_partition(batches):
        for texts in (
            b[0][rows]
            for b in batches
            for rows in chunk_slices(b[0], _COUNT_CHUNK_BYTES)
        ):
            event_chunks = (
                read_events(texts[rows])[0]
                for rows in chunk_slices(texts, _CHUNK_BYTES)
            )
            chunk_counts = pa.Table.from_struct_array(
                pa.chunked_array(map(pc.value_counts, event_chunks))
            )
            totals = chunk_counts.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            yield from totals.rename_columns(["event", "n"]).to_batches()

    partial_counts = docs.select(utf8_bytes()).mapInArrow(
        count_partition, f"event {event_type}, n long"
    )
    return store(
        partial_counts.groupBy("event").agg(F.sum("n").alias("n")), "event-counts"
    ).rows


def score_documents(
    docs: DataFrame, models: Mapping[str, CountModel], frequent_events: int = 2**18
) -> DataFrame:
    """Replace ``text`` with a struct of ``n_events``, ``n_known`` and ``log10p`` for each model.

    All models share a single scan. ``frequent_events`` limits the events broadcast per model and
    does not affect the results. Null text is scored as empty. Rows are scored independently,
    regardless of id. Other columns pass through, but any that share a model's name are replaced.
    """
    inputs = docs.drop(*models).select(
        struct("*").alias("row"), utf8_bytes().alias("text")
    )
    frequent_scores = [
        _score_frequent_events(model, frequent_events) for model in models.values()
    ]
    partial_scores = inputs.select(
        monotonically_increasing_id().alias("key"),
        col("row").withField("text", lit("")).alias("row"),
        *(sums.alias(f"frequent_{i}") for i, sums in enumerate(frequent_scores)),
    )
    scored = partial_scores = store(partial_scores, "frequent-sums").rows
    score_columns = []
    for i, (name, model) in enumerate(models.items()):
        frequent, rare = col(f"frequent_{i}"), f"rare_{i}"
        events = partial_scores.select("key", explode(frequent["rare"]).alias("event"))
        scored = scored.join(
            _score_rare_events(model, events).toDF("key", rare), "key", "left"
        )
        totals = (
            frequent[field] + coalesce(col(rare)[field], lit(0))
            for field in _SUM_FIELDS
        )
        score_columns.append(
            struct(*(value.alias(f) for value, f in zip(totals, _SUM_FIELDS))).alias(
                name
            )
        )
    return scored.select("row.*", *score_columns).drop("text")


def _score_frequent_events(model: CountModel, max_events: int) -> Column:
    """Build a column with each text's frequent-event totals and its list of ``rare`` events."""
    frequent = (
        model.probabilities(_select_frequent_events(model.counts, max_events))
        .toArrow()
        .combine_chunks()
    )
    frequent_broadcast = model.counts.sparkSession.sparkContext.broadcast(frequent)
    sum_chunk = partial(_sum_frequent, model.read_events, frequent_broadcast)
    event_type = model.counts.dtypes[0][1]

    def sum_frequent(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sum_chunk(texts[rows]) for rows in chunk_slices(texts, _CHUNK_BYTES)]
        )

    schema = f"n_events long, n_known long, log10p double, rare array<{event_type}>"
    return arrow_udf(sum_frequent, schema)("text")


def _select_frequent_events(counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` frequent short events, using a count histogram to avoid a sort."""
    short_events = counts.filter(
        octet_length(col("event").cast("string")) <= _MAX_FREQUENT_EVENT_LENGTH
    )
    count_bin = floor(log2("n") * 8)
    for bin_id, bin_size in sorted(
        short_events.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (limit := limit - bin_size) < 0:
            return short_events.filter(count_bin > bin_id).select("event")
    return short_events.select("event")


def _sum_frequent(
    read_events: EventReader, shared: Broadcast, texts: pa.Array
) -> pa.StructArray:
    (events, bounds), frequent = read_events(texts), shared.value
    indices = pc.index_in(events, frequent["event"]).fill_null(len(frequent)).to_numpy()
    is_rare = indices == len(frequent)
    known, log10p = (
        np.append(frequent[name], 0)[indices] for name in ("known", "log10p")
    )
    sums = [np.add.reduceat(values, bounds[:-1]) for values in (known, log10p, is_rare)]
    rare = pa.ListArray.from_arrays(
        bounds_from_sizes(sums.pop()), events.filter(is_rare)
    )
    return pa.StructArray.from_arrays(
        [np.diff(bounds), *sums, rare], [*_SUM_FIELDS, "rare"]
    )


def _score_rare_events(model: CountModel, events: DataFrame) -> DataFrame:
    # Materialize so a skewed join can be split if an event unseen in training is frequent here.
    with store(
        model.probabilities(events.select("event").distinct()), "rare-events"
    ) as rare:
        n_known = count_if("known").alias("n_known")
        sums = struct(
            lit(0).alias("n_events"), n_known, F.sum("log10p").alias("log10p")
        )
        return store(
            events.join(rare, "event").groupBy("key").agg(sums.alias("s")), "sums"
        ).rows
