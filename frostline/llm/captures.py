"""Assemble WARC records into one nested row per capture.

A crawler writes each fetch as several records that reference each other via ``WARC-Concurrent-To``.
References can point from response to request or vice versa, and related records may be in
different files, so they are joined by record id rather than by position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from frostline.llm.scratch import hash_partition_id, store

_CAPTURE_TYPES = ("response", "revisit", "resource")
_COMPANION_TYPES = {"requests": "request", "metadata": "metadata"}
_COMPANION_FIELDS = ("record_id", "warc_head", "http_head", "payload")


def assemble_captures(records: DataFrame, records_per_row: int = 10_000) -> DataFrame:
    """Join each response, revisit and resource from ``read_records`` to its companion records.

    Adds the arrays ``requests`` and ``metadata``, sorted by record id. A record is a companion of a
    capture if either references the other, or if it references a request linked that way. To bound
    row size, a capture with more than ``records_per_row`` companions is split across several rows;
    every other capture has one row. ``part`` numbers these rows from 0.

    A capture with no companions has empty arrays. Dangling references and orphaned records are
    ignored. Records sharing an id must be identical and are deduplicated; captures with a null id
    are kept as is. Other columns pass through, and any that conflict with an output column are
    overwritten.
    """
    records = store(records.drop("part", *_COMPANION_TYPES), "archive-records").rows
    captures = records.filter(col("record_type").isin(*_CAPTURE_TYPES))
    companions = records.filter(col("record_type").isin(*_COMPANION_TYPES.values()))
    linked = _assign_parts(_link_companions(captures, companions), records_per_row)
    agg_exprs = [
        _collect_records(record_type).alias(name)
        for name, record_type in _COMPANION_TYPES.items()
    ]
    nested = linked.groupBy(col("capture").alias("record_id"), "part").agg(*agg_exprs)
    unique_captures = captures.dropna(subset="record_id").dropDuplicates(["record_id"])
    assembled = unique_captures.join(nested, "record_id", "left").unionByName(
        captures.filter(col("record_id").isNull()), allowMissingColumns=True
    )
    defaults = {"part": lit(0), **dict.fromkeys(_COMPANION_TYPES, array())}
    return assembled.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )


def _link_companions(captures: DataFrame, companions: DataFrame) -> DataFrame:
    """Pair each companion with every linked ``capture`` id, whether or not that capture exists."""
    referenced_id = explode("concurrent_to")
    refs = companions.select(referenced_id.alias("target"), "record_id")
    direct_links = (
        captures.select("record_id", referenced_id)
        .union(refs)
        .toDF("capture", "target")
    )
    requests = (
        companions.filter("record_type = 'request'").select("record_id").toDF("target")
    )
    with store(
        refs.join(requests, "target", "semi").distinct(), "via-requests"
    ) as request_refs:
        indirect_links = direct_links.join(request_refs, "target").select(
            "capture", "record_id"
        )
        links = indirect_links.union(direct_links).distinct()
        companion_data = companions.select("record_type", *_COMPANION_FIELDS)
        return store(links.join(companion_data, "record_id"), "memberships").rows


def _assign_parts(linked: DataFrame, records_per_row: int) -> DataFrame:
    part_counts = linked.groupBy("capture").agg(
        ceil(count("*") / records_per_row).alias("parts")
    )
    joined = linked.join(
        store(part_counts.filter("parts > 1"), "large-captures").rows, "capture", "left"
    )
    return joined.withColumn(
        "part", hash_partition_id(coalesce("parts", lit(1)), "record_id")
    )


def _collect_records(record_type: str) -> Column:
    record = when(col("record_type") == record_type, struct(*_COMPANION_FIELDS))
    return sort_array(collect_set(record))
