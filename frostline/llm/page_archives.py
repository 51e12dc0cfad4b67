"""Read and write tables of web pages as WARC archives, with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    get,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    struct,
    substring,
    to_json,
    when,
)

from frostline.llm.captures import assemble_captures
from frostline.llm.corpus import id_sort_key, utf8_bytes
from frostline.llm.scratch import store
from frostline.llm.warc import payload_digest, read_records, warc_record, write_records

_NO_URL = "about:blank"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The WARC standard's profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    request: Column | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Write each (``page_id``, ``url``, ``html``) row as a WARC capture in a new directory.

    A capture consists of a response record, a metadata record with the page id and, if ``request``
    provides the HTTP request text, a request record. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as the response
    and the others as revisit records that refer to it.

    Null html is written as empty, a null url becomes ``about:blank``, and null ids sort last. Rows
    identical in all three columns get the same record ids, so they read back as one capture. Ties
    on page id are broken by record id. Other columns are ignored.
    """
    seed = sha2(to_json(struct("page_id", "url", "content")), 256)
    keyed = pages.select(
        "page_id",
        coalesce(col("url").cast("string"), lit(_NO_URL)).alias("url"),
        utf8_bytes("html").alias("payload"),
        sha2(utf8_bytes("html"), 256).alias("content"),
        lit(request).cast("string").alias("request"),
    ).withColumn("seed", seed)
    first_seed = F.min(struct(id_sort_key("page_id"), "seed"))["seed"].alias(
        "first_seed"
    )
    dedup_candidates = keyed.filter(octet_length("payload") >= min_revisit_bytes)
    duplicates = (
        dedup_candidates.groupBy("content")
        .agg(first_seed, count("*").alias("n"))
        .filter("n > 1")
    )
    with store(duplicates.drop("n"), "repeated-payloads") as originals:
        records = explode(array(*_build_capture_records(captured_at))).alias("record")
        write_records(
            keyed.join(originals, "content", "left").select(records).dropna(),
            output_dir,
        )


def read_pages(
    spark: SparkSession, input_dir: str, keep_content: bool = True
) -> DataFrame:
    """Read and assemble captures written by ``archive_pages``, resolving revisits to responses.

    Returns ``page_id`` from the metadata record, ``url``, ``html`` (null unless ``keep_content``),
    the ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type``, ``refers_to``
    (the original page id for a revisit), and ``requests``. If a revisit's response is missing, all
    columns derived from that response are null.
    """
    metadata_text = get("metadata", 0)["payload"].cast("string")
    captures = assemble_captures(read_records(spark, input_dir, keep_content)).select(
        "record_id",
        "record_type",
        "target_uri",
        "payload",
        "payload_bytes",
        "payload_digest",
        col("requests.http_head").alias("requests"),
        regexp_extract(metadata_text, r"page-id: (-?\d+)", 1)
        .try_cast("long")
        .alias("page_id"),
        coalesce("refers_to", "record_id").alias("response_id"),
    )
    captures = store(captures, "captures").rows
    response_struct = struct(
        "page_id", "payload", "payload_bytes", "payload_digest"
    ).alias("response")
    responses = captures.filter("record_type = 'response'").select(
        "response_id", response_struct
    )
    return captures.join(responses, "response_id", "left").select(
        "page_id",
        col("target_uri").alias("url"),
        col("response.payload").cast("string").alias("html"),
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("response.page_id")).alias(
            "refers_to"
        ),
        "requests",
    )


def _build_capture_records(captured_at: datetime) -> list[Column]:
    """Build the request, response or revisit, and metadata records, each linked to the previous."""
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    request_id, capture_id, metadata_id = (_record_id(col("seed"), i) for i in range(3))
    has_request = col("request").isNotNull()
    is_revisit = coalesce(col("first_seed") != col("seed"), lit(False))

    def build_headers(
        record_type: Column | str, record_id: Column, content_type: str
    ) -> dict[str, Column]:
        return {
            "WARC-Type": lit(record_type),
            "WARC-Record-ID": record_id,
            "WARC-Date": lit(warc_date),
            "WARC-Target-URI": col("url"),
            "Content-Type": lit(content_type),
        }

    request_headers = build_headers(
        "request", request_id, "application/http; msgtype=request"
    )
    capture_type = when(is_revisit, "revisit").otherwise("response")
    capture_headers = build_headers(
        capture_type, capture_id, "application/http; msgtype=response"
    ) | {
        "WARC-Concurrent-To": when(has_request, request_id),
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest(col("payload"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("first_seed"), 1)),
    }
    metadata_headers = build_headers("metadata", metadata_id, "application/warc-fields")
    http_head = format_string(_HTTP_HEAD, octet_length("payload")).cast("binary")
    return [
        when(has_request, warc_record(request_headers, col("request"))),
        warc_record(
            capture_headers,
            when(is_revisit, http_head).otherwise(concat(http_head, "payload")),
        ),
        warc_record(
            metadata_headers | {"WARC-Concurrent-To": capture_id},
            format_string("page-id: %s\r\n", "page_id"),
        ),
    ]


def _record_id(seed: Column, record_index: int) -> Column:
    """Derive a version 8 UUID from the seed hash and record index, stable across task retries."""
    spans = ((1, 8), (9, 4), (13, 3), (16, 3), (19, 12))
    hex_groups = (substring(seed, start, length) for start, length in spans)
    return format_string(f"<urn:uuid:%s-%s-8%s-{8 + record_index:x}%s-%s>", *hex_groups)
