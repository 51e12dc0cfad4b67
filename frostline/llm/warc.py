"""Read and write web archive records (WARC 1.0 and 1.1, ISO 28500)."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    octet_length,
    regexp_extract_all,
    replace,
    sha1,
    transform,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from frostline.llm.arrays import chunk_slices
from frostline.storage import SharedPath

_CHUNK_BYTES = 2**20
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_END_OF_HTTP_HEAD = re.compile(rb"\n\r?\n")
# The base-32 alphabet produced by ``conv``, and the RFC 4648 alphabet used by WARC digests.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# Maps output columns to the WARC header fields they are extracted from.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_RECORDS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_FIELDS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "warc_head": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, without the ``sha1:`` prefix."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = transform(hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0"))
    return translate(array_join(digits, ""), _CONV_DIGITS, _BASE32_DIGITS)


def warc_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC record, omitting null fields and escaping line breaks in field values."""
    lines = [
        concat(lit(f"{name}: "), escape_line_breaks(value.cast("string")))
        for name, value in {**fields, "Content-Length": octet_length(block)}.items()
    ]
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines).cast("binary")
    return concat(header, lit(b"\r\n\r\n"), block.cast("binary"), lit(b"\r\n\r\n"))


def escape_line_breaks(value: Column) -> Column:
    """Percent-encode line breaks so that a value cannot terminate a header early."""
    return replace(replace(value, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def write_records(records: DataFrame, output_dir: str, archive_mib: int = 64) -> None:
    """Write a column of ``warc_record`` values to a new directory as ``.warc.gz`` files.

    Each record is a separate gzip member, and each file holds about ``archive_mib`` MiB before
    compression. Spark's writer commits the files, so a failed task leaves no partial output.
    """
    spark = records.sparkSession
    members = records.mapInArrow(_compress, "members binary")
    writer = members.select(col("members").cast("string")).write
    writer.option("maxRecordsPerFile", archive_mib).text(
        output_dir, "none", lineSep="\0"
    )
    for name in SharedPath(spark, output_dir).entries():
        if name.endswith(".txt"):
            archive = SharedPath(
                spark, f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
            )
            SharedPath(spark, f"{output_dir}/{name}").move_to(archive)


def read_records(
    spark: SparkSession, path: str, keep_content: bool = True
) -> DataFrame:
    """Recursively read the ``.warc`` and ``.warc.gz`` files at ``path``, one row per record.

    ``payload`` is the raw HTTP body, or the whole block for non-HTTP records. ``payload_bytes`` and
    ``payload_digest`` are computed from the payload, regardless of what the headers declare. If
    ``keep_content`` is false, response and resource payloads are dropped after computing them.

    Each task holds one file in memory at a time, still compressed. Missing fields are null, an
    empty file yields no records, and a corrupt file fails the job with an error naming it.
    """
    files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    parse = partial(_parse_files, keep_content)
    return files.select("path", "content").mapInArrow(
        parse, from_arrow_schema(_RECORDS_SCHEMA)
    )


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield chunks of concatenated gzip members, dropping the last byte of each chunk.

    The writer's NUL line separator restores that byte, which is the most significant byte of the
    last member's size field. In the rare case that it is nonzero, an empty member is appended.
    """
    for records in (
        b[rows][0] for b in batches for rows in chunk_slices(b[0], _CHUNK_BYTES)
    ):
        members = b"".join(
            zlib.compress(r, 1, _GZIP_FRAMING) for r in records.to_pylist()
        )
        if members[-1]:
            members += zlib.compress(b"", 1, _GZIP_FRAMING)
        yield pa.record_batch({"members": [members[:-1]]})


def _parse_files(
    keep_content: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, content in (file for batch in batches for file in zip(*batch.columns)):
        try:
            for header, fields, block in _split_records(
                _open_archive(content.as_buffer())
            ):
                rows.append(_as_row(header, fields, block, keep_content))
                if (
                    buffered_bytes := buffered_bytes + len(header) + len(block)
                ) > 4 * _CHUNK_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(_RECORDS_SCHEMA))
                    )
                    rows, buffered_bytes = [], 0
        except (ValueError, OSError) as error:
            raise ValueError(f"{path} is damaged: {error}") from error
    yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_RECORDS_SCHEMA)))


def _open_archive(content: pa.Buffer) -> BinaryIO:
    stream = pa.BufferReader(content)
    is_compressed = content[:2].to_pybytes() == _GZIP_MAGIC
    return io.BufferedReader(
        pa.CompressedInputStream(stream, "gzip") if is_compressed else stream
    )


def _split_records(
    stream: BinaryIO,
) -> Iterator[tuple[str, list[tuple[str, str]], bytes]]:
    """Yield ``(header, fields, block)`` for each record, with field names lowercased."""
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its version")
        lines = [version.strip()]
        while text := (line := stream.readline()).strip():
            lines.append(lines.pop() + b" " + text if line[0] in b" \t" else text)
        header = b"\r\n".join(lines).decode(errors="replace")
        parts = (line.partition(":") for line in header.split("\r\n"))
        fields = [(name.lower(), value.strip()) for name, _, value in parts]
        length = int(dict(fields).get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError("a record has no length or is cut short")
        yield header, fields, block


def _as_row(
    header: str, fields: list[tuple[str, str]], block: bytes, keep_content: bool
) -> tuple:
    fields_by_name = dict(fields)
    http_header = None
    payload = block
    if fields_by_name.get("content-type", "").lower().startswith("application/http"):
        raw_http_header, *body = _END_OF_HTTP_HEAD.split(block, maxsplit=1)
        http_header = raw_http_header.rstrip().decode(errors="replace")
        payload = b"".join(body)
    is_content = fields_by_name.get("warc-type") in ("response", "resource")
    return (
        *map(fields_by_name.get, _FIELDS.values()),
        [value for name, value in fields if name == "warc-concurrent-to"],
        header,
        http_header,
        payload if keep_content or not is_content else None,
        len(payload),
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    )
