"""Read and write web archives (WARC), with support for revisit records, segmented records and chunked responses.

The reader and writer use Spark's built-in file formats, so they work with any storage backend and writes follow the
normal commit protocol. Each record is a separate gzip member, as in a ``.warc.gz`` file.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from featureworks.llm.blocks import document_rank
from featureworks.llm.frames import (
    BATCH_BYTES,
    salted_lookup_join,
    column,
    iter_rows,
    stored,
)
from featureworks.llm.warc_format import (
    MalformedRecordError,
    parse_count,
    build_chunked_response,
    escape_header_url,
    parse_records,
    serialize_record,
    extract_response_payload,
)
from featureworks.operators.joins import find_hot_keys, lookup_join

_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "page_id": "page-id",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["file", *_TEXT_FIELDS, "problem"], pa.string()),
        "payload": pa.binary(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    [
        *_RECORD_SCHEMA,
        ("origin", pa.string()),
        ("number", pa.int64()),
        ("total_length", pa.int64()),
    ]
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings for WARC output. A file holds at most ``records_per_file * segment_bytes`` bytes of content blocks."""

    segment_bytes: int = 16 * 2**10
    records_per_file: int = 4096
    chunk_bytes: int = 4096
    min_revisit_bytes: int = 100


def write_warc(
    pages: DataFrame,
    path: str,
    date: str,
    layout: ArchiveLayout = ArchiveLayout(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write the pages as WARC files to the new directory ``path``, with the ISO 8601 ``date`` as the capture time.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest ID (nulls last) becomes the response record and the others become revisit
    records. A response longer than one segment is split into continuation records, which may spill into the next file.
    The ID is stored in the ``Page-ID`` header, and a null ID or URL is omitted. Rows with the same ID, URL and payload
    are written once.
    """
    payload = F.coalesce(column(html_col), F.lit("")).cast("binary")
    df = pages.select(column(id_col).cast("bigint"), column(url_col), payload).toDF(
        "id", "url", "payload"
    )
    df = df.withColumn("digest", F.sha2("payload", 256))
    page_key = F.md5(F.to_json(F.struct("id", "url", "digest")))
    df = df.withColumn("name", page_key).withColumn(
        "rank", document_rank(F.col("id"), F.col("name"))
    )

    keys_df = stored(df.select("digest", "rank", "name"))
    digest_stats_df = keys_df.groupBy("digest").agg(
        F.min(F.struct("rank", "name")).alias("first"), F.count("*").alias("n")
    )
    duplicates_df = stored(
        digest_stats_df.where("n > 1").select(
            "digest", F.col("first.name").alias("original")
        )
    )
    joined_df = lookup_join(
        df, duplicates_df, ["digest"], "left", find_hot_keys(keys_df, ["digest"])
    )
    if not keys_df.groupBy("name").count().where("count > 1").isEmpty():
        joined_df = joined_df.dropDuplicates(["name"])

    members_df = joined_df.mapInArrow(
        partial(_compress_pages, date=date, layout=layout), "member binary"
    )
    # The text writer emits each string's raw bytes plus a line separator, which restores the gzip member's last byte.
    writer = members_df.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", layout.records_per_file
    )
    writer.text(path, compression="none", lineSep="\0")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into one row per logical record. Files are not split across tasks.

    The columns are ``file``, ``record_id``, ``record_type``, ``url``, ``date``, ``content_type``, ``page_id``,
    ``refers_to``, ``declared_digest``, ``problem`` and ``payload``. The payload is the dechunked body of an HTTP
    response, or the content block of any other record.

    Only segments are shuffled. They are grouped across files by origin record ID, sorted by segment number,
    deduplicated and validated against their total length. A record that fails validation, including a hexadecimal
    SHA-256 digest mismatch, has ``problem`` set and a null payload. A truncated file yields the records read so far,
    plus one row describing the error.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    unsegmented_df = files_df.mapInArrow(
        _read_whole_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    segments_df = files_df.mapInArrow(
        _read_segments, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    sorted_df = segments_df.repartition("origin").sortWithinPartitions(
        "origin", "number", "file"
    )
    return unsegmented_df.union(
        sorted_df.mapInArrow(_reassemble_records, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add ``original_<column>`` for each column, holding the referenced response's value for revisits and null otherwise."""
    responses_df = records.where("record_type = 'response'").dropDuplicates(
        ["record_id"]
    )
    original_cols = (column(name).alias(f"original_{name}") for name in columns)
    revisits_df = records.where(F.isnotnull("refers_to"))
    resolved_df = salted_lookup_join(
        revisits_df,
        responses_df.select(F.col("record_id").alias("refers_to"), *original_cols),
        "refers_to",
        "left",
    )
    return resolved_df.unionByName(
        records.where(F.isnull("refers_to")), allowMissingColumns=True
    )


def _record_id(page_key: str, segment_number: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.UUID(page_key), str(segment_number)).urn}>"


def _serialize_page(page: dict, date: str, layout: ArchiveLayout) -> Iterator[bytes]:
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and escape_header_url(page["url"]),
    }
    record_id = _record_id(page["name"])
    page_fields = {
        "WARC-Record-ID": record_id,
        **common_fields,
        "Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
    }
    if (
        page["original"] not in (None, page["name"])
        and len(page["payload"]) >= layout.min_revisit_bytes
    ):
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": profile,
            "WARC-Refers-To": _record_id(page["original"]),
        }
        yield serialize_record(revisit_fields | page_fields, b"")
        return
    response = build_chunked_response(page["payload"], layout.chunk_bytes)
    offsets = range(0, len(response), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, start=1):
        if segment_number == 1:
            fields = {
                "WARC-Type": "response",
                **page_fields,
                "Content-Type": "application/http;msgtype=response",
            }
        else:
            id_fields = {
                "WARC-Record-ID": _record_id(page["name"], segment_number),
                "WARC-Segment-Origin-ID": record_id,
            }
            total_length = len(response) if segment_number == len(offsets) else None
            fields = {
                "WARC-Type": "continuation",
                **id_fields,
                **common_fields,
                "WARC-Segment-Total-Length": total_length,
            }
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield serialize_record(fields, response[offset : offset + layout.segment_bytes])


def _compress_pages(
    batches: Iterator[pa.RecordBatch], date: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for page in iter_rows(batches)
        for record in _serialize_page(page, date, layout)
    )
    members = ({"member": _gzip_without_last_byte(record)} for record in records)
    return _rows_to_batches(members, pa.schema({"member": pa.binary()}), bulk="member")


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte. Records of 16 MiB or more need an extra empty member to end in zero."""
    member = gzip.compress(record, compresslevel=3, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, bulk: str = "payload"
) -> Iterator[pa.RecordBatch]:
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += len(row[bulk] or b"") + 1024
        if n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, n_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def _read_raw_records(files: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the physical records, with the raw content block as ``payload``. Only segments have an ``origin`` key."""
    for file in iter_rows(files):
        try:
            for fields, block in parse_records(file["content"]):
                record = {
                    name: fields.get(field) for name, field in _TEXT_FIELDS.items()
                }
                record |= {"file": file["path"], "payload": block}
                if (
                    "warc-segment-number" in fields
                    or record["record_type"] == "continuation"
                ):
                    record["origin"] = fields.get(
                        "warc-segment-origin-id", record["record_id"]
                    )
                    record["number"] = parse_count(fields.get("warc-segment-number"))
                    record["total_length"] = parse_count(
                        fields.get("warc-segment-total-length")
                    )
                yield record
        except MalformedRecordError as error:
            yield {"file": file["path"], "payload": None, "problem": str(error)}


def _read_whole_records(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _rows_to_batches(
        (
            _decode([record])
            for record in _read_raw_records(files)
            if "origin" not in record
        ),
        _RECORD_SCHEMA,
    )


def _read_segments(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _rows_to_batches(
        (record for record in _read_raw_records(files) if "origin" in record),
        _SEGMENT_SCHEMA,
    )


def _reassemble_records(ordered: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _rows_to_batches(
        (
            _decode(segments)
            for _, segments in groupby(iter_rows(ordered), itemgetter("origin"))
        ),
        _RECORD_SCHEMA,
    )


def _decode(raw_records: Iterable[dict]) -> dict:
    """Decode and validate a logical record from a single unsegmented record or from sorted segments."""
    parts = [
        next(duplicates)
        for _, duplicates in groupby(
            raw_records, lambda part: (part.get("number"), part["payload"])
        )
    ]
    record = parts[0]
    try:
        payload = _concat_segments(parts) if "origin" in record else record["payload"]
        if record.get("record_type") == "response" and (
            record["content_type"] or ""
        ).startswith("application/http"):
            payload = extract_response_payload(payload)
            algorithm, _, digest = (
                (record["declared_digest"] or "").lower().partition(":")
            )
            if (
                algorithm == "sha256"
                and len(digest) == 64
                and digest != hashlib.sha256(payload).hexdigest()
            ):
                raise MalformedRecordError("wrong_digest")
        return record | {"payload": payload}
    except MalformedRecordError as error:
        return record | {"payload": None, "problem": str(error)}


def _concat_segments(segments: list[dict]) -> bytes:
    segment_numbers = [segment["number"] for segment in segments]
    if len(set(segment_numbers)) < len(segment_numbers):
        raise MalformedRecordError("conflicting_segments")
    if (
        segment_numbers != list(range(1, len(segment_numbers) + 1))
        or segments[-1]["total_length"] is None
    ):
        raise MalformedRecordError("missing_segment")
    block = b"".join(segment["payload"] for segment in segments)
    if len(block) != segments[-1]["total_length"]:
        raise MalformedRecordError("wrong_total_length")
    return block
