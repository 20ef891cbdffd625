"""WARC reader and writer tests. The pages and corrupt records are synthetic."""

import gzip
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from featureworks.llm.queries import SCHEMAS
from featureworks.llm.warc import ArchiveLayout, read_warc, resolve_revisits, write_warc
from featureworks.llm.warc_format import (
    MalformedRecordError,
    build_chunked_response,
    parse_records,
    serialize_record,
    extract_response_payload,
)
from featureworks.sources.storage import create_small_df
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows

CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
PAYLOAD = generate_text(0, 30).encode()


def segments(record_id, length_error=0):
    response = build_chunked_response(PAYLOAD, 16)
    blocks = [response[:70], response[70:150], response[150:]]
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": f"{record_id}+",
        "WARC-Segment-Origin-ID": record_id,
    }
    last_headers = continuation_headers | {
        "WARC-Segment-Total-Length": len(response) + length_error
    }
    return [
        serialize_record(headers | {"WARC-Segment-Number": i + 1}, blocks[i])
        for i, headers in enumerate([first_headers, continuation_headers, last_headers])
    ]


@given(st.binary(), st.integers(1, 40))
def test_payload_round_trips_through_chunking_and_serialization(payload, chunk_bytes):
    ((_, block),) = parse_records(
        serialize_record({}, build_chunked_response(payload, chunk_bytes))
    )
    assert extract_response_payload(block) == payload


def test_handles_chunk_extensions_trailers_and_unchunked_bodies():
    body = b"A;note=1\r\n0123\r\n6789\r\n1 \r\nx\r\n0\r\nExpires: never\r\n\r\n"
    assert extract_response_payload(CHUNKED_RESPONSE_HEADER + body) == b"0123\r\n6789x"
    assert extract_response_payload(b"HTTP/1.0 200 OK\r\n\r\n1\r\nx") == b"1\r\nx"


@pytest.mark.parametrize(
    "body",
    [b"", b"3\r\nabc\r\n", b"2\r\nabc\r\n0\r\n\r\n", b"-1\r\n", b"F" * 30 + b"\r\nx"],
)
def test_rejects_malformed_chunk_framing(body):
    with pytest.raises(MalformedRecordError, match="bad_chunk"):
        extract_response_payload(CHUNKED_RESPONSE_HEADER + body)


def test_segments_are_reassembled_across_files_and_verified(spark, tmp_path):
    records = [
        *segments("whole"),
        *segments("twice") * 2,
        *segments("long", 1),
        *segments("gap")[::2],
    ]
    records += [*segments("open")[:2], *segments("headless")[1:], *segments("forked")]
    records.append(
        serialize_record(
            {"WARC-Segment-Origin-ID": "forked", "WARC-Segment-Number": 2}, b"other"
        )
    )
    bad_digest_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "forged",
        "Content-Type": "application/http",
    }
    records.append(
        serialize_record(
            bad_digest_headers | {"WARC-Payload-Digest": "sha256:" + "0" * 64},
            build_chunked_response(PAYLOAD, 9),
        )
    )
    random.Random(0).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]) + segments("cut")[0][:-20])
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    (tmp_path / "c.warc").write_bytes(b"no archive")

    expected_errors = [
        ("long", "wrong_total_length"),
        ("forked", "conflicting_segments"),
        ("forged", "wrong_digest"),
    ]
    expected_errors += [
        (record_id, "missing_segment") for record_id in ("gap", "open", "headless+")
    ]
    expected_errors += [(None, "truncated"), (None, "bad_header")]
    expected = [
        ("whole", None, PAYLOAD),
        ("twice", None, PAYLOAD),
        *((*error, None) for error in expected_errors),
    ]
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select("record_id", "problem", "payload"),
        expected,
    )


def test_pages_round_trip_when_segments_span_files(spark, tmp_path):
    rows = [
        (
            page_id,
            f"http://example.com/{page_id}",
            generate_text(page_id % 7, 20 * (page_id % 7)),
        )
        for page_id in range(20)
    ]
    rows.append((None, None, generate_text(3, 60)))
    pages_df = create_small_df(spark, rows + rows[:3], SCHEMAS["pages"]).selectExpr(
        "*", "1 AS payload"
    )
    layout = ArchiveLayout(segment_bytes=100, records_per_file=3, chunk_bytes=33)
    write_warc(pages_df, f"{tmp_path}/out", "2001-02-03T04:05:06Z", layout)

    records_df = resolve_revisits(
        read_warc(spark, f"{tmp_path}/out").checkpoint(), ["payload"]
    )
    assert_same_rows(
        records_df.selectExpr(
            "bigint(page_id)", "url", "string(coalesce(original_payload, payload))"
        ),
        rows,
    )
    archives = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/part-*")
    ]
    assert any(
        archive.startswith(b"WARC/1.1\r\nWARC-Type: continuation\r\n")
        for archive in archives
    )
    assert b"".join(archives).count(b"WARC-Type: revisit") == 12
