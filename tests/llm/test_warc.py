"""Tests for reading and writing WARC files. All records, including corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.sql import datasource

from quotemill.llm.page_archive import archive_inventory, archive_pages
from quotemill.llm.warc import WarcReader, read_warc, write_warc
from quotemill.llm.warc_records import (
    CorruptArchiveError,
    RecordReader,
    format_record,
    gzip_member,
    parse_http_payload,
    read_record_range,
)
from tests.llm.corpora import LONG_TEXT, fail_tasks_once, with_conflicting_columns
from tests.plan_checks import get_physical_plan
from tests.support import (
    with_failing_column,
    moment,
    collect_sorted_rows,
    table,
    collect_sorted_values,
)

CAPTURED_AT = moment("2024-03-01 12:00")
BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\n\r\n",
    random.Random(0).randbytes(70_000),
    b"z" * 3_000_000,
]
RECORDS = [
    format_record([("Number", str(n))], block) for n, block in enumerate(BLOCKS * 2)
]
ENCODINGS = {
    "plain": b"".join(RECORDS),
    "members with lengths": b"".join(gzip_member(record, 1) for record in RECORDS),
    "members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


def record(record_type: str, uri: str | None, block: bytes = b"") -> bytes:
    year = 2027 if record_type == "request" else 2028
    headers = {
        "WARC-Type": record_type,
        "WARC-Target-URI": uri,
        "WARC-Date": f"{year}-01-01T00:00Z",
    }
    return gzip_member(format_record(headers.items(), block), 1)


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize(
    "wanted", [range(8), [0, 3, 6], []], ids=["all", "some", "none"]
)
def test_blocks_can_be_read_or_skipped_in_every_encoding(encoding, wanted):
    reader = RecordReader(io.BytesIO(ENCODINGS[encoding]))
    actual = [
        reader.block() if int(headers["number"]) in wanted else None
        for headers in reader
    ]
    assert actual == [
        block if n in wanted else None for n, block in enumerate(BLOCKS * 2)
    ]


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_truncated_file_raises_even_when_blocks_are_skipped(encoding):
    with pytest.raises(CorruptArchiveError):
        list(RecordReader(io.BytesIO(ENCODINGS[encoding][:-40])))


def read_blocks_by_range(data: bytes, split_bytes: int) -> list[list[bytes]]:
    offsets = range(0, len(data), split_bytes)
    readers = (
        read_record_range(io.BytesIO(data), start, min(start + split_bytes, len(data)))
        for start in offsets
    )
    return [[reader.block() for _ in reader] for reader in readers]


@pytest.mark.parametrize("step", [1, 7, 100, 10_000])
@pytest.mark.parametrize(
    "pack", [bytes, gzip.compress, lambda data: gzip_member(data, 0)]
)
def test_every_record_is_in_exactly_one_range(pack, step):
    blocks = [
        b"",
        BLOCKS[1],
        b"\x1f\x8b\x08" * 3,
        gzip.compress(b"a page"),
        BLOCKS[2][:300],
    ] * 2
    blocks_by_range = read_blocks_by_range(
        b"".join(pack(format_record([], block)) for block in blocks), step
    )
    assert sum(blocks_by_range, []) == blocks
    assert step > 7 or max(map(len, blocks_by_range)) == 1


def test_single_gzip_member_is_not_split_and_split_inside_nested_archive_raises():
    first_range, *other_ranges = read_blocks_by_range(ENCODINGS["one member"], 20_000)
    assert first_range == BLOCKS * 2 and other_ranges and not any(other_ranges)
    nested = record(
        "resource", "a", BLOCKS[2] + record("response", "inner") + BLOCKS[2][::-1]
    )
    with pytest.raises(CorruptArchiveError):
        read_blocks_by_range(nested, 60_000)


def test_splits_large_file_across_tasks_and_prunes_filtered_file(spark, tmp_path):
    blocks = sorted(random.Random(n).randbytes(900) for n in range(40))
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(record("resource", "u", b) for b in blocks)
    )
    (tmp_path / "broken.warc").write_bytes(b"not an archive")
    predicate = "file NOT LIKE '%broken.warc'"
    records_df = read_warc(
        spark, str(tmp_path), predicate, partition_bytes=10_000, split_above=20_000
    )
    assert collect_sorted_values(records_df, "payload") == blocks
    assert records_df.selectExpr("spark_partition_id()").distinct().count() >= 4


def test_members_are_standard_gzip_and_header_injection_is_rejected():
    assert gzip.decompress(ENCODINGS["members with lengths"]) == ENCODINGS["plain"]
    with pytest.raises(ValueError, match="line break"):
        format_record([("WARC-Target-URI", "a\r\nWARC-Type: other")], b"")


def test_http_body_is_dechunked_and_decompressed():
    headers = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\ncontent-encoding: GZIP\r\n\r\n"
    compressed = gzip.compress(b"hello")
    chunks = b"".join(
        b"%x;x\r\n%s\r\n" % (len(c), c) for c in (compressed[:11], compressed[11:], b"")
    )
    assert parse_http_payload(headers + chunks) == (404, b"hello")
    assert parse_http_payload(headers + b"stored decoded") == (404, b"stored decoded")


def test_small_files_are_packed_into_partitions(tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc.gz": 50,
        "c.warc": 40,
        "d.warc.gz.open": 9,
    }.items():
        (tmp_path / name).write_bytes(b" " * size)
    reader = WarcReader({"path": str(tmp_path), "partition_bytes": "100"}, ["file"])
    assert [len(partition.value) for partition in reader.partitions()] == [1, 2]
    filters = [
        datasource.EqualTo(("record_type",), "x"),
        datasource.IsNotNull(("payload",)),
    ]
    assert reader.pushFilters(filters) == filters[1:]


def test_filtered_out_records_are_not_decoded(spark, tmp_path):
    corrupt_record = bytearray(record("request", "b", BLOCKS[2]))
    corrupt_record[-5000:] = bytes(5000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + record("response", "a", b"body")
    )
    responses_df = read_warc(spark, str(tmp_path), "record_type = 'response'")
    assert "= response" not in get_physical_plan(responses_df)
    assert collect_sorted_rows(responses_df, "target_uri", "payload") == [
        ("a", b"body")
    ]
    assert collect_sorted_values(
        read_warc(spark, str(tmp_path), payloads=False), "target_uri"
    ) == ["a", "b"]
    with pytest.raises(Exception, match="a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_filter_pushdown_matches_spark_semantics_and_does_not_leak_across_queries(
    spark, tmp_path
):
    entries = [("request", "http://a/"), ("response", "https://b/"), ("metadata", None)]
    (tmp_path / "my a.warc.gz").write_bytes(
        b"".join(record(*entry, b"x") for entry in entries)
    )
    path = f"file:{tmp_path}/my a.warc.gz"
    unfiltered_df = read_warc(spark, path)
    for predicate in (
        "NOT target_uri LIKE 'https%' AND content_length >= 1",
        "record_type NOT IN ('request', 'other') AND NOT target_uri <=> 'https://b/'",
        "date > TIMESTAMP '2027-01-01 00:00:00Z' AND target_uri LIKE '%/' AND length(payload) = 1",
    ):
        expected = collect_sorted_values(unfiltered_df.filter(predicate), "record_type")
        assert (
            collect_sorted_values(read_warc(spark, path, predicate), "record_type")
            == expected
        )
        assert len(expected) == 1
    assert unfiltered_df.count() == 3


def test_files_roll_over_and_failed_jobs_or_task_retries_leave_no_extra_files(
    spark, tmp_path
):
    records_df = spark.range(0, 6, 1, 2).selectExpr(
        "map('N', string(id)) AS headers", "x'00' AS block"
    )
    with pytest.raises(Exception, match="broken on purpose"):
        write_warc(
            records_df.union(with_failing_column(records_df, "block")), str(tmp_path)
        )
    assert not list(tmp_path.glob("*.gz"))
    write_warc(fail_tasks_once(records_df), str(tmp_path), file_bytes=100)
    assert (
        len(list(tmp_path.glob("*.gz"))) == 4
        and read_warc(spark, str(tmp_path)).count() == 6
    )


def test_edge_case_pages_round_trip_with_large_payloads_deduplicated(spark, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "e"
    rows = [(n, "http://a/\r\n", large_html) for n in (1, 1, 3, None)]
    rows += [(4, None, small_html), (5, "", small_html), (6, "u", None), (7, "u", "")]
    rows += [(n, "u", LONG_TEXT) for n in (8, 8, 2)]
    pages_df = with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows)
    )
    archive_pages(pages_df, str(tmp_path / "odd"), CAPTURED_AT)
    revisits = {1: 3, None: 3, 2: 8}
    expected = [
        (
            n,
            len(body),
            hashlib.sha1(body).hexdigest(),
            "revisit" if n in revisits else "response",
        )
        for n, body in ((n, (html or "").encode()) for n, _, html in rows)
    ]
    actual = collect_sorted_rows(archive_inventory(spark, str(tmp_path / "odd")))
    assert Counter(actual) == Counter((*row, revisits.get(row[0])) for row in expected)
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.gz")
    )
    assert archive_bytes.count(large_html.encode()) == 1

    archive_pages(pages_df.limit(0), str(tmp_path / "none"), CAPTURED_AT)
    assert archive_inventory(spark, str(tmp_path / "none")).isEmpty()
