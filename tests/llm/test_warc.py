"""Tests for writing, normalising and reading WARC archives."""

import gzip
import hashlib
import random
import zlib

import pytest
from pyspark.sql.functions import desc

from flightlens.llm import warc
from tests.llm.texts import generate_prose, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def record(block: bytes, newline: bytes = b"\r\n") -> bytes:
    lines = [
        b"WARC/1.0",
        b"WARC-Type: resource",
        b"X-Note: folded",
        b" value",
        b"content-length: %d" % len(block),
    ]
    return newline.join([*lines, b"", block]) + b"\r\n\r\n"


def test_pages_round_trip_with_revisit_records_for_large_duplicate_payloads(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    edge_case_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00🙂\n\n"
    rows = [
        (1, "http://a/1", large_html),
        (5, "http://a/5", large_html),
        (3, None, large_html),
        (None, "http://a/0", large_html),
    ]
    rows += [
        (6, "http://a/6", small_html),
        (7, "http://a/ 7\r\nX-Page-ID: 0", small_html),
        (8, "", None),
        (9, "u", edge_case_html),
    ]
    rows += [(10, "http://a/é", generate_prose(1, 200_000))] * 2
    archive_dir = str(tmp_path / "my archives")
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2), "digest", "page", "n"
    )
    warc.archive_pages(pages, archive_dir)
    records = warc.read_records(spark, archive_dir)

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 5
        type_and_reference = ("revisit", 5) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    actual = sorted(map(tuple, warc.describe_pages(records).collect()), key=repr)
    assert actual == sorted(
        (make_expected_row(page_id, html) for page_id, _, html in rows), key=repr
    )
    records_by_id = {row.headers["warc-record-id"]: row for row in records.collect()}
    revisits = [
        row for row in records_by_id.values() if row.headers["warc-type"] == "revisit"
    ]
    payloads = [
        (row.payload, records_by_id[row.headers["warc-refers-to"]].payload)
        for row in revisits
    ]
    assert payloads == [(b"", large_html.encode())] * 3


def test_single_gzip_stream_is_split_into_one_indexed_member_per_record(
    spark, tmp_path
):
    blocks = [b"", random.Random(0).randbytes(700_000), b"WARC/1.0\r\n\r\n", b"last"]
    records = [*map(record, blocks[:-1]), record(blocks[-1], b"\n")]
    (source_dir := tmp_path / "in").mkdir()
    (source_dir / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    output_dir = tmp_path / "out"
    for _ in range(2):
        summary = warc.normalise_archives(
            spark, str(source_dir), str(output_dir)
        ).first()
    assert (summary.n_records, summary.error) == (4, None)
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "crawl.warc.gz",
        "crawl.warc.gz.index.jsonl",
    ]

    index = warc.read_index(spark, str(output_dir))
    content = (output_dir / "crawl.warc.gz").read_bytes()
    members = [
        content[row.offset : row.offset + row.length]
        for row in index.orderBy("offset").collect()
    ]
    assert (
        b"".join(members) == content
        and [zlib.decompress(member, 31) for member in members] == records
    )
    reversed_records = warc.read_records(
        spark, str(output_dir), index.filter("offset > 0").orderBy(desc("offset"))
    ).collect()
    assert [(row.payload, row.headers["x-note"]) for row in reversed_records] == [
        (b, "folded value") for b in blocks[:0:-1]
    ]


def test_corrupt_archives_keep_valid_records_and_report_errors(spark, tmp_path):
    # These archives are intentionally corrupt.
    valid_record = record(b"good")
    contents = {
        "empty": gzip.compress(b""),
        "garbage": gzip.compress(valid_record + b"<html>"),
        "plain": valid_record,
        "short": gzip.compress(valid_record + record(b"x" * 99)[:-50]),
        "torn": gzip.compress(
            valid_record + record(random.Random(0).randbytes(99_999))
        )[:-9_999],
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    summary = sorted(
        warc.normalise_archives(spark, str(tmp_path), str(tmp_path / "_out")).collect()
    )
    assert [(row.n_records, bool(row.error)) for row in summary] == [
        (0, 0),
        (1, 1),
        (0, 1),
        (1, 1),
        (1, 1),
    ]
    with pytest.raises(ValueError, match="in place"):
        warc.normalise_archives(spark, str(tmp_path), str(tmp_path))


def test_normalise_archives_rejects_output_name_collisions(spark, tmp_path):
    for day in (1, 2):
        (source_dir := tmp_path / "in" / f"day={day}").mkdir(parents=True)
        (source_dir / "crawl.warc.gz").write_bytes(gzip.compress(record(b"%d" % day)))
    with pytest.raises(ValueError, match="rewritten as crawl.warc.gz"):
        warc.normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_archive_pages_rejects_non_empty_output_directory(spark, tmp_path):
    (existing_archive := tmp_path / "earlier.warc.gz").write_bytes(
        gzip.compress(record(b"page"))
    )
    with pytest.raises(FileExistsError, match="not empty"):
        warc.archive_pages(
            spark.createDataFrame([(1, "http://a/1", "page")], PAGE_SCHEMA),
            str(tmp_path),
        )
    assert list(tmp_path.iterdir()) == [existing_archive]


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.archive_pages(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "out"))
    assert (
        warc.describe_pages(warc.read_records(spark, str(tmp_path / "out"))).collect()
        == []
    )
