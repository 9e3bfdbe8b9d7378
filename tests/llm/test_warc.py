"""Test byte-exact round trips through the archive and WARC files. Pages and corrupted data are synthetic."""

import gzip
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, sorted_rows
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns
from windrow.llm import content_archive
from windrow.llm.content_archive import ContentArchive
from windrow.llm.warc import (
    RECORD_SCHEMA,
    header_field,
    page_records,
    read_warc_files,
    serialize_record,
    write_warc_files,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def raw_record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%b\r\ncontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


def records_with_payloads(spark, *payloads):
    return make_df(
        spark, RECORD_SCHEMA, [(b"header", None, payload, None) for payload in payloads]
    )


def test_external_warc_file_round_trips_with_deduplicated_payloads(spark, tmp_path):
    binary_payload = b"\xff\x00\r\n\r\nWARC/1.0\r\n" * 20
    response_headers = (
        b"WARC-Type: response\r\nContent-Type: application/http;msgtype=response"
    )
    records = [
        raw_record(b"WARC-Type: warcinfo\r\nX-Folded: one\r\n two", b""),
        raw_record(
            response_headers, b"HTTP/1.1 200 OK\r\nX: \xe9\r\n\r\n" + binary_payload
        ),
        raw_record(response_headers, b"HTTP/1.0 200 OK\n\n" + binary_payload),
        raw_record(b"WARC-Type: resource", binary_payload),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))

    archive = ContentArchive(spark, f"{tmp_path}/archive")
    archive.add(read_warc_files(spark, f"{tmp_path}/crawl.warc.gz"))
    assert sorted_rows(archive.payloads(), "payload") == [(b"",), (binary_payload,)]
    assert sorted_rows(
        archive.records().select("record_number", serialize_record())
    ) == list(enumerate(records))


def test_edge_case_pages_round_trip_through_archive_and_warc_files(spark, folder):
    pages = [
        (1, None, None),
        (1, None, None),
        (-2, "a b\r\nX: y", LONG_TEXT),
        (3, "u", LONG_TEXT),
        (None, "u", "x"),
    ]
    archive = ContentArchive(spark, f"{folder}/archive")
    archive.add(
        page_records(
            with_conflicting_columns(
                make_df(spark, PAGE_SCHEMA, pages), "payload", "address", "original"
            )
        )
    )
    write_warc_files(archive.records(), f"{folder}/files")

    reloaded_df = read_warc_files(spark, f"{folder}/files")
    assert sorted_rows(reloaded_df.select(serialize_record())) == sorted_rows(
        archive.records().select(serialize_record())
    )
    header_columns = [
        header_field(name)
        for name in ("WARC-Type", "warc-target-uri", "WARC-Refers-To")
    ]
    assert sorted_rows(reloaded_df.select(*header_columns, "payload")) == [
        *[("response", "about:blank", None, b"")] * 2,
        ("response", "u", None, LONG_TEXT.encode()),
        ("revisit", "a%20b%0D%0AX:%20y", "<urn:windrow:crawl:3>", b""),
    ]


def test_incremental_load_stores_only_new_payloads_and_read_detects_corruption(
    spark, folder
):
    archive = ContentArchive(spark, folder)
    archive.add(records_with_payloads(spark, b"old", None))
    archive.add(records_with_payloads(spark, b"old", b"new"))
    assert sorted_rows(archive.payloads(), "payload") == [(b"",), (b"new",), (b"old",)]
    assert sorted_rows(archive.records(), "payload") == [
        (b"",),
        (b"new",),
        (b"old",),
        (b"old",),
    ]

    (part_file,) = Path(folder, "segment=2", "payloads").glob("part-*")
    pq.write_table(
        pq.ParquetFile(part_file).read().set_column(1, "payload", pa.array([b"rot"])),
        part_file,
    )
    part_file.with_name(f".{part_file.name}.crc").unlink()
    with pytest.raises(Exception, match="missing or damaged payload"):
        archive.records().collect()


def test_content_address_collision_is_rejected(spark, folder, monkeypatch):
    monkeypatch.setattr(
        content_archive, "content_address", lambda payload: F.substring(payload, 1, 1)
    )
    archive = ContentArchive(spark, folder)
    with pytest.raises(ValueError, match="same address"):
        archive.add(records_with_payloads(spark, b"one", b"other"))
    assert archive.records().isEmpty()


def test_truncated_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        raw_record(b"WARC-Type: resource", b"content")[:-6]
    )
    with pytest.raises(Exception, match="cut.warc is not a whole WARC file"):
        read_warc_files(spark, str(tmp_path)).collect()
