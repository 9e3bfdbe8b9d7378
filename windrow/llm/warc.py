"""Build, parse and serialize WARC 1.1 records as DataFrame rows.

A record consists of a ``warc_header`` and an ``http_header``, both raw bytes including the trailing blank line, and a
``payload``. ``inline`` indicates whether the payload is stored in the record; a revisit record only references it.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.batches import Rows, drop_null_ids, map_rows, text_or_empty
from windrow.plans.joins import join_lookup

RECORD_SCHEMA = "warc_header binary, http_header binary, payload binary, inline boolean"
MIN_REVISIT_BYTES = 1000

_RECORD_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def page_records(
    pages: DataFrame,
    crawl_id: str = "crawl",
    fetched_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build a WARC record for each (``page_id``, ``url``, ``html``) row. The record id ends with the page id.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response and the others become revisits of it. Null html becomes an empty payload, a null url becomes
    ``about:blank``, and line breaks and spaces in a url are percent-encoded. Duplicate rows produce duplicate
    records. Payloads are never truncated. Rows with a null id are dropped, other columns are ignored, and empty
    input produces no records.
    """
    uri = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    for char in "\r\n ":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    payload = text_or_empty("html").cast("binary")
    hashed_pages = drop_null_ids(pages, "page_id").select(
        "page_id",
        uri.alias("uri"),
        payload.alias("payload"),
        content_address(payload).alias("address"),
    )
    size = F.octet_length("payload")
    canonical_pages = (
        hashed_pages.filter(size >= min_revisit_bytes)
        .groupBy("address")
        .agg(
            F.max(F.struct("page_id", "uri")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )

    def build_record_id(id_col: str) -> Column:
        return F.concat(
            F.lit(f"<urn:windrow:{crawl_id}:"), F.col(id_col).cast("string"), F.lit(">")
        )

    is_revisit = F.coalesce(F.col("original.page_id") != F.col("page_id"), F.lit(False))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": fetched_at,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("original.page_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, fetched_at),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(size),
    }
    return join_lookup(hashed_pages, canonical_pages, ["address"], "left").select(
        _build_header("WARC/1.1", warc_fields).alias("warc_header"),
        http_header.alias("http_header"),
        "payload",
        (~is_revisit).alias("inline"),
    )


def content_address(payload: Column) -> Column:
    """Return the payload's SHA-256 digest. The SHA-1 in a header can be forged, so it is unsafe as an identifier."""
    return F.unhex(F.sha2(payload, 256))


def header_field(name: str) -> Column:
    """Extract a field from ``warc_header`` by case-insensitive name. Return null if it is missing or empty."""
    value = F.regexp_extract(
        F.col("warc_header").cast("string"),
        rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)",
        1,
    )
    return F.nullif(value, F.lit(""))


def serialize_record() -> Column:
    """Serialize a record to the exact bytes stored in a WARC file."""
    return F.concat(_serialize_without_terminator(), F.lit(_RECORD_END.encode()))


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one WARC file per task to a new directory. Spark names them ``part-*.txt.gz``."""
    # Casting to string preserves the raw bytes, and the text writer commits its files safely.
    serialized_df = records.select(_serialize_without_terminator().cast("string"))
    serialized_df.write.text(path, compression=compression, lineSep=_RECORD_END)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into records, with the source ``file`` and the ``record_number`` within it.

    A task loads each file into memory as stored, so it must be under 2 GB, and decompresses it record by record.
    A truncated or invalid file fails the job with an error that names the file.
    """

    def parse_files(files: Rows) -> Rows:
        for file_path, content in files:
            stream = (
                gzip.open(io.BytesIO(content))
                if content.startswith(b"\x1f\x8b")
                else io.BytesIO(content)
            )
            try:
                yield from (
                    (file_path, index, *parts, True)
                    for index, parts in enumerate(_split_records(stream))
                )
            except (EOFError, OSError, ValueError) as error:
                raise ValueError(
                    f"{file_path} is not a whole WARC file: {error}"
                ) from error

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_rows(
        files_df, parse_files, f"file string, record_number long, {RECORD_SCHEMA}"
    )


def _build_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header as bytes, omitting fields with null values."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws("\r\n", F.lit(start_line), *lines), F.lit(_RECORD_END)
    ).cast("binary")


def _serialize_without_terminator() -> Column:
    return F.concat(
        "warc_header",
        "http_header",
        F.when(F.col("inline"), F.col("payload")).otherwise(F.lit(b"")),
    )


def _split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes, bytes]]:
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        for line in stream:
            header += line
            if not line.strip(b"\r\n"):
                break
        length_match = _CONTENT_LENGTH.search(header)
        if length_match is None:
            raise ValueError("a record has no Content-Length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_RECORD_END)) != _RECORD_END.encode():
            raise ValueError("a record does not end where its Content-Length says")
        blank_line = _HTTP_CONTENT_TYPE.search(header) and _BLANK_LINE.search(block)
        payload_start = blank_line.end() if blank_line else 0
        yield header, block[:payload_start], block[payload_start:]
