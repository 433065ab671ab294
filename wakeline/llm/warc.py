"""WARC 1.1 utilities for building records, parsing header fields, and reading and writing files.

A record is a row with two binary columns. ``header`` holds the raw bytes before the payload (the
WARC fields and any HTTP headers), and ``payload`` holds the rest of the content block.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator, Mapping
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
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    sha1,
    substring_index,
    transform,
    translate,
)

NEWLINE = "\r\n"
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
CONTENT_LENGTH = re.compile(rb"^content-length:[ \t]*([0-9]+)[ \t]*\r$", re.I | re.M)
HTTP_BLOCK = re.compile(rb"^content-type:[ \t]*application/http", re.I | re.M)
# The Base32 alphabets used by Spark's conv() and by RFC 4648.
SPARK_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
STANDARD_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PARSED_BATCH_BYTES = 4 << 20


def sha1_base32(payload: str | Column) -> Column:
    """Return the SHA-1 digest in uppercase Base32, as used by WARC."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    base32_groups = transform(
        hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")
    )
    return translate(array_join(base32_groups, ""), SPARK_BASE32, STANDARD_BASE32)


def build_header_block(first_line: str, fields: Mapping[str, str | Column]) -> Column:
    """Build a UTF-8 header block terminated by a blank line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws(NEWLINE, lit(first_line), *lines, lit(NEWLINE)).cast("binary")


def get_header_field(name: str) -> Column:
    """Extract a WARC field's value from the ``header`` column, or null if it is missing."""
    fields = substring_index(
        make_valid_utf8(col("header").cast("string")), 2 * NEWLINE, 1
    )
    value = regexp_extract(fields, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r]*)", 1)
    return nullif(value, lit(""))


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write one gzip-compressed WARC file per partition to a new directory.

    Spark's text writer passes bytes through unchanged, and its commit protocol excludes files from
    failed or duplicate task attempts.
    """
    lines = records.select(concat("header", "payload").cast("string"))
    lines.write.text(path, compression="gzip", lineSep=2 * NEWLINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzip-compressed WARC files. A corrupt file raises an error.

    Each raw file is loaded whole by one task, subject to Spark's 2 GB limit, and decompressed
    incrementally.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_parse_files, "header binary, payload binary")


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    headers, payloads, buffered_bytes = [], [], 0
    for content in (file.as_buffer() for batch in batches for file in batch["content"]):
        stream = pa.BufferReader(content)
        if content[:2].to_pybytes() == GZIP_MAGIC:
            stream = gzip.GzipFile(fileobj=stream)
        for header, payload in _parse_records(io.BufferedReader(stream, 1 << 20)):
            headers.append(header)
            payloads.append(payload)
            buffered_bytes += len(header) + len(payload)
            if buffered_bytes >= PARSED_BATCH_BYTES:
                yield pa.record_batch({"header": headers, "payload": payloads})
                headers, payloads, buffered_bytes = [], [], 0
    if headers:
        yield pa.record_batch({"header": headers, "payload": payloads})


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError("A WARC record does not begin with its version.")
        while not header.endswith(BLANK_LINE) and (line := stream.readline()):
            header += line
        if not (length_match := CONTENT_LENGTH.search(header)):
            raise ValueError("A WARC record has no Content-Length.")
        block = stream.read(int(length_match[1]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(
                "A WARC record does not end where its Content-Length says."
            )
        if HTTP_BLOCK.search(header):
            http_header, separator, block = block.partition(BLANK_LINE)
            header += http_header + separator
        yield header, block
