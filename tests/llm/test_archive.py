"""Test byte-exact round trips of pages and WARC records through the content-addressed archive."""

import base64
import gzip
import hashlib
import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import substring

from tests.llm.corpus import with_conflicting_columns
from tests.support.brute_force import read_table_rows
from tests.support.frames import assert_same_rows, make_df, collect_rows
from wakeline.llm import archive, queries, warc
from wakeline.llm.bucketed import BucketedFolder


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def expected_page_metadata(rows):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        yield page_id, len(payload), digest, record_type, first_id_by_payload.get(
            payload
        )
        first_id_by_payload.setdefault(payload, page_id)


def test_archived_pages_returns_metadata_for_every_page(spark, recorded):
    expected = list(expected_page_metadata(read_table_rows(recorded, "pages")))
    assert_same_rows(queries.archived_pages(spark, recorded), expected)


def test_edge_case_pages_round_trip_with_deduplicated_payloads(any_scale, tmp_path):
    # Synthetic WARC header injection, used as both the URL and the page body.
    forged = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nPage-ID: 666\r\nContent-Length: 0\r\n\r\n"
    rows = [(n, f"http://example.org/{n}", "<p>same</p>") for n in range(90, 10, -1)]
    rows += [
        (1, None, None),
        (2, "", ""),
        (3, forged, forged),
        (4, "ü", "é東🤖\x00" * 200_000),
    ]
    rows += [
        (None, "u", "<p>same</p>"),
        (None, "u", "no id"),
        (5, "u", "twice"),
        (5, "u", "twice"),
    ]
    path = str(tmp_path)
    archive.archive_pages(make_pages_df(any_scale, rows), path)
    warc.write_warc_files(archive.restore_records(any_scale, path), f"{path}/warc")
    records_df = warc.read_warc_files(any_scale, f"{path}/warc")

    assert_same_rows(records_df, archive.restore_records(any_scale, path))
    assert_same_rows(archive.describe_pages(records_df), expected_page_metadata(rows))
    stored_payloads = pq.read_table(tmp_path / "payloads" / "rows")[
        "payload"
    ].to_pylist()
    assert sorted(stored_payloads) == sorted(
        {(html or "").encode() for *_, html in rows}
    )


def test_external_warc_files_round_trip_exactly(any_scale, tmp_path):
    def make_record(number, content_type, block):
        header = f"WARC/1.0\r\nx-odd:  {number}\r\ncontent-type: {content_type}\r\n"
        return (
            f"{header}content-length: {len(block)}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    response = b"HTTP/1.0 200 OK\r\nServer: \xff\r\n\r\n" + bytes(range(256))
    records = [make_record(n, "application/http", response) for n in range(20)]
    records += [
        make_record(20, "text/plain", b"a\r\n\r\nb"),
        make_record(21, "text/plain", b""),
    ]
    (tmp_path / "given").mkdir()
    (tmp_path / "given" / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[:9]))
    )
    (tmp_path / "given" / "b.warc").write_bytes(b"".join(records[9:]))

    path = str(tmp_path / "archive")
    archive.archive_records(
        warc.read_warc_files(any_scale, str(tmp_path / "given")), path
    )
    warc.write_warc_files(
        archive.restore_records(any_scale, path), str(tmp_path / "rebuilt")
    )
    rebuilt = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("rebuilt/*.gz")
    )
    assert sorted(rebuilt.split(b"WARC/")) == sorted(b"".join(records).split(b"WARC/"))
    assert pq.read_table(f"{path}/payloads/rows").num_rows == 3


def test_restoring_copied_archive_does_not_shuffle_payloads(spark, tmp_path, capsys):
    rows = [(n, "u", f"<p>{n % 300}</p>") for n in range(400)]
    archive.archive_pages(make_pages_df(spark, rows), str(tmp_path / "first"))
    copy_path = shutil.copytree(tmp_path / "first", tmp_path / "it's 100% a copy")
    restored_df = archive.restore_records(spark, str(copy_path))
    assert len(restored_df.collect()) == len(rows)

    restored_df.explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    shuffles = [
        node for node in plan_nodes if re.match(r"\s*\(\d+\) ShuffleQueryStage", node)
    ]
    assert shuffles and not any(re.search(r"\bpayload#", node) for node in shuffles)
    assert not spark.catalog.listTables(pattern="bucketed_*")


def test_existing_archive_is_not_overwritten(spark, tmp_path):
    archive.archive_pages(make_pages_df(spark, [(1, "u", "old")]), str(tmp_path))
    with pytest.raises(PySparkException, match="already exists"):
        archive.archive_pages(make_pages_df(spark, [(2, "u", "new")]), str(tmp_path))
    assert collect_rows(
        archive.restore_records(spark, str(tmp_path)).select("payload")
    ) == [(b"old",)]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive.archive_pages(make_pages_df(spark, []), str(tmp_path))
    warc.write_warc_files(
        archive.restore_records(spark, str(tmp_path)), f"{tmp_path}/warc"
    )
    assert not collect_rows(
        archive.describe_pages(warc.read_warc_files(spark, f"{tmp_path}/warc"))
    )


def test_rejects_digest_collisions(any_scale, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "address_of", lambda payload: substring(payload, 1, 1))
    with pytest.raises(ValueError, match="share a digest"):
        archive.archive_pages(
            make_pages_df(any_scale, [(1, "u", "ab"), (2, "u", "ac")]), str(tmp_path)
        )


def test_detects_corrupted_payload_and_truncated_file(spark, tmp_path):
    # The payload and the WARC file are both deliberately corrupted.
    address = [hashlib.sha256(b"original").digest()]
    records = {
        "address": address,
        "header": [b"WARC/1.1\r\n\r\n"],
        "has_payload": [True],
    }
    pq.write_table(pa.table(records), tmp_path / "records")
    corrupted_df = spark.createDataFrame(
        [(address[0], b"altered")], archive.PAYLOADS_SCHEMA
    )
    payloads = BucketedFolder(
        spark, str(tmp_path / "payloads"), archive.PAYLOADS_SCHEMA, "address"
    )
    payloads.write_distinct(corrupted_df, total_bytes=7)
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")
    with pytest.raises(PySparkException, match="altered payload"):
        archive.restore_records(spark, str(tmp_path)).collect()
    with pytest.raises(PySparkException, match="does not end"):
        warc.read_warc_files(spark, str(tmp_path / "cut.warc")).collect()
