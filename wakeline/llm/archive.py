"""A content-addressed web archive: two Parquet tables from which WARC records are rebuilt.

    payloads  address, payload: deduplicated payloads, bucketed by SHA-256 digest
    records   address, header, has_payload: the exact header bytes of every record

A digest is never trusted alone. Payloads with the same digest are compared byte for byte on write,
and every payload is verified against its address on read.

At any scale, payloads are shuffled once, into their buckets. Restoring records shuffles the headers
to match. Only heavily shared payloads are replicated, to spread their records across many tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    raise_error,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.llm import warc
from wakeline.llm.bucketed import BucketedFolder
from wakeline.plans.joins import skew_safe_join, with_group_aggregates
from wakeline.plans.scratch import checkpoint, spool, temporary_spools

PAYLOADS_SCHEMA = "address binary, payload binary"
RECORDS_SCHEMA = "address binary, header binary, has_payload boolean"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"
# Percent-encodings for characters that would break a header line.
URL_ESCAPES = {"\t": "%09", "\n": "%0A", "\r": "%0D", " ": "%20"}
RECORDS_PER_LANE = 2000
# Any address past this limit has under 1/10,000 of the records, which one task can handle.
MAX_SALTED_ADDRESSES = 10_000
# Per-record overhead added to the payload size, which bounds the number of records in a bucket.
BYTES_PER_RECORD = 512


def address_of(payload: str | Column) -> Column:
    """Return the SHA-256 digest used as the payload's content address."""
    return unhex(sha2(payload, 256))


def archive_pages(pages: DataFrame, path: str, captured_at: str = UNKNOWN_DATE) -> None:
    """Write one WARC record for each row (page_id, url, html) to a new archive.

    Among pages with identical payloads, including empty ones, the lowest id becomes the response
    record and the rest become revisit records. Null html is treated as empty and a null url as
    ``about:blank``. A null id is omitted and sorts last. Duplicate rows each get a record, at most
    one of them a response. Pages are never truncated, other columns are ignored, and empty input
    produces an empty archive.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    with temporary_spools():
        captures = pages.select(
            "page_id",
            "url",
            monotonically_increasing_id().alias("serial"),
            address_of("payload").alias("address"),
            warc.sha1_base32("payload").alias("sha1"),
            length("payload").alias("bytes"),
        )
        captures = spool(captures)
        _write_archive(
            _build_page_records(captures, captured_at), captures, pages, path
        )


def archive_records(records: DataFrame, path: str) -> None:
    """Write arbitrary WARC records (header, payload) to a new archive, unmodified."""
    with temporary_spools():
        size = length("payload").alias("bytes")
        captures = spool(
            records.select(address_of("payload").alias("address"), "header", size)
        )
        headers = captures.select(
            "address", "header", (col("bytes") > 0).alias("has_payload")
        )
        _write_archive(headers, captures, records, path)


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """The original records (header, payload). A missing or altered payload raises an error."""
    records = spark.read.schema(RECORDS_SCHEMA).parquet(f"{path}/records")
    payloads = _payload_folder(spark, path).read()
    with_payload = records.filter("has_payload")
    header_only = records.filter(~col("has_payload"))

    skewed_keys = _find_skewed_addresses(with_payload.groupBy("address").count())
    unsalted = with_payload.join(skewed_keys, "address", "left_anti")
    unsalted_joined = unsalted.join(payloads.hint("merge"), "address", "left")
    salted = with_payload.join(skewed_keys, "address").withColumn(
        "lane", pmod(xxhash64("header"), "lanes")
    )
    all_salts = explode(sequence(lit(0).cast("long"), col("lanes") - 1))
    replicated = payloads.join(skewed_keys, "address").withColumn("lane", all_salts)
    salted_joined = salted.join(replicated.hint("merge"), ["address", "lane"], "left")

    integrity_error = raise_error(
        concat(lit("Missing or altered payload "), F.hex("address"))
    )
    payload = when(address_of("payload") == col("address"), col("payload")).otherwise(
        integrity_error
    )
    record_cols = "header", payload.alias("payload")
    restored = unsalted_joined.select(*record_cols).union(
        salted_joined.select(*record_cols)
    )
    return restored.union(header_only.select("header", lit(b"")))


def describe_pages(records: DataFrame) -> DataFrame:
    """Return per-page payload metadata for records written by ``archive_pages``.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and the page
    that a revisit ``refers_to``. Sizes and digests are computed from the response payloads.
    """
    response_id = coalesce(
        warc.get_header_field("WARC-Refers-To"), warc.get_header_field("WARC-Record-ID")
    )
    parsed = checkpoint(
        records.select(
            warc.get_header_field("Page-ID").cast("long").alias("page_id"),
            warc.get_header_field("WARC-Type").alias("record_type"),
            response_id.alias("original"),
            length("payload").cast("long").alias("payload_bytes"),
            warc.sha1_base32("payload").alias("payload_digest"),
        )
    )
    payload_cols = ("payload_bytes", "payload_digest")
    responses = parsed.filter(col("record_type") == "response")
    originals = responses.select(
        "original", *payload_cols, col("page_id").alias("refers_to")
    )
    revisits = parsed.filter(col("record_type") == "revisit").drop(*payload_cols)
    revisits = skew_safe_join(revisits, originals, ["original"], "page_id", "left")
    page_metadata = responses.unionByName(revisits, allowMissingColumns=True)
    return page_metadata.select("page_id", *payload_cols, "record_type", "refers_to")


def _write_archive(
    records: DataFrame, captures: DataFrame, payloads: DataFrame, path: str
) -> None:
    """Write payloads first and records last, so that a partially written archive is unreadable."""
    aggregates = count("*").alias("count"), F.max("bytes").alias("bytes")
    address_stats = spool(captures.groupBy("address").agg(*aggregates))
    estimated_bytes = col("bytes") + col("count") * BYTES_PER_RECORD
    num_addresses, total_bytes = address_stats.agg(
        count("*"), zeroifnull(F.sum(estimated_bytes))
    ).first()

    skewed_keys = _find_skewed_addresses(address_stats)
    payloads = payloads.select(address_of("payload").alias("address"), "payload")
    deduplicated_skewed = payloads.join(skewed_keys, "address", "left_semi").distinct()
    payloads = payloads.join(skewed_keys, "address", "left_anti").union(
        deduplicated_skewed
    )
    folder = _payload_folder(records.sparkSession, path)
    folder.write_distinct(payloads, total_bytes)
    if folder.read().count() != num_addresses:
        raise ValueError(
            "Different payloads share a digest, or the input changed meanwhile."
        )
    records.write.parquet(f"{path}/records", compression="zstd")


def _payload_folder(spark: SparkSession, path: str) -> BucketedFolder:
    return BucketedFolder(spark, f"{path}/payloads", PAYLOADS_SCHEMA, "address")


def _find_skewed_addresses(address_counts: DataFrame) -> DataFrame:
    """Return each skewed ``address`` and its salt count (``lanes``), with a broadcast hint."""
    salt_counts = address_counts.select(
        "address", ceil(col("count") / RECORDS_PER_LANE).alias("lanes")
    )
    skewed_keys = (
        salt_counts.filter(col("lanes") > 1)
        .orderBy(desc("lanes"))
        .limit(MAX_SALTED_ADDRESSES)
    )
    return broadcast(checkpoint(skewed_keys))


def _build_page_records(captures: DataFrame, captured_at: str) -> DataFrame:
    sort_key = struct(col("page_id").isNull().alias("last"), "page_id", "serial")
    ranked = with_group_aggregates(
        captures, ["address"], "serial", F.min(sort_key).alias("first")
    )
    is_response = col("serial") == col("first.serial")
    url = coalesce("url", lit(UNKNOWN_URL))
    for character, escape in URL_ESCAPES.items():
        url = replace(url, lit(character), lit(escape))

    http_header = warc.build_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("bytes")},
    )
    block_bytes = length(http_header) + when(is_response, col("bytes")).otherwise(0)
    response_id = _record_id("first.page_id", "first.serial", captured_at)
    warc_header = warc.build_header_block(
        "WARC/1.1",
        {
            "WARC-Type": when(is_response, "response").otherwise("revisit"),
            "WARC-Record-ID": _record_id("page_id", "serial", captured_at),
            "WARC-Date": captured_at,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
            "WARC-Profile": when(~is_response, REVISIT_PROFILE),
            "WARC-Refers-To": when(~is_response, response_id),
            "Page-ID": col("page_id"),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": block_bytes,
        },
    )
    header = concat(warc_header, http_header)
    return ranked.select(
        "address", header.alias("header"), is_response.alias("has_payload")
    )


def _record_id(page_id_col: str, serial_col: str, captured_at: str) -> Column:
    """Build a name-based UUID for a record."""
    digest = md5(
        concat_ws("/", lit(captured_at), F.hex("address"), page_id_col, serial_col)
    )
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
