"""Archive web pages in WARC files, storing each payload once and duplicate captures as revisit records."""

import datetime as dt
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.rows import evaluate_once
from flagfall.llm.warc_source import read_warc, write_warc
from flagfall.operators.joins import look_up
from flagfall.workspace import materialize

PAGE_ID_FIELD = "Page-ID"

# Standard WARC profile URI for a revisit record with an identical payload.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: dt.datetime | None = None,
) -> None:
    """Write one WARC record for each row of ``page_id``, ``url`` and ``html``. Other columns are ignored.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the minimum id is written as a
    response and the rest as revisits. Null html becomes an empty payload and a null url becomes ``about:blank``. Rows
    with a null id, and rows tied for the minimum id, are all responses. Empty input produces an empty directory.
    """
    captures = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    # Compare payloads by SHA-256, because files with colliding SHA-1 digests are in circulation.
    captures = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("captures"))
        .filter("captures > 1")
    )
    is_revisit = F.col("page_id") > F.col("original_id")
    warc_date = (captured_at or dt.datetime.now(dt.UTC)).astimezone(dt.UTC)
    records = (
        look_up(captures, originals, "content", ["page_id", "url"], "left")
        .select("*", _payload_sha1())
        .select(
            F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id("page_id").alias("record_id"),
            F.lit(f"{warc_date:%Y-%m-%dT%H:%M:%SZ}").alias("warc_date"),
            F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
            F.when(is_revisit, _record_id("original_id")).alias("refers_to"),
            F.when(is_revisit, _SAME_PAYLOAD_PROFILE).alias("profile"),
            F.concat(F.lit("sha1:"), _base32("sha1")).alias("payload_digest"),
            F.create_map(F.lit(PAGE_ID_FIELD), F.col("page_id").cast("string")).alias(
                "headers"
            ),
            F.lit(200).alias("http_status"),
            F.lit("text/html; charset=utf-8").alias("http_content_type"),
            F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
        )
    )
    write_warc(records, path)


def list_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archived page, with the size and base32 SHA-1 computed from its stored payload.

    A revisit takes its size and digest from the response it references, with that page's id in ``refers_to``. All
    three are null if the response is missing.
    """
    page_columns = [
        F.col("headers")[PAGE_ID_FIELD.lower()].try_cast("bigint").alias("page_id"),
        "record_type",
        "target_uri",
    ]
    common_columns = ["headers", "record_type", "target_uri"]
    responses = materialize(
        read_warc(
            spark,
            path,
            [*common_columns, "record_id", "payload"],
            where="record_type = 'response'",
        )
        .select(
            *page_columns,
            "record_id",
            F.length("payload").cast("bigint").alias("payload_bytes"),
            _payload_sha1(),
        )
        .withColumn("payload_digest", _base32("sha1"))
        .drop("sha1")
    )
    originals = responses.select(
        "record_id",
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    raw_revisits = read_warc(
        spark, path, [*common_columns, "refers_to"], where="record_type = 'revisit'"
    )
    revisits = materialize(
        raw_revisits.select(*page_columns, F.col("refers_to").alias("record_id"))
    )
    referenced_originals = originals.distinct().join(
        revisits.select("record_id").distinct(), "record_id", "semi"
    )
    resolved_revisits = look_up(
        revisits, referenced_originals, "record_id", ["page_id", "target_uri"], "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        F.col("target_uri").alias("url"),
    )


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id and task retries write the same ids."""
    digest = F.md5(F.concat_ws(":", id_column, F.hex("content")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _payload_sha1() -> Column:
    return evaluate_once(sha1=F.sha1("payload"))


def _base32(hex_column: str) -> Column:
    """Convert a 40-character hex digest to 32 base32 characters, 40 bits at a time."""
    groups = (
        F.lpad(F.conv(F.substring(hex_column, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)
