"""Tests for writing and scanning WARC files. All pages and file corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from flagfall.llm import queries
from flagfall.llm.page_archive import archive_pages, list_archived_pages
from flagfall.llm.warc_records import (
    WarcFormatError,
    encode_record,
    gzip_member,
    scan_records,
)
from flagfall.llm.warc_source import WarcReader, read_warc, write_warc
from flagfall.session import create_local_df
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpus import stored_rows, with_clashing_columns, write_corpus

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
NESTED_RECORD = encode_record({"WARC-Type": "resource"}, b"inner")
HTTP_RECORD_HEADERS = {
    "WARC-Type": "response",
    "Content-Type": "application/http; msgtype=response",
}
RECORDS = [
    encode_record({"WARC-Type": "warcinfo"}, b""),
    encode_record(
        HTTP_RECORD_HEADERS,
        b"HTTP/1.1 404 Not Found\r\nContent-Type: text/plain\r\n\r\n" + NESTED_RECORD,
    ),
    b"WARC/1.0\r\nwarc-type: metadata\r\nNote: folded\r\n line\r\nNote: twice\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n",
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "one gzip stream": gzip.compress(b"".join(RECORDS)),
    "gzip members": b"".join(map(gzip.compress, RECORDS)),
    "members with skip lengths": b"".join(map(gzip_member, RECORDS)),
}


def scan(content: bytes):
    return scan_records(io.BufferedReader(io.BytesIO(content)), len(content))


def expected_listing(pages, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        original_id = min(
            (
                other_id
                for other_id, body in payloads
                if body == payload and other_id is not None
            ),
            default=None,
        )
        is_revisit = (
            page_id not in (None, original_id) and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, "revisit" if is_revisit else "response", (
            original_id if is_revisit else None
        )


@pytest.mark.parametrize("content", LAYOUTS.values(), ids=LAYOUTS)
def test_scans_every_layout_with_and_without_payloads(content):
    assert [record.fields["warc-type"] for record in scan(content)] == [
        "warcinfo",
        "response",
        "metadata",
    ]
    actual = [
        (record.fields.get("note"), record.http[0], record.payload())
        for record in scan(content)
    ]
    assert actual == [
        (None, None, b""),
        (None, 404, NESTED_RECORD),
        ("folded line, twice", None, b"hi"),
    ]


@pytest.mark.parametrize("content", LAYOUTS.values(), ids=LAYOUTS)
def test_truncated_archive_raises(content):
    with pytest.raises((WarcFormatError, EOFError)):
        list(scan(content[:-7]))


def test_warc_round_trip_resolves_revisit_records(spark, tmp_path, city_archive):
    pages = stored_rows(city_archive, "pages") + [
        (9001, None, None),
        (9000, "http://a.example/\r\nWARC-Type: forged", ""),
        (9002, "http://é.example/", NESTED_RECORD.decode()),
        (9003, "", "é" * 3_000_000),
        *[(9004, "http://twice.example/", "<p>same</p>")] * 2,
        (None, "http://nameless.example/", "<p>same</p>"),
        *(
            (page_id, "http://copy.example/", "<p>same</p>")
            for page_id in range(9005, 9100)
        ),
    ]
    corpus = write_corpus(
        tmp_path,
        pages=with_clashing_columns(
            create_local_df(spark, pages, PAGE_SCHEMA)
        ).repartition(3),
    )
    assert_same_rows(
        queries.warc_round_trip(spark, corpus).drop("url"), expected_listing(pages)
    )


@pytest.mark.parametrize(
    "pages", [[], [(page_id, "u", "x" * (page_id // 2)) for page_id in range(8)]]
)
def test_small_payloads_are_not_deduplicated_and_empty_input_yields_no_rows(
    spark, tmp_path, pages
):
    archive_pages(
        create_local_df(spark, pages, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=2
    )
    assert_same_rows(
        list_archived_pages(spark, str(tmp_path)).drop("url"),
        expected_listing(pages, 2),
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(pages)


def test_predicate_pushdown_follows_sql_semantics_and_does_not_leak_across_queries(
    spark, tmp_path, capsys
):
    schema = {"record_type": "string", "target_uri": "string", "http_status": "int"}
    rows = [
        ("response", "http://a/1", 200),
        ("response", None, 404),
        ("request", "http://b/2", None),
    ]
    records_df = create_local_df(spark, rows, schema)
    write_warc(records_df.coalesce(1), str(tmp_path), compress=False, file_bytes=1)
    assert len(list(tmp_path.iterdir())) == 3
    (tmp_path / ".left-by-a-lost-task.warc").write_bytes(RECORDS[0])

    for predicate in (
        "target_uri NOT LIKE 'http://a%'",
        "http_status IN (200, 404) AND record_type > 'request'",
    ):
        filtered_df = read_warc(spark, str(tmp_path), list(schema), predicate)
        assert_same_rows(filtered_df, records_df.filter(predicate))
        filtered_df.explain()
        assert "Filter " not in capsys.readouterr().out

    full_df = read_warc(spark, str(tmp_path), list(schema))
    assert_same_rows(
        full_df.filter("http_status = 200").union(full_df.filter("http_status = 404")),
        rows[:2],
    )
    assert_same_rows(full_df, rows)


def test_filtered_out_payloads_are_not_decompressed(spark, tmp_path):
    corrupted = bytearray(
        gzip_member(
            encode_record(
                {"WARC-Type": "resource"}, random.Random(0).randbytes(100_000)
            )
        )
    )
    corrupted[50_000] ^= 1
    (tmp_path / "crawl.warc.gz").write_bytes(
        corrupted + LAYOUTS["members with skip lengths"]
    )
    columns = ["record_type", "payload"]
    assert collect_tuples(
        read_warc(spark, str(tmp_path), columns, "record_type = 'metadata'")
    ) == [("metadata", b"hi")]
    with pytest.raises(PySparkException, match="incorrect data check"):
        read_warc(spark, str(tmp_path), columns).collect()


def test_small_files_share_a_partition(tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc.gz": 40,
        "c.warc": 40,
        "d.warc": 30,
        "notes.txt": 5,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(
        str(tmp_path), StructType(), partition_bytes=100, min_partitions=1
    ).partitions()
    assert [len(partition.value) for partition in partitions] == [1, 2, 1]
