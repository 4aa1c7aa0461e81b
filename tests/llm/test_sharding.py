"""Tests that shards are range-partitioned by key, balanced by byte size, and have contiguous slots."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flagfall.llm import queries
from flagfall.llm.sharding import assign_shards
from flagfall.session import create_local_df
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    stored_rows,
    write_corpus,
)

COLUMNS = {"group": "bigint", "member": "bigint", "bytes": "bigint"}


def assert_contiguous_slots(rows: list[dict]) -> None:
    counts = Counter(row["shard"] for row in rows)
    expected_slots = {
        (shard, slot) for shard in counts for slot in range(counts[shard])
    }
    assert {(row["shard"], row["slot"]) for row in rows} == expected_slots


def totals(rows: list[dict], key_col: str, size_col: str) -> Counter:
    size_by_key = Counter()
    for row in rows:
        size_by_key[row[key_col]] += row[size_col]
    return size_by_key


def test_hot_key_and_skewed_sizes_produce_balanced_shards_and_bounded_tasks(spark):
    rng = random.Random(2)
    rows = [
        (7 if n % 3 == 0 else rng.getrandbits(64) - 2**63, n, 1 + n % 10 * (n // 3000))
        for n in range(30_000)
    ]
    df = create_local_df(spark, rows, COLUMNS)
    sort_key = [F.col("group"), F.col("member")]
    sharded_df = assign_shards(df, 7, F.col("bytes"), sort_key, part_bytes=20_000)
    actual = collect_dicts(sharded_df.withColumn("task", F.spark_partition_id()))

    assert_contiguous_slots(actual)
    sorted_rows = sorted(actual, key=lambda row: (row["shard"], row["slot"]))
    assert [
        (row["group"], row["member"], row["bytes"]) for row in sorted_rows
    ] == sorted(rows)
    sizes = totals(actual, "shard", "bytes")
    assert list(sizes.values()) == pytest.approx([sizes.total() / 7] * 7, rel=0.002)
    assert max(totals(actual, "task", "bytes").values()) <= 40_000
    assert_same_rows(
        assign_shards(
            df.repartition(5), 7, F.col("bytes"), sort_key, part_bytes=20_000
        ),
        sharded_df,
    )


def test_oversized_row_is_isolated_and_equal_keys_share_a_shard(spark):
    rows = [(None, None, None), (1, 1, 0), (2, 2, 10**12), *[(3, 3, 5)] * 3]
    df = create_local_df(spark, rows, COLUMNS).withColumn("shard", F.lit("replaced"))
    actual = assign_shards(df, 5, F.col("bytes"), [F.col("group")]).select(
        "group", "shard", "slot"
    )
    assert_same_rows(
        actual, [(None, 0, 0), (1, 0, 1), (2, 2, 0), (3, 4, 0), (3, 4, 1), (3, 4, 2)]
    )


def test_edge_case_documents_round_trip_through_shard_files(spark, tmp_path):
    actual = queries.balanced_shards(
        spark, write_corpus(tmp_path, documents=make_edge_case_docs(spark))
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded
    ]
    assert_same_rows(actual.drop("shard", "slot"), expected)
    assert_contiguous_slots(collect_dicts(actual))


def test_sample_corpus_shards_are_balanced_within_max_document_size(
    spark, city_archive
):
    sharded_df = queries.balanced_shards(spark, city_archive)
    actual = collect_dicts(sharded_df)
    assert sorted(collect_tuples(sharded_df.select("doc_id"))) == sorted(
        row[:1] for row in stored_rows(city_archive)
    )
    sizes = totals(actual, "shard", "size")
    max_doc_size = max(row["size"] for row in actual)
    assert all(
        abs(sizes[shard] - sizes.total() / 40) <= max_doc_size for shard in range(40)
    )
