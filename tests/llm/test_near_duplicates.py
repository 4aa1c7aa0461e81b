"""Tests for the Hamming join and near-duplicate grouping, checked against brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flagfall.llm import bloom, hamming_join, queries, tasks
from flagfall.llm.arrays import RaggedArray
from flagfall.llm.hamming_join import (
    HammingIndex,
    bucket_members,
    find_pairs_within_radius,
)
from flagfall.llm.minhash import SYMBOL_DTYPE, shingle_sets, compute_signatures
from flagfall.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from flagfall.operators import joins
from flagfall.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    documents,
    generate_text,
    replace_words,
    stored_rows,
    with_clashing_columns,
)


def reference_groups(rows: list[tuple]) -> list[tuple]:
    doc_shingles = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        doc_shingles.append(
            {
                b" ".join(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    components = [{i} for i in range(len(rows))]
    for (a, left), (b, right) in itertools.combinations(enumerate(doc_shingles), 2):
        if (
            4 * min(len(left), len(right)) >= 3 * max(len(left), len(right)) > 0
            and b not in components[a]
        ):
            if 100 * (intersection_size := len(left & right)) >= 75 * (
                len(left) + len(right) - intersection_size
            ):
                for i in (merged := components[a] | components[b]):
                    components[i] = merged
    min_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, doc_shingles, min_ids)
    ]


@pytest.mark.parametrize(
    "index", [HammingIndex(4, 3, 0, tile_side=7), HammingIndex(2, 6, 2, tile_side=16)]
)
def test_finds_each_pair_within_radius_exactly_once(spark, index):
    signatures = (
        np.random.default_rng(1)
        .choice(3, (150, index.symbols), p=[0.6, 0.3, 0.1])
        .astype(SYMBOL_DTYPE)
    )
    labels = [max(node, 70) for node in range(len(signatures))]
    rows = [(node, labels[node], row.tobytes()) for node, row in enumerate(signatures)]
    nodes_df = create_local_df(
        spark, rows, {"node": "bigint", "label": "bigint", "signature": "binary"}
    )
    actual = find_pairs_within_radius(
        bucket_members(nodes_df, index), nodes_df, index, homes=3
    ).collect()
    expected = [
        (a, b)
        for a, b in itertools.combinations(range(len(signatures)), 2)
        if labels[a] != labels[b]
        and (signatures[a] != signatures[b]).sum() <= index.radius
    ]
    assert (
        sorted(
            tuple(sorted((row.node, neighbour)))
            for row in actual
            for neighbour in row.partners
        )
        == expected
    )
    assert all(
        len({neighbour % 3 for neighbour in row.partners}) == 1 for row in actual
    )


def test_bucket_counting_bounds_task_size_under_skew(spark, monkeypatch):
    index, partition_sizes = HammingIndex(4, 3, 0), []
    signatures = (
        np.random.default_rng(2)
        .integers(40, size=(3000, index.symbols))
        .astype(SYMBOL_DTYPE)
    )
    signatures[:2000, :3] = 0

    def map_batches_spy(df, *args):
        if "buckets" in df.columns:
            sizes_df = df.groupBy(F.spark_partition_id()).agg(
                F.sum(F.length("buckets") / 8)
            )
            partition_sizes.extend(size for _, size in sizes_df.collect())
        return tasks.map_batches(df, *args)

    monkeypatch.setattr(hamming_join, "_BUCKETS_PER_TASK", 1000, raising=False)
    monkeypatch.setattr(hamming_join, "map_batches", map_batches_spy)
    nodes_df = create_local_df(
        spark,
        enumerate(row.tobytes() for row in signatures),
        {"node": "bigint", "signature": "binary"},
    )
    assignments = [
        (bucket, node)
        for node, row in enumerate(index.buckets(signatures).tolist())
        for bucket in row
    ]
    bucket_sizes = Counter(bucket for bucket, _ in assignments)
    expected = [
        (bucket, node, bucket_sizes[bucket])
        for bucket, node in assignments
        if bucket_sizes[bucket] > 1
    ]
    assert_same_rows(bucket_members(nodes_df, index), expected)
    assert len(partition_sizes) == 12 and max(partition_sizes) < 1000


def test_groups_chains_dense_clusters_borderline_pairs_and_edge_cases_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(bloom, "_MAX_ADDRESS_BITS", 1)
    rng = random.Random(10)
    dense_cluster = [
        replace_words(
            generate_text("crowd", 100), rng.sample(range(100), rng.randint(1, 5)), n
        )
        for n in range(200)
    ]
    chain = [
        replace_words(generate_text("chain", 200), range(2, 2 + 15 * n, 5))
        for n in range(13)
    ]
    borderline = [
        generate_text(("edge", n), num_words)
        for n in range(40)
        for num_words in (44, 34 - n % 2)
    ]
    boilerplate = [
        f"{generate_text('header', 40)} {generate_text(n, 12)}" for n in range(40)
    ]
    text_variants = [
        "ONE",
        "É",
        "é",
        "a b",
        "b a",
        "a  b\n",
        "a b",
        generate_text("twin").upper().replace(" ", "\t"),
    ]
    shuffled_texts = rng.sample(
        all_texts := dense_cluster + chain + borderline + boilerplate + text_variants,
        len(all_texts),
    )
    rows = list(enumerate(shuffled_texts, start=100))
    small_partition_config = SimilarityConfig(
        index=HammingIndex(tile_side=32), home_bytes=20_000, crowd_size=1
    )
    groups_df = group_near_duplicates(
        make_edge_case_docs(spark, rows), small_partition_config
    )
    assert_same_rows(groups_df, reference_groups(EDGE_CASE_ROWS + rows))


def test_groups_pairs_at_threshold_when_signature_distance_exceeds_radius(spark):
    index = HammingIndex()
    pairs = [
        [" ".join(f"w{n}x{pos}" for pos in range(num_words)) for num_words in (44, 34)]
        for n in range(40_000)
    ]
    left_sigs, right_sigs = (
        compute_signatures(
            RaggedArray.join(shingle_sets(pa.array(side), 5)), index.symbols
        )
        for side in zip(*pairs)
    )
    outside_radius = np.flatnonzero(
        (left_sigs != right_sigs).sum(axis=1) > index.radius
    )
    assert 0 < len(outside_radius) < 30
    rows = list(enumerate(text for n in outside_radius for text in pairs[n]))
    groups_df = group_near_duplicates(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(groups_df, [(doc_id, doc_id - doc_id % 2) for doc_id, _ in rows])


def test_sample_corpus_groups_match_reference(spark, city_archive):
    assert_same_rows(
        queries.near_duplicate_documents(spark, city_archive),
        reference_groups(stored_rows(city_archive)),
    )


def test_keeps_one_row_per_group_even_with_exact_duplicates(spark):
    expected = [
        (1, None),
        (2, None),
        (3, ""),
        (4, generate_text(1)),
        (4, generate_text(2)),
        (None, generate_text(3)),
    ]
    duplicates = [
        (4, generate_text(1)),
        (4, generate_text(1) + " more"),
        (5, generate_text(2).upper()),
        (None, generate_text(1)),
        (None, generate_text(3)),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, duplicates + expected))
    )
    assert_same_rows(
        deduplicated_df.selectExpr("doc_id", "replace(text, ' more', '')", "row"),
        [(*row, "row") for row in expected],
    )


def test_rejects_threshold_too_low_for_index():
    with pytest.raises(ValueError, match="miss"):
        SimilarityConfig(percent=60)
