"""Tests that broadcast and shuffle joins return the same rows and that skewed keys are spread across partitions."""

import pytest
from pyspark.sql import functions as F

from flagfall.graphs.components import label_components
from flagfall.operators import joins

ROW_COUNT = 600_000


@pytest.fixture
def shuffled(settings, monkeypatch):
    """Force shuffle joins, and disable AQE so Spark does not coalesce or split partitions."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    settings("spark.sql.adaptive.enabled", False)
    settings("spark.sql.shuffle.partitions", 16)


def skewed_df(spark):
    """Build rows with a skewed join key: 25% each for key 7, an unmatched key and null; the rest are spread evenly."""
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(ROW_COUNT).selectExpr("id", key_expr)


def digest(df):
    return df.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "key", "value"))).first()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, shuffled, how):
    df = skewed_df(spark)
    lookup_df = spark.range(1000).selectExpr(
        "nullif(id % 500, 3) AS key", "id AS value"
    )
    actual_df = joins.look_up(df, lookup_df, "key", ["id"], how)
    expected_df = df.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert digest(actual_df) == digest(expected_df)


def test_matched_and_unmatched_hot_keys_are_spread_across_partitions(spark, shuffled):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS value")
    joined_df = joins.look_up(
        skewed_df(spark), lookup_df, "key", ["id"], "left"
    ).withColumn("task", F.spark_partition_id())
    assert (
        joined_df.groupBy("key", "task").count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 4 / 3
    )


def test_empty_input_gives_empty_join_and_zero_size_estimate(spark, shuffled):
    empty_df = spark.range(0).selectExpr("id", "id AS key")
    lookup_df = spark.range(5).toDF("key")
    assert joins.look_up(empty_df, lookup_df, "key", ["id"]).isEmpty()
    assert joins.estimate_size_in_rows(empty_df, F.col("id")) == 0


def test_size_estimate_counts_wide_rows_as_multiple_rows(spark):
    assert joins.estimate_size_in_rows(spark.range(3), F.col("id") * 640) == 1 + 11 + 21


def test_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="inner and left"):
        joins.look_up(spark.range(1), spark.range(1), "id", ["id"], "full")


def test_connected_components_handle_high_degree_node(spark, shuffled):
    nodes_df = spark.range(60_000).selectExpr("id AS node", "id AS label")
    edges_df = spark.range(1, 50_000).selectExpr("id", "25000L AS hub")
    labelled_df = label_components(nodes_df, "label", edges_df)
    has_expected_label = F.expr("label = if(node BETWEEN 1 AND 49999, 1, node)")
    assert tuple(
        labelled_df.agg(F.count("*"), F.count_if(has_expected_label)).first()
    ) == (60_000, 60_000)
