"""Reconciliation of the stored silver tables against the landed data."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.keys import fingerprint
from flagfall.operators.joins import join_null_safe, measured
from flagfall.operators.silver import clean_rows, quarantine_rows
from flagfall.operators.zones import ZoneLookup
from flagfall.sources.warehouse import CLEAN, QUARANTINE, Warehouse
from flagfall.workspace import checkpoint, materialize, materialize_and_clean_up

_PARTITION_KEY = ("table_name", "pickup_date")


def silver_reconciliation(
    validated_df: DataFrame, zones: ZoneLookup, warehouse: Warehouse
) -> DataFrame:
    """Compare the rows expected from the validated trips with the stored rows, per silver table and pickup date.

    Rows are missing when a landing has not been applied yet. A transform leaves stale rows on a date that no longer
    has any rows in that table. An outdated version of a trip counts as both missing and stale. All columns are
    compared, but only the pickup time and a 64-bit row hash are shuffled, and only for dates whose row counts or
    hash sums differ.
    """
    expected_df = _hash_rows(
        {
            CLEAN: clean_rows(validated_df, zones),
            QUARANTINE: quarantine_rows(validated_df),
        },
        is_stored=False,
    )
    stored_df = _hash_rows(
        {name: table.read() for name, table in warehouse.silver.items()}, is_stored=True
    )
    return materialize_and_clean_up(
        lambda: _compare_row_hashes(
            materialize(expected_df, compression="zstd").union(stored_df)
        )
    )


def _hash_rows(tables: Mapping[str, DataFrame], is_stored: bool) -> DataFrame:
    hashed_dfs = (
        df.select(
            F.lit(name).alias("table_name"),
            "pickup_date",
            "pickup_ts",
            fingerprint(df.columns).alias("content"),
            F.lit(is_stored).alias("is_stored"),
        )
        for name, df in tables.items()
    )
    return functools.reduce(DataFrame.union, hashed_dfs)


def _compare_row_hashes(hashes_df: DataFrame) -> DataFrame:
    is_stored = F.col("is_stored")
    row_hash = F.col("content").cast("decimal(20,0)")
    count_exprs = F.count_if(~is_stored).alias("expected_rows"), F.count_if(
        is_stored
    ).alias("stored_rows")
    checksum_diff = F.sum(F.when(is_stored, row_hash).otherwise(-row_hash)).alias(
        "balance"
    )
    totals_df = checkpoint(
        hashes_df.groupBy(*_PARTITION_KEY).agg(*count_exprs, checksum_diff)
    )

    count_diff = F.col("stored_rows") - F.col("expected_rows")
    mismatched_partitions_df = totals_df.filter(
        (count_diff != 0) | (F.col("balance") != 0)
    ).select(*_PARTITION_KEY)
    diffs_df = (
        join_null_safe(
            hashes_df, measured(mismatched_partitions_df), _PARTITION_KEY, "left_semi"
        )
        .groupBy(*_PARTITION_KEY, "pickup_ts", "content")
        .agg(*count_exprs)
        .groupBy(*_PARTITION_KEY)
        .agg(
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("stale_rows"),
        )
    )
    return join_null_safe(
        totals_df.drop("balance"), diffs_df, _PARTITION_KEY, "left"
    ).fillna(0, ["missing_rows", "stale_rows"])
