"""Control totals computed from the published files, used to reconcile a run."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.keys import fingerprint
from flagfall.functions.totals import exact_sum
from flagfall.operators import earnings, tipping
from flagfall.operators.joins import measured
from flagfall.schemas import TRIP_KEY
from flagfall.session import run_concurrently
from flagfall.sources.warehouse import (
    CLEAN,
    EARNINGS,
    QUARANTINE,
    SCORECARD,
    TIPPING,
    Warehouse,
)

# Per table: the key columns, the SQL expression for a row's trip count, and the amount column.
_KEYS = {
    CLEAN: TRIP_KEY,
    QUARANTINE: TRIP_KEY,
    EARNINGS: earnings.GROUP,
    TIPPING: tipping.GROUP,
    SCORECARD: ("rule",),
}
_TRIP_COUNT_EXPRS = {
    CLEAN: "1",
    QUARANTINE: "1",
    EARNINGS: "trips",
    TIPPING: "trips",
    SCORECARD: "rows_failed",
}
_AMOUNT_COLUMNS = {
    CLEAN: "total_amount",
    QUARANTINE: "total_amount",
    EARNINGS: "total_revenue",
}


def table_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, non-empty partition count, trip count and total amount."""
    totals_dfs = []
    for name, table in warehouse.tables.items():
        # Wrap the date in a struct so that count_distinct includes the null partition.
        partition_count = (
            F.count_distinct(F.struct(table.partition))
            if table.partition
            else _typed_null("bigint")
        )
        amount = (
            exact_sum(_AMOUNT_COLUMNS[name])
            if name in _AMOUNT_COLUMNS
            else _typed_null("double")
        )
        totals_dfs.append(
            table.read().agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                partition_count.alias("partition_count"),
                F.coalesce(F.sum(F.expr(_TRIP_COUNT_EXPRS[name])), F.lit(0)).alias(
                    "trips"
                ),
                amount.alias("amount"),
            )
        )
    return functools.reduce(DataFrame.union, totals_dfs)


def key_counts(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct keys per table and pickup date (null for gold). A mismatch indicates duplicates.

    The first pass shuffles only key hashes. Full keys are compared only for hashes that occur more than once.
    """

    def count_table_keys(name: str) -> DataFrame:
        table = warehouse.tables[name]
        key_hash = fingerprint(_KEYS[name])
        df = table.read().withColumn(
            "pickup_date",
            F.col(table.partition) if table.partition else _typed_null("date"),
        )
        dup_hashes_df = measured(
            df.groupBy(key_hash.alias("mark"))
            .count()
            .filter("count > 1")
            .select("mark")
        )
        per_key_df = (
            df.join(dup_hashes_df, key_hash == F.col("mark"), "left_semi")
            .groupBy("pickup_date", *_KEYS[name])
            .count()
        )
        return (
            df.selectExpr("pickup_date", "1L AS stored", "0L AS doubled")
            .union(per_key_df.selectExpr("pickup_date", "0L", "count - 1"))
            .groupBy(F.lit(name).alias("table_name"), "pickup_date")
            .agg(
                F.sum("stored").alias("row_count"),
                F.sum(F.col("stored") - F.col("doubled")).alias("distinct_keys"),
            )
        )

    counts_dfs = run_concurrently(
        warehouse.spark,
        (functools.partial(count_table_keys, name) for name in warehouse.tables),
    )
    return functools.reduce(DataFrame.union, counts_dfs)


def date_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and sum of ``total_amount`` per silver table and pickup date."""
    return (
        warehouse.stored_trips()
        .groupBy("table_name", "pickup_date")
        .agg(F.count("*").alias("row_count"), exact_sum("total_amount").alias("amount"))
    )


def _typed_null(data_type: str) -> Column:
    return F.lit(None).cast(data_type)
