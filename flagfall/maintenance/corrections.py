"""A current-state trips table, where a record from a later ingestion run replaces the earlier version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions import utc
from flagfall.functions.dates import collect_distinct_dates
from flagfall.functions.keys import isin_null_safe
from flagfall.maintenance.arrivals import arriving
from flagfall.operators.conform import cast_records
from flagfall.operators.dedupe import GROUPING_KEY, unpack, version
from flagfall.schemas import PICKUP_DATE, TRIP_KEY, TYPED_SCHEMA
from flagfall.sources.journal import JournaledTable, PartitionOverwrite
from flagfall.workspace import cached

COLUMNS = TYPED_SCHEMA | {"first_run_id": "bigint", "last_run_id": "bigint"}


class CurrentTrips:
    """The latest version of each trip, with the first and last run it appeared in. No row validation is applied."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = JournaledTable(spark, path, COLUMNS | PICKUP_DATE)

    def read(self) -> DataFrame:
        return self.table.read().select(*COLUMNS)

    def upsert(self, records: DataFrame) -> None:
        """Upsert raw records that have a ``run_id`` column, rewriting only the partitions that change.

        Stored run ids determine precedence, so upserts are idempotent and runs can be applied in any order.
        """
        self.table.journal.recover()
        with arriving(cast_records(records, keep=["run_id"])) as batch:
            existing_df = self.table.read_partitions(batch.dates)
            candidates_df, unmatched_df = batch.split(existing_df)
            run_id = F.col("run_id")
            incoming_df = batch.rows.select(
                *TYPED_SCHEMA, run_id.alias("first_run_id"), run_id.alias("last_run_id")
            )
            combined_df = candidates_df.withColumn(
                "is_stored", F.lit(True)
            ).unionByName(incoming_df, allowMissingColumns=True)
            with batch.spread_beside(existing_df), cached(
                _get_latest_records(combined_df)
            ) as latest_df:
                dates = collect_distinct_dates(latest_df.filter("changed"))
                merged_df = unmatched_df.unionByName(latest_df.drop("changed")).filter(
                    isin_null_safe("pickup_date", dates)
                )
                self.table.replace("upsert", PartitionOverwrite(dates, merged_df))


def _get_latest_records(df: DataFrame) -> DataFrame:
    """Return each trip's top-ranked record from its latest run, marked ``changed`` if the stored row differs."""
    latest_first = F.struct(
        F.bitwise_not("last_run_id").alias("age"), version().alias("version")
    )
    per_trip_df = df.groupBy(*GROUPING_KEY).agg(
        F.min(latest_first).alias("latest"),
        F.min("first_run_id").alias("first_run_id"),
        F.max("last_run_id").alias("last_run_id"),
        F.min(
            F.when(
                F.col("is_stored"),
                F.struct(latest_first.alias("latest"), "first_run_id"),
            )
        ).alias("stored"),
    )
    changed = "NOT stored <=> struct(latest, first_run_id) AS changed"
    latest_df = per_trip_df.selectExpr(
        *TRIP_KEY, *unpack("latest.version"), "first_run_id", "last_run_id", changed
    )
    return latest_df.withColumn("pickup_date", utc.date_of("pickup_ts"))
