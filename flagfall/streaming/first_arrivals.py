"""Streaming jobs that process only the first occurrence of each trip.

Duplicates can arrive months apart, so keys can never expire. A state store would have to keep every key on the
executors; these jobs store them in a Parquet ledger instead, and read back only the dates present in each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions import utc
from flagfall.maintenance.arrivals import TripLedger, arriving
from flagfall.operators.conform import cast_records
from flagfall.operators.dedupe import unpack, version
from flagfall.operators.joins import measured
from flagfall.schemas import TRIP_KEY_SCHEMA, TRIP_KEY, TYPED_SCHEMA
from flagfall.sources.tables import StepPartitionedTable
from flagfall.streaming.job import StreamJob


class DedupeStream(StreamJob):
    """Appends each trip once, on first arrival. The output table also serves as the deduplication state."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.trips = TripLedger(spark, f"{self.path}/trips", TYPED_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with arriving(cast_records(batch_df)) as arrivals:
            seen_keys_df = self.trips.known_before(batch_id, arrivals).select(*TRIP_KEY)
            new_trips_df = arrivals.new_trips(
                seen_keys_df, F.min(version()).alias("copy")
            )
            self.trips.record(
                batch_id, arrivals, new_trips_df.selectExpr(*TRIP_KEY, *unpack("copy"))
            )

    def result(self) -> DataFrame:
        return self.trips.read()


class LateTripStream(StreamJob):
    """Appends late-arriving trips: those first seen after their month's initial run, which change published figures.

    Landings must arrive in ascending ``run_id`` order. ``runs_df`` holds each run's ``started_at`` and ``month_start``.
    """

    def __init__(self, spark: SparkSession, path: str, runs_df: DataFrame):
        super().__init__(spark, path)
        self.seen = TripLedger(
            spark, f"{self.path}/seen", TRIP_KEY_SCHEMA | {"first_run_id": "bigint"}
        )
        lateness_schema = {
            "due_run_id": "bigint",
            "first_run_id": "bigint",
            "delay_days": "int",
        }
        self.late = StepPartitionedTable(
            spark, f"{self.path}/late", TRIP_KEY_SCHEMA | lateness_schema
        )
        runs_by_month = runs_df.groupBy(F.trunc("month_start", "month").alias("month"))
        self.due_runs = measured(runs_by_month.agg(F.min("run_id").alias("due_run_id")))
        self.run_dates = measured(
            runs_df.select("run_id", utc.date_of("started_at")).toDF(
                "first_run_id", "landed_on"
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with arriving(
            cast_records(batch_df, keep=["run_id"]).select(*TRIP_KEY, "run_id")
        ) as arrivals:
            seen_df = self.seen.known_before(batch_id, arrivals)
            self.seen.record(
                batch_id,
                arrivals,
                arrivals.new_trips(seen_df, F.min("run_id").alias("first_run_id")),
            )
        late_trips_df = (
            self.seen.recorded_in(batch_id, arrivals)
            .join(self.due_runs, utc.month_of("pickup_ts") == F.col("month"))
            .filter(F.col("first_run_id") > F.col("due_run_id"))
            .join(self.run_dates, "first_run_id", "left")
            .withColumn("delay_days", F.datediff("landed_on", utc.date_of("pickup_ts")))
        )
        self.late.write_step(batch_id, late_trips_df.hint("rebalance"))

    def result(self) -> DataFrame:
        return self.late.read().drop("step")
