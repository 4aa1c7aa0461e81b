"""Streaming event-time aggregations per pickup zone. Each trip is counted once, no matter how late it arrives."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.functions import utc
from flagfall.functions.dates import collect_distinct_dates
from flagfall.functions.totals import (
    PARTIAL_SUM_TYPE,
    merge_partial_sums,
    tally,
    partial_sum_to_double,
)
from flagfall.maintenance.arrivals import TripLedger, arriving
from flagfall.operators.conform import cast_records
from flagfall.schemas import TRIP_KEY_SCHEMA, PICKUP_DATE, TRIP_KEY, Schema
from flagfall.sources.journal import JournaledTable, PartitionOverwrite
from flagfall.streaming.job import StreamJob

_ZONE_DATE = ("pulocationid", "pickup_date")
_DEMAND_SCHEMA = {
    "pulocationid": "int",
    "window_start": "timestamp",
    "trips": "bigint",
    "amount": PARTIAL_SUM_TYPE,
}
_SPELL_SCHEMA = {
    "pulocationid": "int",
    "first_pickup_ts": "timestamp",
    "last_pickup_ts": "timestamp",
    "trips": "bigint",
}


class _ZoneActivity(StreamJob):
    """Merges each batch's new trips into a stored per-zone summary, overwriting only the affected date partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema, minutes: int):
        super().__init__(spark, path)
        if minutes < 1 or utc.DAY % (minutes * utc.MINUTE):
            raise ValueError("a day must be a whole number of windows")
        self.seconds = minutes * utc.MINUTE
        self.seen = TripLedger(spark, f"{self.path}/seen", TRIP_KEY_SCHEMA)
        self.summary = JournaledTable(
            spark, f"{self.path}/summary", schema | PICKUP_DATE
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self.summary.journal.has_done(label):
            return
        with arriving(cast_records(batch_df).select(*TRIP_KEY)) as arrivals:
            new_trips_df = arrivals.new_trips(
                self.seen.known_before(batch_id, arrivals)
            )
            self.seen.record(
                batch_id,
                arrivals,
                new_trips_df.dropna(subset=["pickup_ts", "pulocationid"]),
            )
        new_trips_df = self.seen.recorded_in(batch_id, arrivals).withColumns(
            {
                "pickup_date": utc.date_of("pickup_ts"),
                "window_start": utc.time_bucket_start(
                    utc.time_bucket("pickup_ts", self.seconds), self.seconds
                ),
            }
        )
        dates = collect_distinct_dates(new_trips_df)
        self.summary.replace(
            label,
            PartitionOverwrite(
                dates, self._fold(self.summary.read_partitions(dates), new_trips_df)
            ),
        )

    @abstractmethod
    def _fold(self, existing_df: DataFrame, new_trips_df: DataFrame) -> DataFrame:
        """Merge new trips, each with its ``window_start``, into the existing summary rows for their dates."""


class ZoneDemandStream(_ZoneActivity):
    """Aggregates trip count and revenue per pickup zone and tumbling window (15 minutes by default)."""

    def __init__(self, spark: SparkSession, path: str, window_minutes: int = 15):
        super().__init__(spark, path, _DEMAND_SCHEMA, window_minutes)

    def _fold(self, existing_df: DataFrame, new_trips_df: DataFrame) -> DataFrame:
        group_cols = [*_ZONE_DATE, "window_start"]
        delta_df = new_trips_df.groupBy(group_cols).agg(
            F.count("*").alias("trips"), tally("total_amount").alias("amount")
        )
        agg_exprs = F.sum("trips").alias("trips"), merge_partial_sums("amount").alias(
            "amount"
        )
        return existing_df.unionByName(delta_df).groupBy(group_cols).agg(*agg_exprs)

    def result(self) -> DataFrame:
        return (
            self.summary.read()
            .withColumn("amount", partial_sum_to_double("amount"))
            .select(*_DEMAND_SCHEMA)
        )


class BusySpellStream(_ZoneActivity):
    """Groups each zone's pickups into sessions (spells) in which consecutive pickups are at most ``gap_minutes`` apart.

    The sessions are the only state needed, stored as one segment per date. Pickups in a window as long as the gap
    always share a session, so new trips are pre-aggregated into such windows before they are merged in. On read, only
    the segments near midnight are merged, of which a zone has at most two per day.
    """

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 10):
        super().__init__(spark, path, _SPELL_SCHEMA, gap_minutes)

    def _fold(self, existing_df: DataFrame, new_trips_df: DataFrame) -> DataFrame:
        delta_df = new_trips_df.groupBy(*_ZONE_DATE, "window_start").agg(
            F.min("pickup_ts").alias("first_pickup_ts"),
            F.max("pickup_ts").alias("last_pickup_ts"),
            F.count("*").alias("trips"),
        )
        return self._join_pieces(
            existing_df.unionByName(delta_df.drop("window_start")), *_ZONE_DATE
        )

    def result(self) -> DataFrame:
        segments_df = self.summary.read()
        midnight = F.unix_date("pickup_date").cast("bigint") * utc.DAY
        start_offset, end_offset = (
            F.unix_seconds(name) - midnight
            for name in ("first_pickup_ts", "last_pickup_ts")
        )
        near_midnight = (start_offset < self.seconds) | (
            end_offset >= utc.DAY - self.seconds
        )
        merged_df = self._join_pieces(segments_df.filter(near_midnight), "pulocationid")
        return (
            segments_df.filter(~near_midnight)
            .select(*_SPELL_SCHEMA)
            .unionByName(merged_df)
        )

    def _join_pieces(self, segments_df: DataFrame, *group_cols: str) -> DataFrame:
        window_spec = Window.partitionBy(*group_cols).orderBy("first_pickup_ts")
        prev_max_end = F.max("last_pickup_ts").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = F.unix_micros("first_pickup_ts") - F.unix_micros(prev_max_end)
        return (
            segments_df.withColumn(
                "after_break", gap_micros > self.seconds * utc.MICROS
            )
            .withColumn("spell", F.count_if("after_break").over(window_spec))
            .groupBy(*group_cols, "spell")
            .agg(
                F.min("first_pickup_ts").alias("first_pickup_ts"),
                F.max("last_pickup_ts").alias("last_pickup_ts"),
                F.sum("trips").alias("trips"),
            )
            .drop("spell")
        )
