"""Incremental deduplication of incoming records against existing trips.

Duplicates of a trip share its pickup time, so a batch can only affect the pickup dates it contains. Only those
partitions are read, so the cost of a batch does not grow with the table's history.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from flagfall.functions import utc
from flagfall.functions.dates import Date, aggregate_by_date
from flagfall.functions.keys import fingerprint
from flagfall.maintenance.compaction import compact
from flagfall.operators import joins
from flagfall.operators.dedupe import GROUPING_KEY, unpack, version
from flagfall.schemas import NON_KEY_COLUMNS, PICKUP_DATE, TRIP_KEY, Schema
from flagfall.session import scoped_shuffle_partitions
from flagfall.sources.journal import JournaledTable
from flagfall.workspace import materialize, scratch

# A ledger partition is compacted once it has more files than this.
MAX_LEDGER_FILES = 16


@dataclass(frozen=True)
class Batch:
    """A batch of incoming typed records, with its row count and pickup dates."""

    rows: DataFrame
    row_count: int
    dates: frozenset[Date]

    def split(self, existing_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split existing trips into those that may share a key with the batch and those that cannot.

        A small batch's key hashes are broadcast, so most existing trips avoid a shuffle. For a large batch, all
        existing trips are treated as candidate matches.
        """
        if self.row_count > joins.MAX_BROADCAST_ROWS:
            return existing_df, existing_df.limit(0)
        hashes_df = F.broadcast(self.rows.select(fingerprint().alias("_mark")))
        is_match = fingerprint() == F.col("_mark")
        return existing_df.join(hashes_df, is_match, "left_semi"), existing_df.join(
            hashes_df, is_match, "left_anti"
        )

    def spread_beside(self, existing_df: DataFrame) -> AbstractContextManager[None]:
        """Return a context manager that sizes shuffle partitions for the batch and its candidate matches.

        Spark does not split aggregation or cached partitions, so a single task reads each one in full.
        """
        candidate_count = (
            existing_df.count()
            if self.row_count > joins.MAX_BROADCAST_ROWS
            else self.row_count
        )
        return scoped_shuffle_partitions(
            self.rows.sparkSession, self.row_count + candidate_count
        )

    def new_survivors(
        self,
        existing_df: DataFrame,
        value_columns: Sequence[str] = NON_KEY_COLUMNS,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Return the batch's trips that are new or outrank the existing record in deduplication order.

        ``displaced`` holds the version being replaced, or null for a new trip. ``carry`` lists columns to pass through
        from the existing record.
        """
        versions_df = self._beside(existing_df).agg(
            F.min(F.when(~F.col("_known"), version(value_columns))).alias("offered"),
            F.min(F.when(F.col("_known"), version(value_columns))).alias("displaced"),
            *(F.max(name).alias(name) for name in carry),
        )
        is_upsert = F.isnotnull("offered") & (
            F.isnull("displaced") | (F.col("offered") < F.col("displaced"))
        )
        return versions_df.filter(is_upsert).selectExpr(
            *TRIP_KEY, *unpack("offered", value_columns), "displaced", *carry
        )

    def new_trips(self, existing_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row per new trip key, with aggregates over that key's records in the batch."""
        aggregated_df = self._beside(existing_df).agg(
            F.max("_known").alias("_known"), *aggregates
        )
        return aggregated_df.filter(~F.col("_known")).drop("_known")

    def _beside(self, existing_df: DataFrame) -> GroupedData:
        """Union incoming and existing trips and group by key. Unlike a join, this aggregates before the shuffle."""
        candidates_df, _ = self.split(existing_df)
        incoming_df = self.rows.withColumn("_known", F.lit(False))
        combined_df = incoming_df.unionByName(
            candidates_df.withColumn("_known", F.lit(True)), allowMissingColumns=True
        )
        return combined_df.groupBy(*GROUPING_KEY)


@contextmanager
def arriving(typed: DataFrame) -> Iterator[Batch]:
    """Materialize typed records as a batch for the duration of the context, so they are read and parsed once.

    The records are written to scratch storage. A cache would be several times larger, and its blocks would inherit
    the low parallelism and skew of the tasks that read the landing files.
    """
    with scratch(typed.sparkSession) as scratch_dir:
        batch_df = materialize(typed, (scratch_dir / "batch").path, compression="zstd")
        counts_by_date = aggregate_by_date(
            batch_df, F.count("*"), utc.date_of("pickup_ts")
        )
        yield Batch(batch_df, sum(counts_by_date.values()), frozenset(counts_by_date))


class TripLedger:
    """An append-only state table to which each step of a job adds its new trips.

    Each step's write is atomic and idempotent. Trips are partitioned by pickup date, so a lookup lists only the
    partitions it needs. Small files are compacted as they accumulate, keeping lookups cheap after any number of steps.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Schema):
        self.columns = columns
        self.table = JournaledTable(
            spark, path, {**columns, "step": "bigint", **PICKUP_DATE}
        )

    def has_recorded(self, step: int) -> bool:
        return self.table.journal.has_done(f"step-{step}")

    def known_before(self, step: int, batch: Batch) -> DataFrame:
        """Return the trips recorded by earlier steps for the batch's dates."""
        self.table.journal.recover()
        return (
            self.table.read_partitions(batch.dates)
            .filter(F.col("step") < step)
            .select(*self.columns)
        )

    def record(self, step: int, batch: Batch, trips: DataFrame) -> None:
        """Append the given trips from a batch, unless the step is already recorded."""
        metadata_columns = {
            "step": F.lit(step).cast("bigint"),
            "pickup_date": utc.date_of("pickup_ts"),
        }
        self.table.append_once(
            f"step-{step}", batch.dates, trips.withColumns(metadata_columns)
        )
        existing_dates = batch.dates & self.table.partitions()
        folders = {
            day: self.table.location / self.table.folder_name(day)
            for day in existing_dates
        }
        if fragmented_dates := [
            day
            for day, folder in folders.items()
            if len(folder.data_files()) > MAX_LEDGER_FILES
        ]:
            compact(self.table, dates=fragmented_dates)

    def recorded_in(self, step: int, batch: Batch) -> DataFrame:
        """Return the trips recorded by the given step for the batch's dates."""
        return (
            self.table.read_partitions(batch.dates)
            .filter(F.col("step") == step)
            .select(*self.columns)
        )

    def read(self, through_step: int | None = None) -> DataFrame:
        """Return all recorded trips, optionally only up to and including ``through_step``."""
        df = self.table.read()
        return (
            df if through_step is None else df.filter(F.col("step") <= through_step)
        ).select(*self.columns)
