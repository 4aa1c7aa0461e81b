"""Queries that replay an archive through the streaming jobs.

Landings are replayed in order, in a few batches. The job stops after each batch and restarts from its checkpoint.
"""

import functools
import itertools
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from flagfall.archive import Archive
from flagfall.schemas import ddl
from flagfall.session import run_concurrently
from flagfall.sources.bronze import BRONZE_SCHEMA, LandingZone
from flagfall.sources.files import Location
from flagfall.sources.warehouse import create_temp_warehouse
from flagfall.streaming.first_arrivals import DedupeStream, LateTripStream
from flagfall.streaming.job import StreamJob
from flagfall.streaming.monitors import LandingScorecardStream, RejectAlertStream
from flagfall.streaming.tables import EarningsStream, SilverStream
from flagfall.streaming.zone_activity import BusySpellStream, ZoneDemandStream
from flagfall.workspace import new_scratch_folder

NUM_BATCHES = 3


def stream_bronze_to_silver(spark: SparkSession, archive_path: str) -> DataFrame:
    """Incrementally load bronze JSON files into the two silver tables as their directories land."""
    archive = Archive(spark, archive_path)
    landing_zone = LandingZone(spark, new_scratch_folder(spark, "bronze"))
    job = SilverStream(
        spark,
        new_scratch_folder(spark, "stream"),
        archive.zones,
        create_temp_warehouse(spark),
    )
    for run_ids in _batch_run_ids(archive.run_ids("bronze_lines")):
        job.catch_up(archive.restore_landings(landing_zone, run_ids).stream())
    return job.result()


def stream_dedupe_trips(spark: SparkSession, archive_path: str) -> DataFrame:
    """Deduplicate trips, no matter how late the duplicates arrive."""
    return _replay_archive(
        Archive(spark, archive_path),
        DedupeStream(spark, new_scratch_folder(spark, "stream")),
    )


def stream_zone_hour_earnings(spark: SparkSession, archive_path: str) -> DataFrame:
    """Incrementally update the ranked earnings table as trips, duplicates and corrections arrive."""
    archive = Archive(spark, archive_path)
    return _replay_archive(
        archive,
        EarningsStream(
            spark,
            new_scratch_folder(spark, "stream"),
            archive.zones,
            create_temp_warehouse(spark),
        ),
    )


def stream_landing_scorecard(spark: SparkSession, archive_path: str) -> DataFrame:
    """Count rule violations per landing as its records arrive."""
    return _replay_archive(
        Archive(spark, archive_path),
        LandingScorecardStream(spark, new_scratch_folder(spark, "stream")),
    )


def stream_zone_demand(spark: SparkSession, archive_path: str) -> DataFrame:
    """Aggregate trip count and revenue per pickup zone and 15-minute window."""
    return _replay_archive(
        Archive(spark, archive_path),
        ZoneDemandStream(spark, new_scratch_folder(spark, "stream")),
    )


def stream_busy_spells(spark: SparkSession, archive_path: str) -> DataFrame:
    """Sessionize each zone's pickups into periods of continuous activity."""
    return _replay_archive(
        Archive(spark, archive_path),
        BusySpellStream(spark, new_scratch_folder(spark, "stream")),
    )


def stream_reject_alerts(spark: SparkSession, archive_path: str) -> DataFrame:
    """Raise an alert while a vendor's reject rate exceeds the threshold."""
    return _replay_archive(
        Archive(spark, archive_path),
        RejectAlertStream(spark, new_scratch_folder(spark, "stream")),
    )


def stream_late_trips(spark: SparkSession, archive_path: str) -> DataFrame:
    """Emit the trips that first arrive after their month was loaded."""
    archive = Archive(spark, archive_path)
    return _replay_archive(
        archive,
        LateTripStream(
            spark, new_scratch_folder(spark, "stream"), archive.table("landing_runs")
        ),
    )


def _replay_archive(archive: Archive, job: StreamJob) -> DataFrame:
    """Stage all batches concurrently, then move them into the stream's source path and process them one at a time."""
    spark = archive.spark
    source_dir = Location(spark, new_scratch_folder(spark, "inbox"))
    batches = list(_batch_run_ids(archive.run_ids()))

    def stage_batch(run_ids: tuple[int, ...]) -> Location:
        staging_dir = source_dir / f"packed-{run_ids[0]}"
        archive.records(run_ids).write.parquet(staging_dir.path)
        return staging_dir

    for index, staging_dir in enumerate(
        run_concurrently(
            spark, (functools.partial(stage_batch, run_ids) for run_ids in batches)
        )
    ):
        staging_dir.move_to(source_dir / f"delivered-{index}")
        job.catch_up(
            spark.readStream.schema(ddl(BRONZE_SCHEMA)).parquet(
                (source_dir / "delivered-*").path
            )
        )
    return job.result()


def _batch_run_ids(run_ids: list[int]) -> Iterator[tuple[int, ...]]:
    return itertools.batched(run_ids, max(1, math.ceil(len(run_ids) / NUM_BATCHES)))
