"""Entry points that run each maintenance job against an archive and write to new tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall import schemas
from flagfall.archive import Archive
from flagfall.functions import utc
from flagfall.maintenance import compaction, history, merge, withdrawal
from flagfall.maintenance.corrections import CurrentTrips
from flagfall.maintenance.gated import publish_passing_dates
from flagfall.maintenance.repair import RepairedTrips
from flagfall.maintenance.replay import replay_quarantine
from flagfall.maintenance.running_earnings import EarningsVersions
from flagfall.operators.conform import cast_records
from flagfall.operators.joins import join_null_safe
from flagfall.operators.rules import RuleLimits
from flagfall.operators.silver import repartition_by_date, clean_rows
from flagfall.plans.queries import RUN_DATE
from flagfall.plans.transform import publish, publish_silver
from flagfall.sources.journal import JournaledTable
from flagfall.sources.tables import PartitionedTable
from flagfall.sources.warehouse import create_temp_warehouse
from flagfall.sources.zone_file import read_zones, write_zone_entries
from flagfall.workspace import checkpoint, materialize, new_scratch_folder

RELAXED_LIMITS = RuleLimits(max_minutes=720, max_mph=100, allow_missing_passengers=True)


def merge_landings(spark: SparkSession, archive_path: str) -> DataFrame:
    """Build both silver tables incrementally, re-merge the latest landing to simulate a retry, and return the trips."""
    archive = Archive(spark, archive_path)
    warehouse = create_temp_warehouse(spark)
    run_ids = merge.merge_new_landings(archive.landings(), archive.zones, warehouse)
    if run_ids:
        merge.merge_records(
            archive.records(run_ids[-1:]),
            archive.zones,
            warehouse,
            merge.landing_label(run_ids[-1]),
        )
    return warehouse.stored_trips()


def upsert_corrections(spark: SparkSession, archive_path: str) -> DataFrame:
    """Upsert each landing into the current trips table, with later versions replacing earlier ones."""
    current_trips = CurrentTrips(spark, new_scratch_folder(spark, "current-trips"))
    for _, records in Archive(spark, archive_path).landings():
        current_trips.upsert(records)
    return current_trips.read()


def incremental_earnings(spark: SparkSession, archive_path: str) -> DataFrame:
    """Refresh the zone-hour earnings after every landing, and return all versions."""
    archive = Archive(spark, archive_path)
    versions = EarningsVersions(
        spark, new_scratch_folder(spark, "earnings"), archive.zones
    )
    for run_id, records in archive.landings():
        versions.apply(run_id, records)
    return versions.read()


def scorecard_history(spark: SparkSession, archive_path: str) -> DataFrame:
    """Store the scorecard for every run to track each rule's rejections over time."""
    archive = Archive(spark, archive_path)
    table = history.history_table(spark, new_scratch_folder(spark, "scorecard-history"))
    table.write(
        history.scorecard_history(archive.typed(), archive.table("landing_runs"))
    )
    return table.read()


def quarantine_replay(
    spark: SparkSession, archive_path: str, limits: RuleLimits = RELAXED_LIMITS
) -> DataFrame:
    """Publish silver, then release the quarantined trips that pass under relaxed limits."""
    archive = Archive(spark, archive_path)
    warehouse = create_temp_warehouse(spark)
    publish_silver(archive.records(), archive.zones, warehouse)
    return replay_quarantine(warehouse, archive.zones, limits.rules())


def gated_publish(spark: SparkSession, archive_path: str) -> DataFrame:
    """Publish the pickup dates that pass the quality gate, hold back the others, and report on each date."""
    archive = Archive(spark, archive_path)
    warehouse = create_temp_warehouse(spark)
    held_table = PartitionedTable(
        spark, new_scratch_folder(spark, "held-trips"), schemas.CLEAN_TRIPS
    )
    return publish_passing_dates(
        archive.clean_table_rows(), warehouse.clean, held_table
    )


def repair_gate_failures(spark: SparkSession, archive_path: str) -> DataFrame:
    """Publish the clean trips, then a repaired table that passes the quality gate, and report each trip's status."""
    archive = Archive(spark, archive_path)
    warehouse = create_temp_warehouse(spark)
    warehouse.clean.write(
        clean_rows(repartition_by_date(archive.clean(itemized=True)), archive.zones),
        arranged=True,
    )
    repaired_trips = RepairedTrips(spark, new_scratch_folder(spark, "repaired"))
    repaired_trips.publish(warehouse.clean.read())
    return repaired_trips.report()


def withdraw_landing(spark: SparkSession, archive_path: str) -> DataFrame:
    """Publish all five tables, withdraw the earliest landing, and report each trip's outcome."""
    archive = Archive(spark, archive_path)
    warehouse = create_temp_warehouse(spark)
    publish(archive.records(), archive.zones, warehouse, RUN_DATE)
    published_df = warehouse.stored_trips().select(
        "table_name", *schemas.TYPED_SCHEMA, "pickup_date"
    )
    before_df = materialize(published_df, compression="zstd")
    files_before = withdrawal.list_silver_files(warehouse)
    for run_id in archive.run_ids()[:1]:
        withdrawal.withdraw(
            archive.records(), run_id, archive.zones, warehouse, RUN_DATE
        )
    rewritten_dates = {
        day for day, *_ in files_before ^ withdrawal.list_silver_files(warehouse)
    }
    return withdrawal.trip_outcomes(
        before_df, warehouse.stored_trips(), rewritten_dates
    )


def compact_partitions(
    spark: SparkSession,
    archive_path: str,
    target_bytes: int = compaction.TARGET_FILE_BYTES,
) -> DataFrame:
    """Append each landing's typed records to a table, compact it, and report row and file counts per date."""
    columns = {"run_id": "bigint"} | schemas.TYPED_SCHEMA | schemas.PICKUP_DATE
    table = JournaledTable(spark, new_scratch_folder(spark, "typed-trips"), columns)
    for _, records in Archive(spark, archive_path).landings():
        table.append(
            cast_records(records, keep=["run_id"]).withColumn(
                "pickup_date", utc.date_of("pickup_ts")
            )
        )

    layout_before = checkpoint(compaction.file_layout(table))
    compaction.compact(table, target_bytes)
    grouped_by_date = table.read().groupBy("pickup_date")
    report = grouped_by_date.agg(
        F.count("*").alias("row_count"), F.count_distinct("run_id").alias("landings")
    )
    for name, layout in {
        "files_before": layout_before,
        "files_after": compaction.file_layout(table),
    }.items():
        report = join_null_safe(
            report,
            layout.select("pickup_date", F.col("files").alias(name)),
            ["pickup_date"],
        )
    return report
