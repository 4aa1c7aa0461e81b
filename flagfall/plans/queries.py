"""Queries that run the batch jobs from an archive into a new target and return results from the written files."""

import contextlib
import dataclasses
import datetime as dt
import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.archive import RECORDED_PAGE_SIZE, Archive
from flagfall.operators.joins import join_null_safe
from flagfall.operators.silver import quarantine_rows
from flagfall.plans import inventory, transform
from flagfall.session import create_local_df
from flagfall.sources.bronze import LandingZone, find_landings
from flagfall.sources.warehouse import (
    CLEAN,
    EARNINGS,
    QUARANTINE,
    SCORECARD,
    TIPPING,
    create_temp_warehouse,
)
from flagfall.workspace import checkpoint, materialize, new_scratch_folder

# Fixed run date that keeps the results of archived runs reproducible.
RUN_DATE = dt.date(2023, 5, 1)


def transform_landings(spark: SparkSession, archive_path: str) -> DataFrame:
    """Run the full transform from landing folders and the zone file, and return each table's control totals."""
    archive = Archive(spark, archive_path)
    warehouse = create_temp_warehouse(spark)
    source_path = archive.restore_landings().root.path
    transform.transform(
        spark, source_path, warehouse.path, archive.restore_zone_file(), RUN_DATE
    )
    return inventory.table_totals(warehouse)


def transform_source_paths(spark: SparkSession, archive_path: str) -> DataFrame:
    """Run the transform on a single landing, a glob and an invalid path, and return control totals after each run."""
    archive = Archive(spark, archive_path)
    warehouse = create_temp_warehouse(spark)
    bronze = archive.restore_landings()
    zone_path = archive.restore_zone_file()
    first_landing = bronze.folder(min(bronze.run_ids(), default=0))
    source_paths = {
        "folder": first_landing.path,
        "glob": f"{bronze.folder('*').path}/",
        "wrong": zone_path,
    }
    result_dfs = []
    for kind, source_path in source_paths.items():
        try:
            transform.transform(spark, source_path, warehouse.path, zone_path, RUN_DATE)
            landing_count = len(find_landings(spark, source_path))
        except FileNotFoundError:
            landing_count = 0
        totals_df = checkpoint(inventory.table_totals(warehouse))
        status_cols = [
            F.lit(landing_count > 0).alias("accepted"),
            F.lit(landing_count).cast("bigint").alias("landings"),
        ]
        result_dfs.append(
            totals_df.select(
                F.lit(kind).alias("source_kind"),
                "table_name",
                *status_cols,
                *totals_df.columns[1:],
            )
        )
    return functools.reduce(DataFrame.union, result_dfs)


def refresh_gold(spark: SparkSession, archive_path: str) -> DataFrame:
    """Publish silver, build gold from the stored silver tables only, and return each table's control totals."""
    archive = Archive(spark, archive_path)
    warehouse = create_temp_warehouse(spark)
    transform.publish_silver(archive.records(), archive.zones, warehouse)
    transform.refresh_gold(warehouse, RUN_DATE)
    return inventory.table_totals(warehouse)


def run_counts(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the counts reported by a transform: total trips after deduplication and rejected trips."""
    return transform.run_counts(Archive(spark, archive_path).judged())


def clean_trips(spark: SparkSession, archive_path: str) -> DataFrame:
    """Publish and return the silver table of trips that pass all validation rules."""
    return _publish_and_read(CLEAN, Archive(spark, archive_path).clean_table_rows())


def quarantine_trips(spark: SparkSession, archive_path: str) -> DataFrame:
    """Publish and return the silver table of rejected trips, with their reject reasons."""
    return _publish_and_read(
        QUARANTINE, quarantine_rows(Archive(spark, archive_path).judged(itemized=True))
    )


class _SimulatedFailure(Exception):
    """Raised to deliberately interrupt a run."""


def resume_after_stop(spark: SparkSession, archive_path: str) -> DataFrame:
    """Test recovery: fail a transform after its first table write, rerun it, and return row and key counts."""
    archive = Archive(spark, archive_path)
    warehouse = create_temp_warehouse(spark)
    run_publish = functools.partial(
        transform.publish, archive.records(), archive.zones, warehouse, RUN_DATE
    )

    def inject_failure(table_name: str) -> None:
        raise _SimulatedFailure(table_name)

    with contextlib.suppress(_SimulatedFailure):
        run_publish(on_written=inject_failure)
    run_publish()
    return inventory.key_counts(warehouse)


def overwrite_dates(spark: SparkSession, archive_path: str) -> DataFrame:
    """Publish silver from the earlier landings, then the latest, and return totals with overwritten dates flagged."""
    archive = Archive(spark, archive_path)
    warehouse = create_temp_warehouse(spark)
    run_ids = archive.run_ids()
    transform.publish_silver(archive.records(run_ids[:-1]), archive.zones, warehouse)
    rewritten_dates = transform.publish_silver(
        archive.records(run_ids[-1:]), archive.zones, warehouse
    )
    flags_df = create_local_df(
        spark,
        [(name, day, True) for name, days in rewritten_dates.items() for day in days],
        {"table_name": "string", "pickup_date": "string", "rewritten": "boolean"},
    )
    flagged_df = join_null_safe(
        inventory.date_totals(warehouse),
        _cast_pickup_date(flags_df),
        ["table_name", "pickup_date"],
        "left",
    )
    return flagged_df.fillna(False, ["rewritten"])


def _cast_pickup_date(df: DataFrame) -> DataFrame:
    return df.withColumn("pickup_date", F.col("pickup_date").cast("date"))


def _publish_and_read(table_name: str, df: DataFrame) -> DataFrame:
    table = create_temp_warehouse(df.sparkSession).tables[table_name]
    table.write(df)
    return table.read()


def _new_database_name() -> str:
    return f"taxi_{uuid.uuid4().hex}"
