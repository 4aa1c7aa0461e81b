"""Queries that run the file readers on files restored from an archive."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.archive import Archive
from flagfall.sources.zone_file import read_zones


def bronze_scan(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read all bronze records as ``run_id`` and the 19 raw string fields."""
    return Archive(spark, archive_path).restore_landings().read()


def zone_csv_scan(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the zone CSV file and return the validated zones."""
    return read_zones(spark, Archive(spark, archive_path).restore_zone_file()).rows
