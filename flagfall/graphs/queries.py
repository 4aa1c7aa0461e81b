"""Graph analysis queries that run against an archive."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.archive import Archive
from flagfall.graphs import communities, flows, near_duplicates, shifts


def near_duplicate_groups(spark: SparkSession, archive_path: str) -> DataFrame:
    """Group trips that were resent with slightly different timestamps."""
    return near_duplicates.near_duplicate_groups(Archive(spark, archive_path).typed())


def zone_flow_rank(spark: SparkSession, archive_path: str) -> DataFrame:
    """Rank zones by where cabs end up in the long run."""
    return flows.zone_flow_rank(Archive(spark, archive_path).clean())


def fastest_zone_paths(spark: SparkSession, archive_path: str) -> DataFrame:
    """Compute travel times between all connected zones, including pairs without direct trips."""
    return flows.fastest_zone_paths(Archive(spark, archive_path).clean())


def next_fares_value(
    spark: SparkSession, archive_path: str, fares: int = 10
) -> DataFrame:
    """Estimate the value of the next fares for each starting zone and hour."""
    return flows.next_fares_value(Archive(spark, archive_path).clean(), fares)


def zone_communities(spark: SparkSession, archive_path: str) -> DataFrame:
    """Detect communities of zones within which passengers mostly travel."""
    archive = Archive(spark, archive_path)
    return communities.zone_communities(archive.clean(), archive.zones)


def vehicle_shift_chains(spark: SparkSession, archive_path: str) -> DataFrame:
    """Chain clean trips into inferred shifts and compute each shift's earnings per working minute."""
    return shifts.shift_earnings(Archive(spark, archive_path).clean())
