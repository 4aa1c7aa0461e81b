"""Approximate queries over an archive."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.archive import Archive
from flagfall.sketches import distinct, routes, tips
from flagfall.workspace import materialize, new_scratch_folder


def approx_distinct_trips(spark: SparkSession, archive_path: str) -> DataFrame:
    """Materialize daily sketches and estimate distinct trips and routes per day, per month and overall."""
    daily_df = distinct.daily_sketches(Archive(spark, archive_path).typed())
    return distinct.distinct_counts(
        materialize(daily_df, new_scratch_folder(spark, "trip-sketches"))
    )


def approx_route_durations(spark: SparkSession, archive_path: str) -> DataFrame:
    """Estimate p50, p90 and p99 trip durations per route and pickup hour."""
    return routes.route_durations(Archive(spark, archive_path).clean())


def approx_frequent_routes(spark: SparkSession, archive_path: str) -> DataFrame:
    """Find the routes that account for a large share of all trips."""
    return routes.frequent_routes(Archive(spark, archive_path).clean())


def approx_tip_rollup(spark: SparkSession, archive_path: str) -> DataFrame:
    """Materialize daily tip sketches and roll them up into monthly and all-time quantiles."""
    daily_df = tips.daily_sketches(
        Archive(spark, archive_path).clean_by_pickup_zone(itemized=True)
    )
    return tips.tip_quantiles(
        materialize(daily_df, new_scratch_folder(spark, "tip-sketches"))
    )
