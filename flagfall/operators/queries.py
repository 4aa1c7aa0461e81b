"""Queries that run individual cleaning and sampling steps on an archive."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flagfall.archive import Archive
from flagfall.operators import sampling
from flagfall.operators.features import with_features
from flagfall.schemas import FEATURES, TRIP_KEY


def typed_trips(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return all raw records cast to the typed schema. Unparseable values become null."""
    return Archive(spark, archive_path).typed()


def dedupe_trips(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return one row per trip, deduplicated across all landing batches."""
    return Archive(spark, archive_path).trips()


def trip_features(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return each trip's key and derived columns."""
    return with_features(Archive(spark, archive_path).trips()).select(
        *TRIP_KEY, *FEATURES, "pickup_date"
    )


def flag_trips(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return each trip's key and the validation rules it fails."""
    return Archive(spark, archive_path).judged().select(*TRIP_KEY, "reject_reason")


def even_month_sample(
    spark: SparkSession, archive_path: str, seed: int = 0
) -> DataFrame:
    """Return a deterministic 10% sample of each day's trips, avoiding the bias of taking a month's first rows."""
    return sampling.stratified_sample(
        Archive(spark, archive_path).typed().select(*TRIP_KEY).distinct(), seed=seed
    )
