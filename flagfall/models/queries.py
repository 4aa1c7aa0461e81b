"""Queries that fit models on an archive's clean trips. Predictive models train only on trips before a cutoff date."""

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.archive import Archive
from flagfall.models import anomalies, demand, durations, fares, rhythms, tips
from flagfall.schemas import CASH, CHARGE_COLUMNS, TRIP_KEY
from flagfall.workspace import materialize, new_scratch_folder

TEST_FROM = dt.date(2023, 3, 1)

_CONTEXT_COLUMNS = ("ratecodeid", "pickup_hour", "pu_borough", "do_borough")


def fare_model(
    spark: SparkSession, archive_path: str, test_from: dt.date = TEST_FROM
) -> DataFrame:
    """Train and save the fare model, then reload it to predict fares for the test set."""
    trips = Archive(spark, archive_path).clean()
    train, test = _train_test_split(
        trips, test_from, "ratecodeid", "duration_min", "fare_amount"
    )
    model_path = new_scratch_folder(spark, "fare-model")
    fares.fit(train).save(model_path)
    return fares.predict(PipelineModel.load(model_path), test)


def duration_model(
    spark: SparkSession, archive_path: str, test_from: dt.date = TEST_FROM
) -> DataFrame:
    """Train the duration model and predict trip durations for the test set."""
    train, test = _train_test_split(
        _load_trips_with_zone_names(spark, archive_path),
        test_from,
        *_CONTEXT_COLUMNS,
        "day_of_week",
        "duration_min"
    )
    return durations.predict(durations.fit(train), test)


def no_tip_model(
    spark: SparkSession, archive_path: str, test_from: dt.date = TEST_FROM
) -> DataFrame:
    """Train the no-tip classifier on card trips and score the test set."""
    trips = _load_trips_with_zone_names(spark, archive_path, itemized=True)
    train, test = _train_test_split(
        trips, test_from, *_CONTEXT_COLUMNS, "fare_amount", "tip_amount"
    )
    return tips.predict_no_tip(tips.fit_no_tip(train), test)


def cash_tip_estimates(
    spark: SparkSession, archive_path: str, test_from: dt.date = TEST_FROM
) -> DataFrame:
    """Estimate tips for all cash trips and, for validation, for the card trips in the test set."""
    train, test = _train_test_split(
        _load_trips_with_zone_names(spark, archive_path, itemized=True),
        test_from,
        *_CONTEXT_COLUMNS,
        *CHARGE_COLUMNS
    )
    is_cash = F.col("payment_type") == CASH
    trips_to_score = train.filter(is_cash).union(
        test.filter(is_cash | tips.has_usable_tip())
    )
    return tips.estimate_tips(tips.fit_tip_rate(train), trips_to_score)


def demand_forecast(
    spark: SparkSession, archive_path: str, cutoff: dt.date = dt.date(2023, 3, 18)
) -> DataFrame:
    """Return each zone's hourly forecast and actual pickups for the two weeks starting at the cutoff."""
    return demand.forecast(Archive(spark, archive_path).clean(), cutoff)


def zone_demand_clusters(spark: SparkSession, archive_path: str) -> DataFrame:
    """Cluster pickup zones by their hourly demand profile."""
    return rhythms.cluster_zones(Archive(spark, archive_path).clean())


def trip_anomaly_scores(spark: SparkSession, archive_path: str) -> DataFrame:
    """Rank clean trips by how anomalous they are relative to their peer group."""
    return anomalies.anomaly_scores(Archive(spark, archive_path).clean(itemized=True))


def _load_trips_with_zone_names(
    spark: SparkSession, archive_path: str, itemized: bool = False
) -> DataFrame:
    archive = Archive(spark, archive_path)
    return archive.zones.name_both_ends(archive.clean(itemized))


def _train_test_split(
    clean: DataFrame, test_from: dt.date, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split trips at ``test_from``. They are materialized first, since fitting and scoring read them repeatedly."""
    materialized = materialize(
        clean.select(*TRIP_KEY, "pickup_date", "payment_type", *columns)
    )
    return materialized.filter(F.col("pickup_date") < test_from), materialized.filter(
        F.col("pickup_date") >= test_from
    )
