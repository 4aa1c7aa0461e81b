"""Tests for model fitting, data leakage, outlier robustness and handling of unseen input."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from flagfall.models import additive, anomalies, demand, durations, fares, rhythms, tips
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.samples import clean, offset_pickup_time, ride, make_trips

UNKNOWN_CATEGORY_TRIPS = [
    ride(vendorid=None, ratecodeid=None, dolocationid=None),
    ride(vendorid=77, ratecodeid=42, pulocationid=-5, dolocationid=9999),
    ride(seconds=21600, trip_distance=470, fare_amount=1e9),
    ride(trip_distance="1e-9", fare_amount="1e-9"),
]

PREDICTORS = {
    "predicted_fare": (fares.fit, fares.predict),
    "predicted_min": (durations.fit, durations.predict),
    "no_tip_probability": (tips.fit_no_tip, tips.predict_no_tip),
    "estimated_tip": (tips.fit_tip_rate, tips.estimate_tips),
}


def make_metered_trips(count: int) -> list[dict]:
    """Generate trips with a $3 base fare plus $2.50 per mile and $0.50 per minute."""
    rng, records = random.Random(5), []
    for index in range(count):
        miles = rng.randrange(180, 220) / 100
        minutes = rng.randrange(9, 12)
        fare = 3 + 2.5 * miles + 0.5 * minutes
        tip = rng.choice([0, 2, 3])
        amounts = {
            "fare_amount": fare,
            "tip_amount": tip,
            "total_amount": fare + tip + 5,
        }
        records.append(
            ride(
                offset_pickup_time(seconds=index),
                60 * minutes,
                trip_distance=miles,
                **amounts,
            )
        )
    return records


@pytest.mark.parametrize("training_trips", [0, 60])
@pytest.mark.parametrize("column", PREDICTORS)
def test_predictions_are_finite_and_non_negative_for_unseen_and_missing_inputs(
    spark, column, training_trips
):
    fit, predict = PREDICTORS[column]
    predictions = collect_dicts(
        predict(
            fit(clean(spark, make_metered_trips(training_trips))),
            clean(spark, UNKNOWN_CATEGORY_TRIPS),
        )
    )
    assert len(predictions) == len(UNKNOWN_CATEGORY_TRIPS)
    assert all(math.isfinite(row[column]) and row[column] >= 0 for row in predictions)


def test_fare_model_recovers_rates_despite_inflated_fares(spark):
    flat_rate_trips = [
        record | {"ratecodeid": "2", "vendorid": "1", "fare_amount": "70"}
        for record in make_metered_trips(50)
    ]
    model = fares.fit(
        clean(
            spark,
            [
                *make_metered_trips(300),
                *flat_rate_trips,
                *make_trips(5, vendorid=6, fare_amount=90),
            ],
        )
    )
    predictions = collect_dicts(
        fares.predict(model, clean(spark, [ride(), ride(vendorid=1, ratecodeid=2)]))
    )
    assert {
        row["vendorid"]: row["predicted_fare"] for row in predictions
    } == pytest.approx({2: 13, 1: 70}, abs=0.1)


def test_scoring_does_not_clip_large_inputs_and_training_ignores_extreme_outliers(
    spark,
):
    training_df = clean(
        spark,
        [
            *make_metered_trips(60),
            ride(fare_amount="1e300"),
            ride(vendorid=1, tip_amount="1e300"),
        ],
    )
    long_trips = [
        ride(seconds=21600, trip_distance=miles, fare_amount=100 * miles - 5)
        for miles in (200, 400)
    ]
    for column in ("predicted_min", "estimated_tip"):
        fit, predict = PREDICTORS[column]
        (smaller,), (larger,) = sorted(
            collect_tuples(
                predict(fit(training_df), clean(spark, long_trips)).select(column)
            )
        )
        assert larger == pytest.approx(2 * smaller, rel=0.001) and larger < 10_000
    predictions_df = fares.predict(fares.fit(training_df), clean(spark, [ride()]))
    assert predictions_df.first().predicted_fare == pytest.approx(13, abs=0.1)


def test_additive_models_fit_high_cardinality_features(spark):
    categories_df = spark.range(5000)
    is_odd = F.col("id") % 2 == 1
    linear_model = additive.fit_linear_model(
        categories_df, {"zone": "id"}, is_odd.cast("double"), F.lit(100.0), prior=0.5
    )
    logistic_model = additive.fit_logistic_model(categories_df, {"zone": "id"}, is_odd)
    assert (
        linear_model.transform(categories_df)
        .filter(F.abs(F.col("prediction") - is_odd.cast("double")) > 0.2)
        .isEmpty()
    )
    assert (
        logistic_model.transform(categories_df)
        .filter((additive.predicted_probability() > 0.5) != is_odd)
        .isEmpty()
    )


def test_forecast_uses_old_trips_and_low_volume_days(spark):
    past_trips = [
        record
        for days in range(14)
        for record in make_trips(40, offset_pickup_time(days=days))
    ]
    baseline, with_low_volume_day = (
        demand.forecast(clean(spark, records), offset_pickup_time(days=200).date())
        .agg(F.sum("forecast_trips"))
        .first()[0]
        for records in (
            past_trips,
            past_trips + make_trips(3, offset_pickup_time(days=14)),
        )
    )
    assert (
        baseline == pytest.approx(14 * 40)
        and 0.95 * baseline < with_low_volume_day < baseline - 1
    )


def test_tip_estimate_ignores_tip_amount_total_amount_and_payment_type(spark):
    model = tips.fit_tip_rate(clean(spark, make_metered_trips(60)))
    card_and_cash_df = clean(
        spark,
        [
            ride(tip_amount=9, total_amount=24),
            ride(payment_type=2, tip_amount=0, total_amount=15),
        ],
    )
    (card_tip,), (cash_tip,) = collect_tuples(
        tips.estimate_tips(model, card_and_cash_df).select("estimated_tip")
    )
    assert card_tip == cash_tip > 0


def test_forecast_captures_weekly_seasonality_and_ignores_data_after_cutoff(spark):
    past_trips = [
        record
        for days in range(28)
        for record in make_trips(
            30 if days % 7 == 0 else 6, offset_pickup_time(days=days)
        )
    ]
    past_trips.append(ride(dt.datetime(2010, 1, 1), pulocationid=3))
    future_trips = make_trips(50, offset_pickup_time(days=29)) + make_trips(
        5, offset_pickup_time(days=29), pulocationid=4
    )
    baseline, with_future_trips = (
        collect_tuples(
            demand.forecast(
                clean(spark, records), offset_pickup_time(days=28).date()
            ).drop("actual_trips")
        )
        for records in (past_trips, past_trips + future_trips)
    )
    assert_same_rows(with_future_trips, baseline)
    assert len(baseline) == 2 * 336
    rates = {hour: rate for zone, hour, rate in baseline if zone == 1}
    hours = (
        offset_pickup_time(days=28),
        offset_pickup_time(days=29),
        offset_pickup_time(days=28, hours=5),
    )
    assert [rates[hour] for hour in hours] == pytest.approx([30, 6, 0], abs=0.5)


@pytest.mark.parametrize(
    ("hours", "clusters"), [((0, 0, 0), (1, 1, 1)), ((0, 5, 0), (1, 2, 1))]
)
def test_cluster_count_does_not_exceed_distinct_demand_profiles(spark, hours, clusters):
    records = [
        r
        for zone, hour in enumerate(hours, 1)
        for r in make_trips(20, offset_pickup_time(hours=hour), pulocationid=zone)
    ]
    clusters_df = rhythms.cluster_zones(
        clean(spark, records + make_trips(19, pulocationid=9))
    )
    assert_same_rows(
        clusters_df,
        [(zone, 20, cluster, 0.0) for zone, cluster in enumerate(clusters, 1)],
    )


def test_injected_anomalies_rank_highest_with_expected_signal(spark):
    anomalous_trips = [
        ride(vendorid=11, fare_amount=130, total_amount=137),
        ride(vendorid=12, fare_amount=13, total_amount=215),
        ride(vendorid=13, fare_amount=13, total_amount=20, seconds=18_000),
    ]
    ranked_df = anomalies.anomaly_scores(
        clean(
            spark,
            [*make_metered_trips(300), *anomalous_trips, ride(trip_distance=None)],
        )
    )
    expected = [(11, "fare"), (12, "other_charges"), (13, "duration")]
    assert_same_rows(
        ranked_df.filter("anomaly_rank <= 3").select("vendorid", "signal"), expected
    )
    assert (
        ranked_df.filter("anomaly_rank = 4").first().signal == "missing_trip_distance"
    )


def test_extreme_outlier_is_detected_in_small_peer_group(spark):
    rare_payment_trips = [
        ride(
            offset_pickup_time(seconds=tip),
            payment_type=7,
            tip_amount=tip,
            total_amount=15 + tip,
        )
        for tip in (1, 2, 3, 900)
    ]
    top_anomaly = (
        anomalies.anomaly_scores(
            clean(spark, [*make_metered_trips(300), *rare_payment_trips])
        )
        .filter("anomaly_rank = 1")
        .first()
    )
    assert (top_anomaly.signal, top_anomaly.observed) == (
        "tip",
        900,
    ) and top_anomaly.anomaly_score > 10
