"""Tests for order-dependent operations against brute-force results, with a skewed group spanning many partitions."""

import itertools
import math
import random
from fractions import Fraction

import pytest

from flagfall.audits.money import refund_matches
from flagfall.operators.quantiles import exact_quantiles, grid_quantiles, value_counts
from flagfall.operators.sampling import stratified_sample, limit_per_month
from flagfall.reports.fleet import trips_in_progress, wait_after_dropoff
from flagfall.session import create_local_df
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import (
    BASE_PICKUP_TIME,
    clean,
    day,
    judged,
    offset_pickup_time,
    ride,
    make_trips,
    typed,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

SKEWED_GROUP_KEYS = ["hot"] * 8 + ["cold", None]


@pytest.mark.parametrize("find", [exact_quantiles, grid_quantiles])
def test_quantiles_match_nearest_rank_values(spark, find):
    rng = random.Random(2)
    rows = [(rng.choice(SKEWED_GROUP_KEYS), rng.randrange(150)) for _ in range(400)] + [
        ("single", 5)
    ]
    quantiles = {"low": Fraction(1, 4), "high": Fraction(9, 10)}
    expected = []
    for group in dict(rows):
        values = sorted(value for key, value in rows if key == group)
        expected.append(
            (
                group,
                len(values),
                *(values[math.ceil(p * len(values)) - 1] for p in quantiles.values()),
            )
        )
    counts_df = value_counts(
        create_local_df(spark, rows, {"group": "string", "value": "int"}),
        "group",
        "value",
    )
    assert_same_rows(find(counts_df, ["group"], "value", quantiles), expected)


def test_monthly_row_limit_can_split_identical_records(spark):
    january_trips = [
        ride(vendorid=None),
        ride(vendorid=6),
        *[ride(offset_pickup_time(hours=5))] * 4,
        *make_trips(50, offset_pickup_time(days=1)),
    ]
    limited_df = limit_per_month(
        typed(
            spark,
            [
                *january_trips,
                ride(offset_pickup_time(days=31)),
                ride(tpep_pickup_datetime=None),
            ],
        ),
        max_rows=4,
    )
    expected = [
        (1, BASE_PICKUP_TIME, 6),
        (2, BASE_PICKUP_TIME, None),
        (3, offset_pickup_time(hours=5), 2),
        (4, offset_pickup_time(hours=5), 2),
    ]
    assert_same_rows(
        limited_df.select("month_rank", "pickup_ts", "vendorid"),
        [*expected, (1, offset_pickup_time(days=31), 2)],
    )


def test_stratified_sample_depends_on_seed_not_row_order(spark):
    records = [
        *make_trips(201),
        ride(offset_pickup_time(days=1)),
        ride(tpep_pickup_datetime=None),
    ]
    baseline, reordered, reseeded = (
        set(
            collect_tuples(
                stratified_sample(typed(spark, input_records), seed=seed).select(
                    "pickup_ts", "pickup_date", "weight"
                )
            )
        )
        for input_records, seed in [(records, 0), (records[::-1], 0), (records, 1)]
    )
    assert baseline == reordered != reseeded
    assert sorted(row[1:] for row in baseline) == [(day(0), 201 / 21)] * 21 + [
        (day(1), 1.0)
    ]


def test_multiple_refunds_for_one_trip_each_match_nearest_charge(spark):
    charges = range(110, 1000, 20)
    refunds = range(50, 1100, 5)
    records = [
        ride(total_amount=cents / 100)
        for cents in (*charges, *(-cents for cents in refunds))
    ]
    expected = []
    for cents in refunds:
        _, nearest = min((abs(charge - cents), charge) for charge in charges)
        expected.append(
            (
                -cents / 100,
                len(charges),
                nearest / 100,
                "full" if nearest == cents else "partial",
            )
        )
    matches_df = refund_matches(judged(spark, records))
    assert_same_rows(
        matches_df.select("total_amount", "candidates", "charge_total", "match_kind"),
        expected,
    )


def test_trips_in_progress_matches_per_minute_counts(spark):
    rng = random.Random(3)
    spans = {(rng.randrange(180), rng.choice([0, 5, 10, 60, 150])) for _ in range(150)}
    expected = []
    for hour in range(6):
        minutes = range(60 * hour, 60 * hour + 60)
        active_by_minute = [
            [span for span in spans if span[0] <= minute < sum(span)]
            for minute in minutes
        ]
        counts = list(map(len, active_by_minute))
        trip_count = len(set(itertools.chain(*active_by_minute)))
        peak_at = offset_pickup_time(minutes=minutes[counts.index(max(counts))])
        expected.append(
            (
                "Harbor",
                offset_pickup_time(hours=hour),
                trip_count,
                float(sum(counts)),
                max(counts),
                peak_at,
            )
        )
    records = [
        ride(offset_pickup_time(minutes=start), seconds=60 * duration)
        for start, duration in spans
    ]
    assert_same_rows(trips_in_progress(clean(spark, records)), expected)


def test_next_pickup_is_strictly_later_within_one_hour_with_ties_broken_by_highest_total(
    spark,
):
    def make_pickup(minutes: float, total: float | None) -> dict:
        return ride(
            offset_pickup_time(minutes=minutes),
            pulocationid=2,
            dolocationid=None,
            total_amount=total,
        )

    dropoffs = [ride(), ride(offset_pickup_time(hours=2))]
    pickups = [
        make_pickup(10, 99),
        make_pickup(70, None),
        make_pickup(70, 30),
        make_pickup(70, 20),
        make_pickup(190.01, 5),
    ]
    expected = [(2, 8, 1, 1, 60.0, 30.0), (2, 10, 1, 0, None, None)]
    assert_same_rows(wait_after_dropoff(clean(spark, dropoffs + pickups)), expected)
