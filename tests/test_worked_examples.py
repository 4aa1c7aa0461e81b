"""Test reports and audits on small synthetic trip datasets against hand-calculated expected values.

The default trip takes 10 minutes from zone 1 to zone 2 (both in Harbor) on a Monday at 08:00, with total 17 and tip 2.
"""

import datetime as dt

import pytest

from flagfall.audits import coverage, landings, rejections
from flagfall.reports import fleet, revenue, routes
from tests.compare import assert_same_rows
from tests.samples import (
    BASE_PICKUP_TIME,
    clean,
    day,
    judged,
    offset_pickup_time,
    ride,
    make_trips,
    table,
    typed,
    zones,
)

JANUARY, FEBRUARY, APRIL = (dt.date(2023, month, 1) for month in (1, 2, 4))


@pytest.fixture
def trips(spark):
    return lambda *records: clean(spark, records)


def test_reject_combinations_counts_each_rejected_trip_once(spark):
    multi_reason_trip = ride(total_amount=-2.5, passenger_count=0)
    records = [
        ride(),
        multi_reason_trip,
        *make_trips(2, total_amount=-0.1),
        ride(total_amount=None, passenger_count=7),
    ]
    expected = [
        ("negative_amount", 1, 2, 0.5, -0.2),
        ("negative_amount,bad_passenger_count", 2, 1, 0.25, -2.5),
        ("bad_passenger_count", 1, 1, 0.25, 0.0),
    ]
    assert_same_rows(rejections.reject_combinations(judged(spark, records)), expected)


def test_vendor_daily_quality_uses_prior_seven_calendar_days_and_breaks_ties_alphabetically(
    spark,
):
    monday_trips = [
        ride(total_amount=-1),
        ride(offset_pickup_time(hours=1), passenger_count=0),
        *make_trips(2),
    ]
    records = [
        *monday_trips,
        ride(offset_pickup_time(days=7)),
        ride(offset_pickup_time(days=15)),
        ride(vendorid=None, tpep_pickup_datetime=None),
    ]
    expected = [
        (2, day(0), 4, 2, 0.5, "bad_passenger_count", None),
        (2, day(7), 1, 0, 0.0, None, 0.5),
        (2, day(15), 1, 0, 0.0, None, None),
        (None, None, 1, 1, 1.0, "null_timestamp", None),
    ]
    assert_same_rows(rejections.vendor_daily_quality(judged(spark, records)), expected)


def test_unmatched_zones_reports_both_pickup_and_dropoff(spark, trips):
    trips_df = trips(
        ride(pulocationid=99, dolocationid=None),
        ride(offset_pickup_time(days=3), pulocationid=99, dolocationid=6),
        ride(pulocationid=5, dolocationid=7, total_amount=None),
    )
    expected = [
        ("pickup", 99, "not_in_lookup", 2, 34.0, day(0), day(3)),
        ("dropoff", None, "null_id", 1, 17.0, day(0), day(0)),
        ("pickup", 5, "unknown_borough", 1, 0.0, day(0), day(0)),
        ("dropoff", 7, "null_borough", 1, 0.0, day(0), day(0)),
    ]
    assert_same_rows(coverage.unmatched_zones(trips_df, zones(spark)), expected)


def test_month_drift_counts_null_as_a_value_and_skips_month_after_gap(trips):
    february_trips = [
        ride(offset_pickup_time(days=31)),
        *make_trips(3, offset_pickup_time(days=31), vendorid=None),
    ]
    actual_df = coverage.month_drift(
        trips(
            ride(), ride(vendorid=1), *february_trips, ride(offset_pickup_time(days=95))
        )
    )
    unchanged_columns = (
        "payment_type",
        "passenger_count",
        "pulocationid",
        "pickup_hour",
        "distance_band",
    )
    expected = [
        (FEBRUARY, "vendorid", 4, 2, 0.75, 1, 1),
        *((FEBRUARY, name, 4, 2, 0.0, 0, 0) for name in unchanged_columns),
    ]
    assert_same_rows(actual_df, expected)


def test_landing_reconciliation_accounts_for_every_record(spark):
    imputed_trip = ride(passenger_count=None)
    out_of_month_trip = ride(offset_pickup_time(days=40), total_amount=-1)
    records = [
        imputed_trip,
        imputed_trip,
        out_of_month_trip,
        ride(tpep_pickup_datetime="?"),
        ride(run_id=2),
        ride(run_id=2, vendorid=1),
    ]
    runs_df = table(
        spark,
        "landing_runs",
        [(1, BASE_PICKUP_TIME, JANUARY), (3, BASE_PICKUP_TIME, FEBRUARY)],
    )
    expected = [
        (1, JANUARY, 4, 1, 0, 1, 2, 1),
        (2, None, 2, 0, 1, 1, 0, None),
        (3, FEBRUARY, 0, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(
        landings.landing_reconciliation(typed(spark, records), runs_df), expected
    )


def test_revenue_rollup_distinguishes_null_names_from_subtotals(trips):
    unmatched_zone_trip = ride(
        pulocationid=99, seconds=0, passenger_count=3, tip_amount=None
    )
    expected = [
        ("zone", JANUARY, "Harbor", "Docks", 2, 2, 34.0, 4.0, 2, 1.7),
        ("zone", JANUARY, None, None, 1, 3, 17.0, 0.0, 1, None),
        ("borough", JANUARY, "Harbor", None, 2, 2, 34.0, 4.0, 2, 1.7),
        ("borough", JANUARY, None, None, 1, 3, 17.0, 0.0, 1, None),
        ("month", JANUARY, None, None, 3, 5, 51.0, 4.0, 2, 2.55),
        ("all", None, None, None, 3, 5, 51.0, 4.0, 2, 2.55),
    ]
    assert_same_rows(
        revenue.revenue_rollup(
            trips(ride(), ride(offset_pickup_time(days=1)), unmatched_zone_trip)
        ),
        expected,
    )


def test_daily_revenue_trend_uses_calendar_days_and_resets_running_total_monthly(trips):
    totals_by_day_offset = {21: 7, 23: None, 28: 14, 30: 21}
    records = (
        ride(offset_pickup_time(days=days), pulocationid=7, total_amount=total)
        for days, total in totals_by_day_offset.items()
    )
    actual_df = revenue.daily_revenue_trend(trips(*records))
    expected = [
        (None, day(21), 1, 7.0, 1.0, 7.0, None),
        (None, day(23), 1, 0.0, 1.0, 7.0, None),
        (None, day(28), 1, 14.0, 2.0, 21.0, 2.0),
        (None, FEBRUARY, 1, 21.0, 5.0, 21.0, None),
    ]
    assert_same_rows(actual_df, expected)


def test_zone_month_change_handles_new_zones_inactive_zones_and_tied_ranks(trips):
    february_trips = [
        *make_trips(2, offset_pickup_time(days=31)),
        ride(offset_pickup_time(days=31), pulocationid=3),
    ]
    expected = [
        (JANUARY, 1, 1, 17.0, 0, 0.0, 1, None, None),
        (JANUARY, 2, 1, 17.0, 0, 0.0, 1, None, None),
        (FEBRUARY, 1, 2, 34.0, 1, 17.0, 1, 1, 2.0),
        (FEBRUARY, 2, 0, 0.0, 1, 17.0, None, 1, 0.0),
        (FEBRUARY, 3, 1, 17.0, 0, 0.0, 2, None, None),
        (APRIL, 1, 1, 17.0, 0, 0.0, 1, None, None),
    ]
    actual_df = revenue.zone_month_change(
        trips(
            ride(),
            ride(pulocationid=2),
            *february_trips,
            ride(offset_pickup_time(days=95))
        )
    )
    assert_same_rows(actual_df, expected)


def test_airport_premium_requires_twenty_non_null_totals_and_nonzero_denominator(trips):
    def make_hourly_trips(
        pickup_time: dt.datetime, non_airport_total: int | None
    ) -> list[dict]:
        return make_trips(5, pickup_time, ratecodeid=2, total_amount=51) + make_trips(
            15, pickup_time, total_amount=non_airport_total
        )

    actual_df = revenue.airport_premium(
        trips(
            *make_hourly_trips(BASE_PICKUP_TIME, 17),
            *make_hourly_trips(offset_pickup_time(hours=1), 0),
            *make_hourly_trips(offset_pickup_time(hours=2), None)
        )
    )
    assert_same_rows(
        actual_df,
        [("Harbor", 8, 5, 15, 5.1, 1.7, 3.0), ("Harbor", 9, 5, 15, 5.1, 0.0, None)],
    )


def test_route_matrix_uses_discrete_quantiles_and_keeps_null_destinations(spark, trips):
    default_route_trips = [
        ride(seconds=60 * minutes, trip_distance=miles)
        for minutes, miles in {0: 1, 5: 2, 9: 6, 30: None}.items()
    ]
    null_destination_trip = ride(
        dolocationid=None, trip_distance=None, total_amount=None
    )
    expected = [
        (1, 2, "Harbor", "Docks", "Harbor", "Market", 4, 0.8, 68.0, 3.0, 5.0, 30.0),
        (1, None, "Harbor", "Docks", None, None, 1, 0.2, 0.0, None, 10.0, 10.0),
    ]
    assert_same_rows(
        routes.route_matrix(
            trips(*default_route_trips, null_destination_trip), zones(spark)
        ),
        expected,
    )


def test_route_fare_outliers_excludes_fares_exactly_at_threshold(trips):
    boundary_trips = [
        ride(offset_pickup_time(hours=hour), fare_amount=fare)
        for hour, fare in enumerate([7.09, 7.1, 13.1, 13.11], start=1)
    ]
    low_volume_route_trips = [
        *make_trips(8, dolocationid=3),
        ride(offset_pickup_time(hours=1), dolocationid=3, fare_amount=500),
    ]
    actual_df = routes.route_fare_outliers(
        trips(
            *make_trips(8, fare_amount=10.1), *boundary_trips, *low_volume_route_trips
        )
    )
    assert_same_rows(
        actual_df.select(actual_df.columns[-5:]),
        [(7.09, 12, 10.1, 10.1, "low"), (13.11, 12, 10.1, 10.1, "high")],
    )


def test_congestion_index_counts_trip_as_slow_only_above_twice_route_median(trips):
    evening_trips = [
        ride(offset_pickup_time(hours=9), seconds) for seconds in (0, 1200, 1800)
    ]
    actual_df = routes.congestion_index(
        trips(*make_trips(8), *evening_trips, *make_trips(9, dolocationid=3))
    )
    assert_same_rows(
        actual_df,
        [("Harbor", "Mon", 8, 8, 1, 1.0, 0), ("Harbor", "Mon", 17, 2, 1, 2.5, 1)],
    )


def test_zone_net_flow_resets_running_balance_at_midnight(trips):
    overnight_trip = ride(offset_pickup_time(hours=15, minutes=55))
    round_trip = ride(dolocationid=1)
    expected = [
        (1, BASE_PICKUP_TIME, 2, 1, -1, -1),
        (1, offset_pickup_time(hours=15), 1, 0, -1, -2),
        (2, BASE_PICKUP_TIME, 0, 1, 1, 1),
        (2, offset_pickup_time(hours=16), 0, 1, 1, 1),
    ]
    assert_same_rows(
        fleet.zone_net_flow(
            trips(ride(), overnight_trip, round_trip, ride(dolocationid=None))
        ),
        expected,
    )


def test_demand_spikes_baseline_uses_only_weeks_with_trips_in_any_zone(trips):
    baseline_trips = [
        *make_trips(9),
        ride(offset_pickup_time(days=7), pulocationid=2),
        *make_trips(30, offset_pickup_time(days=21), pulocationid=2),
    ]
    current_trips = [
        *make_trips(11, offset_pickup_time(days=28)),
        *make_trips(3, offset_pickup_time(days=28), pulocationid=3),
    ]
    assert_same_rows(
        fleet.demand_spikes(trips(*baseline_trips, *current_trips)),
        [(1, day(28), 8, 11, 3, 3.0, 4.0)],
    )


def test_wait_after_dropoff_spans_midnight_and_includes_one_hour_boundary(
    trips, many_partitions
):
    dropoffs = [
        ride(offset_pickup_time(hours=15, minutes=minutes))
        for minutes in (19, 20, 21, 21.5, 79, 80)
    ]
    pickups = [
        ride(
            offset_pickup_time(hours=16.5),
            pulocationid=2,
            dolocationid=None,
            total_amount=total,
        )
        for total in (9, 30, None)
    ]
    actual_df = fleet.wait_after_dropoff(trips(*dropoffs, *pickups))
    assert_same_rows(
        actual_df, [(2, 23, 4, 3, 177.5 / 3, 30.0), (2, 0, 2, 1, 1.0, 30.0)]
    )
