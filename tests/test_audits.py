"""Tests for audits and reports against hand-calculated results. The malformed lines are synthetic."""

from flagfall.audits.fields import field_profile, schema_drift
from flagfall.audits.landings import duplicate_conflicts
from flagfall.audits.money import fare_reconciliation
from flagfall.audits.rejections import rule_limit_sweep
from flagfall.reports.revenue import earnings_confidence
from flagfall.schemas import RAW_SCHEMA, TRIP_KEY
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import clean, judged, create_raw_df, ride, table, typed


def test_schema_drift_counts_case_sensitive_top_level_keys_and_uses_last_duplicate(
    spark,
):
    lines = [
        '{"extra": 1, "extra": "a \\"b"}',
        '{"extra": null, "Extra": {"mta_tax": "1"}}',
        '{"extra": 2',
        "",
    ]
    drift = schema_drift(table(spark, "bronze_lines", [(1, line) for line in lines]))
    expected = [(1, "extra", "expected", 2, 2, 0), (1, "Extra", "unknown", 2, 1, 1)]
    assert_same_rows(
        drift,
        expected
        + [(1, name, "missing", 2, 0, 0) for name in RAW_SCHEMA if name != "extra"],
    )


def test_field_profile_includes_every_field_for_empty_input(spark):
    assert_same_rows(
        field_profile(create_raw_df(spark, [])),
        [(name, 0, 0, 0, 0, None, None, 0) for name in RAW_SCHEMA],
    )


def test_duplicate_conflicts_flags_invalid_record_selected_over_valid_one(spark):
    records = [
        ride(),
        ride(passenger_count="1"),
        ride(passenger_count=0, extra=None),
        ride(vendorid=6),
    ]
    conflicts = duplicate_conflicts(typed(spark, records)).drop(*TRIP_KEY)
    assert collect_tuples(conflicts) == [(3, 2, "extra,passenger_count", 1, True)]


def test_fare_reconciliation_rounds_each_charge_to_cents(spark):
    trips = typed(
        spark,
        [
            ride(),
            ride(extra=1.005, mta_tax=0.505, airport_fee=None),
            ride(total_amount="2e12"),
        ],
    )
    assert collect_tuples(fare_reconciliation(trips).drop(*TRIP_KEY)) == [(1702, -2, 1)]


def test_relaxed_limits_accept_only_trips_that_pass_all_other_rules(spark):
    long = ride(seconds=7200)
    fast = ride(trip_distance=15)
    long_and_fast = ride(seconds=7200, trip_distance=180)
    trips = judged(
        spark, [ride(seconds=0), long, fast, long_and_fast, ride(passenger_count=0)]
    )
    expected = [
        (60, 80, 1, 17.0),
        (60, 90, 2, 34.0),
        (120, 80, 2, 34.0),
        (120, 90, 4, 68.0),
    ]
    assert_same_rows(rule_limit_sweep(trips, minutes=[120, 60], mph=[80, 90]), expected)


def test_may_be_best_depends_on_standard_error_for_zones_with_equal_rates(spark):
    totals = {1: (29, 31), 2: (10, 30), 3: (19, 21)}
    trips = clean(
        spark,
        [
            ride(pulocationid=zone, total_amount=total)
            for zone in totals
            for total in totals[zone]
        ],
    )
    assert_same_rows(
        earnings_confidence(trips, min_trips=2).select(
            "pu_zone", "revenue_per_min", "standard_error", "may_be_best"
        ),
        [
            ("Docks", 3.0, 0.1, True),
            ("Market", 2.0, 1.0, True),
            ("Summit", 2.0, 0.1, False),
        ],
    )
