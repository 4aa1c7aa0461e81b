"""Tests for casting, deduplicating, validating and enriching raw records for the silver tables."""

import random

import pytest

from flagfall.operators import zones as zone_module
from flagfall.operators.conform import cast_records
from flagfall.operators.dedupe import (
    VALIDATION_COLUMNS,
    deduplicate,
    dedupe_per_landing,
    unpack,
)
from flagfall.operators.rules import STANDARD_RULES, RuleLimits
from flagfall.operators.silver import validate_records
from flagfall.operators.zones import DuplicateZoneError, ZoneLookup
from flagfall.schemas import NON_KEY_COLUMNS, TRIP_KEY, TYPED_SCHEMA, ZONE_NAMES
from flagfall.session import create_local_df
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.samples import ZONES, clean, day, judged, create_raw_df, ride, table, typed

CHECKED_COLUMNS = (
    "duration_min",
    "avg_mph",
    "distance_band",
    "tip_pct",
    "is_airport_trip",
    "reject_reason",
)

# Each case pairs overrides to the default trip with the expected values of CHECKED_COLUMNS.
CASES = [
    ({}, (10.0, 12.0, "1-3 mi", 0.2, False, "")),
    (
        {"tpep_pickup_datetime": None},
        (None, None, "1-3 mi", 0.2, False, "null_timestamp"),
    ),
    (
        {"tpep_dropoff_datetime": "junk"},
        (None, None, "1-3 mi", 0.2, False, "null_timestamp"),
    ),
    ({"seconds": -60}, (-1.0, None, "1-3 mi", 0.2, False, "dropoff_before_pickup")),
    (
        {"tpep_pickup_datetime": "2023-01-02T08:10:00.2"},
        (0.0, None, "1-3 mi", 0.2, False, "dropoff_before_pickup"),
    ),
    ({"seconds": 0}, (0.0, None, "1-3 mi", 0.2, False, "")),
    ({"seconds": 21600}, (360.0, 0.3, "1-3 mi", 0.2, False, "")),
    ({"seconds": 21601}, (360.02, 0.3, "1-3 mi", 0.2, False, "trip_too_long")),
    ({"fare_amount": -1}, (10.0, 12.0, "1-3 mi", None, False, "negative_amount")),
    ({"total_amount": -1}, (10.0, 12.0, "1-3 mi", 0.2, False, "negative_amount")),
    (
        {"trip_distance": 0},
        (10.0, 0.0, "0-1 mi", 0.2, False, "zero_distance_with_fare"),
    ),
    ({"trip_distance": 0, "fare_amount": 0}, (10.0, 0.0, "0-1 mi", None, False, "")),
    ({"seconds": 3600, "trip_distance": 80.04}, (60.0, 80.0, "10+ mi", 0.2, False, "")),
    (
        {"seconds": 3600, "trip_distance": 80.05},
        (60.0, 80.1, "10+ mi", 0.2, False, "impossible_speed"),
    ),
    ({"seconds": 10, "trip_distance": 0.224}, (0.17, 79.1, "0-1 mi", 0.2, False, "")),
    (
        {"passenger_count": None},
        (10.0, 12.0, "1-3 mi", 0.2, False, "bad_passenger_count"),
    ),
    (
        {"passenger_count": 0.9},
        (10.0, 12.0, "1-3 mi", 0.2, False, "bad_passenger_count"),
    ),
    ({"passenger_count": 6.9}, (10.0, 12.0, "1-3 mi", 0.2, False, "")),
    ({"pulocationid": None}, (10.0, 12.0, "1-3 mi", 0.2, False, "missing_pickup_zone")),
    (
        {"pulocationid": 999, "dolocationid": None},
        (10.0, 12.0, "1-3 mi", 0.2, False, ""),
    ),
    (
        {"total_amount": -1, "passenger_count": 7, "pulocationid": "junk"},
        (
            10.0,
            12.0,
            "1-3 mi",
            0.2,
            False,
            "negative_amount,bad_passenger_count,missing_pickup_zone",
        ),
    ),
    ({"trip_distance": None}, (10.0, None, "unknown", 0.2, False, "")),
    ({"trip_distance": -1}, (10.0, -6.0, "0-1 mi", 0.2, False, "")),
    ({"trip_distance": 1, "ratecodeid": 2}, (10.0, 6.0, "1-3 mi", 0.2, True, "")),
    (
        {"trip_distance": 3, "ratecodeid": 3, "airport_fee": None},
        (10.0, 18.0, "3-10 mi", 0.2, True, ""),
    ),
    (
        {"trip_distance": 10, "ratecodeid": None, "airport_fee": 1.25},
        (10.0, 60.0, "10+ mi", 0.2, True, ""),
    ),
    (
        {"ratecodeid": None, "airport_fee": None, "tip_amount": None},
        (10.0, 12.0, "1-3 mi", None, False, ""),
    ),
]


@pytest.fixture(scope="module")
def judged_cases(spark):
    records = [
        ride(vendorid=index, **overrides) for index, (overrides, _) in enumerate(CASES)
    ]
    return {trip["vendorid"]: trip for trip in collect_dicts(judged(spark, records))}


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=lambda number: str(CASES[number][0])
)
def test_derived_columns_and_reject_reason(judged_cases, number):
    assert (
        tuple(judged_cases[number][name] for name in CHECKED_COLUMNS)
        == CASES[number][1]
    )


def test_calendar_columns(judged_cases):
    trip = judged_cases[0]
    assert (trip["pickup_date"], trip["day_of_week"], trip["pickup_hour"]) == (
        day(0),
        "Mon",
        8,
    )


def test_missing_fields_become_null_and_unknown_fields_are_dropped(spark):
    raw_df = create_local_df(
        spark, [(2, "1.5")], {"vendorid": "bigint", "district_fee": "string"}
    )
    assert collect_dicts(cast_records(raw_df)) == [
        dict.fromkeys(TYPED_SCHEMA) | {"vendorid": 2}
    ]


def test_limits_and_rules_are_configurable(spark):
    rules = {
        **RuleLimits(720, 100, allow_missing_passengers=True).rules(),
        "huge_tip": "tip_pct > 1",
    }
    raw_df = create_raw_df(
        spark,
        [
            ride(seconds=30_000, passenger_count=None),
            ride(trip_distance=15, tip_amount=11),
        ],
    )
    assert_same_rows(
        validate_records(raw_df, rules).select("reject_reason"), [("",), ("huge_tip",)]
    )
    assert list(rules)[:-1] == list(STANDARD_RULES)


def test_deduplication_keys_are_null_safe_and_compared_after_casting(spark):
    reformatted_duplicate = ride(
        vendorid="2.0", total_amount="n/a", tpep_pickup_datetime="2023-01-02 08:00"
    )
    assert judged(spark, [ride(total_amount=None), reformatted_duplicate]).count() == 1


def test_deduplication_selects_one_whole_record_before_validation(spark):
    duplicates = [
        ride(passenger_count=None, tip_amount=0),
        ride(tip_amount=1),
        ride(passenger_count=0, tip_amount=3),
    ]
    deduped_df = judged(spark, duplicates).select(
        "passenger_count", "tip_amount", "reject_reason"
    )
    assert collect_tuples(deduped_df) == [(0, 3.0, "bad_passenger_count")]


def test_all_deduplication_methods_match_sort_based_reference(spark):
    rng = random.Random(3)
    records = [
        ride(
            vendorid=rng.randrange(40),
            **{name: rng.choice([1] * 12 + [-1, None]) for name in NON_KEY_COLUMNS},
        )
        | {"store_and_fwd_flag": rng.choice(["N", "n", "", None, "Ａ", "\U0001f695"])}
        for _ in range(300)
    ]
    typed_df = typed(spark, records)
    rows_descending = sorted(
        collect_tuples(typed_df.select("vendorid", *NON_KEY_COLUMNS)),
        key=lambda row: [(v is None, v) for v in row],
        reverse=True,
    )
    expected = {row[0]: row for row in rows_descending}.values()
    assert_same_rows(
        deduplicate(typed_df).select("vendorid", *NON_KEY_COLUMNS), expected
    )
    assert_same_rows(
        dedupe_per_landing(typed_df).selectExpr("vendorid", *unpack("best")), expected
    )
    pruned_df = deduplicate(typed_df, VALIDATION_COLUMNS)
    assert set(pruned_df.columns) == {*TRIP_KEY, *VALIDATION_COLUMNS}
    assert_same_rows(
        pruned_df.select("vendorid", *VALIDATION_COLUMNS), [row[:5] for row in expected]
    )


def test_deduplicate_requires_prefix_of_non_key_columns(spark):
    with pytest.raises(ValueError, match="leading"):
        deduplicate(typed(spark, []), ["tip_amount"])


@pytest.mark.parametrize("broadcast_bytes", [zone_module.MAX_BROADCAST_BYTES, 0])
def test_zone_lookup_does_not_add_or_drop_trips(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(zone_module, "MAX_BROADCAST_BYTES", broadcast_bytes)
    trips = clean(
        spark,
        [
            ride(pulocationid=8, dolocationid=4),
            ride(pulocationid=999, dolocationid=None),
        ],
    )
    expected = [
        ("Harbor", "Docks", "Hills", ' Café "Corner", East '),
        (None, None, None, None),
    ]
    assert_same_rows(trips.select(*ZONE_NAMES), expected)


def test_duplicate_zone_error_reports_zone_id(spark):
    with pytest.raises(DuplicateZoneError, match=r"1 zone id\(s\): 3$"):
        ZoneLookup.from_text(
            table(
                spark,
                "zone_lookup",
                [*ZONES, ("3.0", "A", "B", None), ("?", "A", "B", None)],
            )
        )
