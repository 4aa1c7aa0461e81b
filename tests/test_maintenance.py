"""Tests for table maintenance jobs: partition rewrites, idempotency and failure recovery."""

from pathlib import Path

import pytest

from flagfall import schemas
from flagfall.maintenance.compaction import compact
from flagfall.maintenance.corrections import CurrentTrips
from flagfall.maintenance.gated import publish_passing_dates
from flagfall.maintenance.history import history_table, scorecard_history
from flagfall.maintenance.merge import merge_new_landings, merge_records
from flagfall.maintenance.repair import RepairedTrips
from flagfall.maintenance.replay import replay_quarantine
from flagfall.maintenance.running_earnings import EarningsVersions
from flagfall.maintenance.withdrawal import withdraw
from flagfall.operators import joins
from flagfall.operators.rules import RuleLimits
from flagfall.plans.transform import publish, publish_silver, refresh_gold
from flagfall.session import create_local_df
from flagfall.sources.files import Location
from flagfall.sources.journal import JournaledTable
from flagfall.sources.tables import PartitionedTable
from flagfall.sources.warehouse import CLEAN, QUARANTINE, Warehouse
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import (
    BASE_PICKUP_TIME,
    ZONES,
    Stopped,
    clean,
    data_files,
    day,
    offset_pickup_time,
    create_raw_df,
    ride,
    make_trips,
    stop,
    stop_after,
    table,
    typed,
    zones,
)

FIRST_BATCH = [
    ride(passenger_count=None),
    ride(offset_pickup_time(days=1)),
    ride(offset_pickup_time(days=2)),
    ride(tpep_pickup_datetime=None),
]

# Trip 1 becomes valid and trip 2 invalid. Deduplication keeps the old record for trip 3 and the new one for trip 4.
SECOND_BATCH = [
    ride(),
    ride(offset_pickup_time(days=1), passenger_count=0),
    ride(offset_pickup_time(days=2), tip_amount=9),
    ride(tpep_pickup_datetime="", tip_amount=1),
]
EXPECTED_MERGED_ROWS = [
    (CLEAN, day(0), 1, 2.0),
    (QUARANTINE, day(1), 0, 2.0),
    (CLEAN, day(2), 1, 2.0),
    (QUARANTINE, None, 1, 1.0),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "target")


def get_trip_locations(warehouse: Warehouse):
    return warehouse.stored_trips().select(
        "table_name", "pickup_date", "passenger_count", "tip_amount"
    )


def list_silver_files(warehouse: Warehouse) -> set[Path]:
    return data_files(warehouse.clean.path) | data_files(warehouse.quarantine.path)


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_merge_moves_trips_and_rewrites_only_changed_partitions(
    spark, warehouse, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    merge_records(create_raw_df(spark, FIRST_BATCH), zones(spark), warehouse, "first")
    unchanged_files = data_files(warehouse.clean.path, str(day(2)))
    merge_records(create_raw_df(spark, SECOND_BATCH), zones(spark), warehouse, "second")
    assert_same_rows(get_trip_locations(warehouse), EXPECTED_MERGED_ROWS)

    files = list_silver_files(warehouse)
    merge_records(
        create_raw_df(spark, FIRST_BATCH + SECOND_BATCH),
        zones(spark),
        warehouse,
        "again",
    )
    assert unchanged_files and unchanged_files < files == list_silver_files(warehouse)


def test_restarted_merge_completes_interrupted_batch_and_continues(
    spark, warehouse, monkeypatch
):
    batches = [
        (1, create_raw_df(spark, SECOND_BATCH)),
        (2, create_raw_df(spark, FIRST_BATCH)),
    ]
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "move_to", stop_after(3, Location.move_to))
        merge_new_landings(batches, zones(spark), warehouse)
    assert merge_new_landings(
        batches, zones(spark), Warehouse(spark, warehouse.path)
    ) == [2]
    assert_same_rows(get_trip_locations(warehouse), EXPECTED_MERGED_ROWS)


def test_older_batch_does_not_overwrite_newer_record(spark, tmp_path):
    current_trips = CurrentTrips(spark, str(tmp_path))
    newer_df = create_raw_df(
        spark, [ride(run_id=5, tip_amount=None), ride(run_id=5, passenger_count=2)]
    )
    for batch_df in (
        newer_df,
        create_raw_df(spark, [ride(run_id=3), ride(run_id=3, total_amount=18)]),
        newer_df,
    ):
        current_trips.upsert(batch_df)
    stored_df = current_trips.read().select(
        "total_amount", "tip_amount", "first_run_id", "last_run_id"
    )
    assert_same_rows(stored_df, [(17.0, None, 3, 5), (18.0, 2.0, 3, 3)])


def test_upsert_rewrites_only_changed_partitions(spark, tmp_path):
    current_trips = CurrentTrips(spark, str(tmp_path))
    current_trips.upsert(
        create_raw_df(spark, [ride(), ride(offset_pickup_time(days=1))])
    )
    files_before = data_files(tmp_path)
    current_trips.upsert(
        create_raw_df(spark, [ride(), ride(offset_pickup_time(days=1), run_id=2)])
    )
    assert files_before & data_files(tmp_path) == data_files(tmp_path, str(day(0)))


def test_earnings_group_is_added_at_twenty_trips_and_dropped_below_threshold(
    spark, tmp_path
):
    versions = EarningsVersions(spark, str(tmp_path), zones(spark))
    batches = {2: make_trips(19), 4: make_trips(20), 6: [ride(passenger_count=0)]}
    for run_id in (2, 4, 6, 4):
        versions.apply(run_id, create_raw_df(spark, batches[run_id]))
    assert collect_tuples(
        versions.read().select("run_id", "trips", "total_revenue")
    ) == [(4, 20, 340.0)]
    for run_id in (7, 4):
        versions.apply(run_id, create_raw_df(spark, batches[4]))
    assert collect_tuples(
        versions.read().select("run_id", "trips", "total_revenue")
    ) == [(4, 20, 340.0)]
    assert versions.state.totals.steps().keys() == {6, 7}
    with pytest.raises(ValueError, match="too late"):
        versions.apply(5, create_raw_df(spark, []))


def test_history_reflects_corrections_and_overwrites_only_written_run(spark, tmp_path):
    runs_df = table(
        spark,
        "landing_runs",
        [(run_id, BASE_PICKUP_TIME, day(0)) for run_id in range(3)],
    )
    history_df = scorecard_history(
        typed(spark, [ride(passenger_count=None), ride(run_id=2)]), runs_df
    )
    target_table = history_table(spark, str(tmp_path))
    target_table.write(history_df)
    target_table.write(history_df.filter("run_id = 2"))
    passenger_rule_df = target_table.read().filter("rule = 'bad_passenger_count'")
    expected = [(0, 0, None, None), (1, 1, 100.0, 1), (2, 0, 0.0, -1)]
    assert_same_rows(
        passenger_rule_df.select(
            "run_id", "rows_failed", "pct_of_total", "failed_change"
        ),
        expected,
    )


def test_quarantine_replay_releases_trips_idempotently(spark, warehouse):
    records = [
        ride(),
        ride(seconds=30_000),
        ride(offset_pickup_time(days=1), passenger_count=None, total_amount=-1),
    ]
    publish_silver(create_raw_df(spark, records), zones(spark), warehouse)
    relaxed_rules = RuleLimits(max_minutes=720, allow_missing_passengers=True).rules()
    assert (
        replay_quarantine(warehouse, zones(spark), relaxed_rules)
        .filter("released")
        .count()
        == 1
    )
    assert_same_rows(
        warehouse.stored_trips().select("table_name", "reject_reason", "pu_zone"),
        [
            (CLEAN, "", "Docks"),
            (CLEAN, "", "Docks"),
            (QUARANTINE, "negative_amount", None),
        ],
    )
    files = list_silver_files(warehouse)
    assert (
        replay_quarantine(warehouse, zones(spark), relaxed_rules)
        .filter("released")
        .isEmpty()
    )
    assert list_silver_files(warehouse) == files


@pytest.mark.parametrize(
    ("first", "correction", "table_name", "scorecard"),
    [(None, 1, CLEAN, []), (1, 0, QUARANTINE, [(1, 1)])],
)
def test_duplicate_in_stale_partition_is_not_counted_or_released(
    spark, warehouse, first, correction, table_name, scorecard
):
    for counts in ([first], [first, correction]):
        publish_silver(
            create_raw_df(spark, [ride(passenger_count=count) for count in counts]),
            zones(spark),
            warehouse,
        )
    assert warehouse.stored_trips().count() == 2
    refresh_gold(warehouse, min_trips=1)
    assert (
        collect_tuples(warehouse.scorecard.read().select("rows_failed", "total_rows"))
        == scorecard
    )
    assert warehouse.earnings.read().count() == (table_name == CLEAN)
    replay_quarantine(
        warehouse, zones(spark), RuleLimits(allow_missing_passengers=True).rules()
    )
    assert collect_tuples(get_trip_locations(warehouse)) == [
        (table_name, day(0), correction, 2.0)
    ]


def test_withdrawal_recovers_from_failure_and_persists_across_reruns(
    spark, warehouse, monkeypatch
):
    second_run_records = [
        ride(run_id=2, passenger_count=None),
        ride(offset_pickup_time(days=2), run_id=2),
    ]
    raw_df = create_raw_df(
        spark,
        [
            ride(),
            ride(offset_pickup_time(days=1)),
            ride(tpep_pickup_datetime=None),
            *second_run_records,
        ],
    )
    publish(raw_df, zones(spark), warehouse)
    unchanged_files = data_files(warehouse.clean.path, str(day(2)))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(warehouse.scorecard, "write", stop)
        withdraw(raw_df, 1, zones(spark), warehouse)
    assert [
        withdraw(raw_df, run_id, zones(spark), warehouse) for run_id in (1, 1, 9)
    ] == [True, False, False]

    remaining_rows = [(QUARANTINE, day(0), None, 2.0), (CLEAN, day(2), 1, 2.0)]
    assert_same_rows(get_trip_locations(warehouse), remaining_rows)
    assert unchanged_files == data_files(warehouse.clean.path)
    assert collect_tuples(warehouse.scorecard.read().select("rule", "total_rows")) == [
        ("bad_passenger_count", 2)
    ]
    publish(raw_df, zones(spark), warehouse)
    merge_records(raw_df, zones(spark), warehouse, "again")
    assert_same_rows(get_trip_locations(warehouse), remaining_rows)


def test_repair_imputes_from_charges_and_route_but_never_imputes_zones(
    spark, warehouse, tmp_path
):
    cases = [
        ({"trip_distance": 1}, "sound", 10.0, 17.0, 1.0),
        ({"trip_distance": 5}, "sound", 10.0, 17.0, 5.0),
        ({"fare_amount": None, "trip_distance": -3}, "repaired", 10.0, 17.0, 1.0),
        (
            {"total_amount": None, "extra": "1.005", "tip_amount": None},
            "repaired",
            10.0,
            15.01,
            2.0,
        ),
        ({"fare_amount": None, "total_amount": 6}, "held", None, 6.0, 2.0),
        ({"fare_amount": None, "total_amount": None}, "held", None, None, 2.0),
        ({"fare_amount": "1e12", "total_amount": None}, "held", 1e12, None, 2.0),
        ({"trip_distance": None, "dolocationid": 3}, "held", 10.0, 17.0, None),
        ({"total_amount": None, "dolocationid": None}, "held", 10.0, None, 2.0),
    ]
    warehouse.clean.write(
        clean(
            spark, [ride(vendorid=index, **case[0]) for index, case in enumerate(cases)]
        )
    )
    repaired_trips = RepairedTrips(spark, str(tmp_path / "repaired"))
    repaired_trips.publish(warehouse.clean.read())
    report_df = repaired_trips.report().select(
        "vendorid", "status", "final_fare", "final_total", "final_distance"
    )
    assert_same_rows(
        report_df, [(index, *case[1:]) for index, case in enumerate(cases)]
    )
    assert_same_rows(
        repaired_trips.held.read(), warehouse.clean.read().filter("vendorid >= 4")
    )


def test_partition_failing_quality_checks_is_withheld_until_corrected(
    spark, warehouse, tmp_path
):
    held_table = PartitionedTable(spark, tmp_path / "held", schemas.CLEAN_TRIPS)
    valid_records = [ride(), ride(offset_pickup_time(days=1))]
    report_df = publish_passing_dates(
        clean(spark, [*valid_records, ride(dolocationid=None)]),
        warehouse.clean,
        held_table,
    )
    assert_same_rows(
        report_df,
        [(day(0), 2, 1, "dolocationid_complete", 0, 2), (day(1), 1, 0, "", 1, 0)],
    )
    report_df = publish_passing_dates(
        clean(spark, valid_records), warehouse.clean, held_table
    )
    assert_same_rows(report_df, [(day(0), 1, 0, "", 1, 0), (day(1), 1, 0, "", 1, 0)])


def test_compaction_recovers_from_failure_after_old_files_are_removed(
    spark, tmp_path, monkeypatch
):
    target_table = JournaledTable(
        spark, tmp_path, {"number": "int", "pickup_date": "date"}
    )
    assert compact(target_table) == set()
    batches = [[(1, day(0)), (2, None), (3, day(1))], [(1, day(0)), (4, None)]]
    for rows in batches:
        target_table.append(create_local_df(spark, rows, target_table.columns))
    already_compact_files = data_files(tmp_path, str(day(1)))

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "move_to", stop_after(2, Location.move_to))
        compact(target_table)
    assert target_table.read().count() == 3
    compact(target_table)

    files = data_files(tmp_path)
    assert_same_rows(target_table.read(), batches[0] + batches[1])
    assert len(files) == 3 and already_compact_files < files
    assert compact(target_table) == set() and data_files(tmp_path) == files
