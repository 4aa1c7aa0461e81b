"""End-to-end tests that invoke the CLI commands as a scheduler would."""

import datetime as dt

import pytest

from flagfall import cli
from flagfall.maintenance.repair import RepairedTrips
from flagfall.registry import CLEAN_TABLE_REPORTS, archive_queries
from flagfall.sources.bronze import LandingZone
from flagfall.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import (
    to_json_array,
    clean,
    data_files,
    day,
    offset_pickup_time,
    create_raw_df,
    ride,
    make_trips,
    table,
    write_landing_batch,
    write_zone_file,
)


@pytest.fixture
def run(spark):
    def run_cli(*args, **options) -> int:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return cli.main([*args, *flags], spark)

    return run_cli


@pytest.fixture
def recording(spark, tmp_path):
    """Write a synthetic feed: January is valid, February has a trip that fails the quality gate, March returns 503."""
    responses = [
        (200, to_json_array(make_trips(3))),
        (200, to_json_array([ride(offset_pickup_time(days=31), dolocationid=None)])),
        (503, None),
    ]
    rows = [
        (month, month, dt.date(2023, month, 1), 100, 0, *response)
        for month, response in enumerate(responses, start=1)
    ]
    table(spark, "feed_pages", rows).write.parquet(str(tmp_path / "feed"))
    return tmp_path / "feed"


def test_individual_commands_process_one_month_end_to_end(
    spark, run, tmp_path, recording, capsys
):
    landing = tmp_path / "bronze"
    target = tmp_path / "target"
    assert (
        run(
            "extract",
            source=recording,
            landing=landing,
            month="2023-01",
            fetch_id=1,
            max_rows=2,
        )
        == 0
    )
    assert (
        run("extract", source=recording, landing=landing, month="2023-03", fetch_id=3)
        == 1
    )
    assert (
        run(
            "transform",
            landing=landing,
            target=target,
            zones=write_zone_file(tmp_path),
            min_trips=1,
        )
        == 0
    )
    assert "2 trips after dedupe, 0 rejected" in capsys.readouterr().out
    assert run("register", target=target, database="steps") == 0
    assert run("gate", target=target, database="steps") == 0

    query = "SELECT pu_zone, trips FROM zone_hour_earnings"
    assert (
        run("sql", query, target=target, database="steps", output=tmp_path / "answer")
        == 0
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("Docks", 2)
    ]
    assert run("report", "payment_mix", target=target) == 0
    assert "card_trips" in capsys.readouterr().out


def test_quality_gate_failure_fails_load_without_rollback(
    spark, run, tmp_path, recording, caplog
):
    target_options = {"target": tmp_path / "target", "database": "months"}
    source_options = {
        "source": recording,
        "landing": tmp_path / "bronze",
        "zones": write_zone_file(tmp_path),
    }
    assert (
        run(
            "load",
            first_month="2023-01",
            last_month="2023-01",
            **source_options,
            **target_options,
        )
        == 0
    )
    assert (
        run(
            "load",
            first_month="2023-01",
            last_month="2023-02",
            **source_options,
            **target_options,
        )
        == 1
    )
    assert caplog.messages[-1].endswith("failed for 2023-02")
    assert spark.table("months.clean_trips").count() == 4
    assert run("gate", **target_options) == 1
    assert caplog.messages[-1] == "quality gate failed: dolocationid_complete"


def test_quality_gate_fails_for_missing_target(run, tmp_path):
    assert run("gate", target=tmp_path / "nowhere", database="nowhere") == 1
    assert not (tmp_path / "nowhere").exists()


def test_maintenance_commands_update_tables_without_full_transform(
    spark, run, tmp_path
):
    paths = {"target": tmp_path / "target", "zones": write_zone_file(tmp_path)}
    landing = write_landing_batch(
        tmp_path, 1, [ride(), ride(seconds=30_000, pulocationid=3)]
    )
    assert run("merge", landing=landing, **paths) == 0
    write_landing_batch(tmp_path, 2, [ride(), ride(offset_pickup_time(minutes=1))])
    assert run("stream", landing=landing, state=tmp_path / "state", **paths) == 0
    assert run("replay", max_minutes=720, **paths) == 0
    write_zone_file(tmp_path, "3,Hills,Summit")
    assert run("restate", **paths) == 0
    assert run("refresh", target=paths["target"], min_trips=1) == 0
    earnings_df = Warehouse(spark, paths["target"]).earnings.read()
    assert_same_rows(
        earnings_df.select("pu_zone", "trips"), [("Docks", 2), ("Summit", 1)]
    )


def test_reconcile_detects_stale_row_left_by_transform_in_emptied_partition(
    spark, run, tmp_path
):
    landing = write_landing_batch(tmp_path, 1, [ride(passenger_count=None)])
    paths = {
        "landing": landing,
        "target": tmp_path / "target",
        "zones": write_zone_file(tmp_path),
    }
    assert run("transform", **paths) == run("reconcile", **paths) == 0
    write_landing_batch(tmp_path, 2, [ride()])
    assert run("transform", **paths) == 0
    assert run("reconcile", output=tmp_path / "dates", **paths) == 1
    assert collect_tuples(spark.read.parquet(str(tmp_path / "dates"))) == [
        ("quarantine_trips", day(0), 0, 1, 0, 1)
    ]


def test_replaced_landing_can_be_merged_repaired_and_withdrawn(
    spark, run, tmp_path, capsys
):
    landing = write_landing_batch(tmp_path, 1, make_trips(2))
    target = tmp_path / "target"
    paths = {"landing": landing, "target": target, "zones": write_zone_file(tmp_path)}
    assert run("merge", **paths) == 0
    LandingZone(spark, landing).land_records(
        create_raw_df(spark, [*make_trips(4), ride(total_amount=None)])
    )
    assert run("merge", **paths) == run("merge", **paths) == 0
    assert capsys.readouterr().out.splitlines() == [
        f"merged {count} landings" for count in (1, 1, 0)
    ]

    passing_table = RepairedTrips(spark, f"{target}/repaired").passing
    assert run("repair", target=target) == 0
    assert collect_tuples(passing_table.read().select("total_amount")) == [(17.0,)] * 5
    assert (
        run("withdraw", run_id=1, **paths)
        == run("reconcile", **paths)
        == run("repair", target=target)
        == 0
    )
    assert passing_table.read().isEmpty()


def test_compacts_table_by_path(spark, run, tmp_path):
    clean(spark, make_trips(6)).repartition(3).write.partitionBy("pickup_date").parquet(
        str(tmp_path / "table")
    )
    original_rows = collect_tuples(spark.read.parquet(str(tmp_path / "table")))
    assert run("compact", table=tmp_path / "table") == 0
    assert len(data_files(tmp_path / "table")) == 1
    assert_same_rows(spark.read.parquet(str(tmp_path / "table")), original_rows)


def test_runs_query_by_name(spark, run, tmp_path):
    create_raw_df(spark, [ride(), ride(), ride(total_amount=-1)]).write.parquet(
        str(tmp_path / "raw_trips.parquet")
    )
    assert run("query", "run_counts", archive=tmp_path, output=tmp_path / "counts") == 0
    assert collect_tuples(spark.read.parquet(str(tmp_path / "counts"))) == [(2, 1)]


def test_queries_have_docstrings_and_include_all_report_names():
    assert all(query.__doc__ for query in archive_queries().values())
    assert CLEAN_TABLE_REPORTS.keys() <= archive_queries().keys()
