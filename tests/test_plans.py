"""Tests for physical plan properties that determine performance at scale."""

import datetime as dt
import re

import pytest

from flagfall.archive import Archive
from flagfall.operators import joins
from flagfall.operators import zones as zone_module
from flagfall.operators.silver import clean_rows, validate_records
from flagfall.reports.fleet import trips_in_progress, wait_after_dropoff
from flagfall.sources.warehouse import Warehouse
from tests.samples import clean, day, ride


@pytest.fixture
def archive(spark, city_archive):
    return Archive(spark, city_archive)


@pytest.fixture
def plan_of(capsys, settings):
    settings("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_silver_plan_has_one_shuffle_and_no_python_udfs(archive, plan_of):
    plan = plan_of(archive.clean_table_rows())
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("BroadcastHashJoin") == 2
    assert "Python" not in plan


def test_partial_deduplication_runs_before_shuffle(archive, plan_of):
    _, before_shuffle = plan_of(archive.trips()).split("Exchange hashpartitioning")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)


def test_trip_filters_do_not_reparse_raw_strings(archive, plan_of):
    trips_df = archive.clean()
    filtered_df = trips_df.filter("dolocationid IS NOT NULL AND duration_min > 0")
    assert plan_of(filtered_df).count("RLIKE") == plan_of(trips_df).count("RLIKE")


def test_fetch_is_partitioned_by_page_offset(archive, plan_of, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    requests_df = (
        archive.feed()
        .fetches()
        .selectExpr("fetch_id", "0 AS first_offset", "max_rows AS end_offset")
    )
    (shuffle,) = re.findall(
        r"Exchange hashpartitioning\(.*?\)",
        plan_of(archive.feed().answer(requests_df, 25)),
    )
    assert "page_offset" in shuffle


@pytest.mark.parametrize("report", [trips_in_progress, wait_after_dropoff])
def test_trip_events_are_shuffled_once_and_not_materialized(archive, plan_of, report):
    plan_lines = plan_of(report(archive.clean_by_pickup_zone())).splitlines()
    (scan,) = (line for line in plan_lines if "FileScan" in line and "tpep" in line)
    generate_index = max(
        index for index, line in enumerate(plan_lines) if "Generate inline" in line
    )
    slice_agg_pattern = re.compile(r"Aggregate\(keys?=.*slice#\w+\]")
    slice_agg_index = max(
        index for index, line in enumerate(plan_lines) if slice_agg_pattern.search(line)
    )
    assert (
        "raw_trips" in scan
        and sum(
            "Exchange" in line for line in plan_lines[slice_agg_index:generate_index]
        )
        == 1
    )


def test_date_filter_prunes_partitions(spark, tmp_path, plan_of):
    clean_table = Warehouse(spark, tmp_path).clean
    clean_table.write(clean(spark, [ride()]))
    assert re.search(
        rf"PartitionFilters: \[[^]]*{day(0)}",
        plan_of(clean_table.read().filter(f"pickup_date = '{day(0)}'")),
    )


def test_broadcast_joins_respect_size_limits(spark, archive, plan_of, monkeypatch):
    monkeypatch.setattr(zone_module, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    assert "Broadcast" not in plan_of(
        clean_rows(validate_records(archive.records()), archive.zones)
    )
    assert "Broadcast" not in plan_of(
        spark.range(9).join(joins.measured(spark.range(3)), "id")
    )
    assert "Broadcast" in plan_of(
        spark.range(9).join(joins.measured(spark.range(2)), "id")
    )
