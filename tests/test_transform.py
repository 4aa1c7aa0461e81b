"""File-based tests for the transform job: input validation, idempotency and failure recovery."""

import datetime as dt

import pytest

from flagfall.operators.zones import DuplicateZoneError
from flagfall.plans.transform import RunCounts, publish, refresh_gold, transform
from flagfall.sources.warehouse import (
    CLEAN,
    EARNINGS,
    QUARANTINE,
    SCORECARD,
    TIPPING,
    Warehouse,
)
from tests.compare import collect_tuples
from tests.samples import (
    Stopped,
    day,
    create_raw_df,
    ride,
    make_trips,
    stop,
    write_landing_batch,
    write_zone_file,
    zones,
)

RUN_DATE = dt.date(2023, 5, 1)
RECORDS = [
    *make_trips(20),
    ride(),
    ride(total_amount=-1),
    ride(tpep_pickup_datetime=None),
]
EXPECTED_ROW_COUNTS = {CLEAN: 20, QUARANTINE: 2, EARNINGS: 1, TIPPING: 1, SCORECARD: 2}


def collect_table_rows(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {
        name: sorted(collect_tuples(table.read()), key=repr)
        for name, table in warehouse.tables.items()
    }


def test_transform_is_idempotent_with_overlapping_batches(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "target")
    zone_file = write_zone_file(tmp_path)
    source = write_landing_batch(tmp_path, 1, RECORDS)
    assert transform(spark, source, warehouse.path, zone_file, RUN_DATE) == RunCounts(
        22, 2
    )
    first_run_rows = collect_table_rows(warehouse)
    assert {
        name: len(rows) for name, rows in first_run_rows.items()
    } == EXPECTED_ROW_COUNTS

    write_landing_batch(tmp_path, 2, RECORDS[::-1])
    assert transform(spark, source, warehouse.path, zone_file, RUN_DATE) == RunCounts(
        22, 2
    )
    assert collect_table_rows(warehouse) == first_run_rows


def test_invalid_input_fails_before_any_write(spark, tmp_path):
    source = write_landing_batch(tmp_path, 1, RECORDS)
    target = tmp_path / "target"
    with pytest.raises(DuplicateZoneError):
        transform(
            spark, source, str(target), write_zone_file(tmp_path, "1,Hills,Again")
        )
    for invalid_source in (
        source + "-mistyped",
        str(tmp_path),
        f"{source}/api_data_2*",
    ):
        with pytest.raises(FileNotFoundError):
            transform(spark, invalid_source, str(target), write_zone_file(tmp_path))
    assert not target.exists()


@pytest.mark.parametrize(
    ("pattern", "trips"), [("api_data_12/", 1), ("api_data_1*/", 2)]
)
def test_source_accepts_single_batch_directory_or_glob(spark, tmp_path, pattern, trips):
    for run_id in (11, 12, 21):
        source = write_landing_batch(tmp_path, run_id, [ride(vendorid=run_id)])
    counts = transform(
        spark,
        f"{source}/{pattern}",
        str(tmp_path / "target"),
        write_zone_file(tmp_path),
    )
    assert counts == RunCounts(trips, 0)


def test_rerun_recovers_from_interrupted_run(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(Stopped):
        publish(
            create_raw_df(spark, RECORDS),
            zones(spark),
            warehouse,
            RUN_DATE,
            on_written=stop,
        )
    assert [
        name for name, table in warehouse.tables.items() if table.location.exists()
    ] == [CLEAN]

    # Simulate a partial file left in staging by an interrupted write.
    staging_dir = (
        tmp_path / "silver" / QUARANTINE / ".spark-staging-1" / f"pickup_date={day(0)}"
    )
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-0.parquet").write_text("half a file")

    publish(create_raw_df(spark, RECORDS), zones(spark), warehouse, RUN_DATE)
    assert {
        name: len(rows) for name, rows in collect_table_rows(warehouse).items()
    } == EXPECTED_ROW_COUNTS


def test_gold_refreshed_from_silver_matches_gold_from_raw_records(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    publish(create_raw_df(spark, RECORDS), zones(spark), warehouse, RUN_DATE)
    published_rows = collect_table_rows(warehouse)
    refresh_gold(warehouse, RUN_DATE, min_trips=21)
    assert warehouse.earnings.read().isEmpty()
    refresh_gold(warehouse, RUN_DATE)
    assert collect_table_rows(warehouse) == published_rows


def test_empty_input_produces_five_empty_tables(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    assert publish(create_raw_df(spark, []), zones(spark), warehouse) == RunCounts(0, 0)
    assert collect_table_rows(warehouse) == dict.fromkeys(EXPECTED_ROW_COUNTS, [])
