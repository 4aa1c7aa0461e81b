"""Tests for how much data jobs shuffle, rewrite and process per task. All trips are synthetic."""

import re
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from flagfall import archive, session
from flagfall.audits import stored
from flagfall.graphs import near_duplicates
from flagfall.graphs.shifts import ShiftAssumptions, assign_shifts
from flagfall.maintenance import corrections, merge
from flagfall.maintenance.arrivals import arriving
from flagfall.maintenance.replay import replay_quarantine
from flagfall.models.anomalies import anomaly_scores
from flagfall.operators import joins
from flagfall.operators.dedupe import deduplicate
from flagfall.operators.rules import RuleLimits
from flagfall.plans.inventory import key_counts
from flagfall.plans.transform import publish, publish_silver
from flagfall.registry import archive_queries
from flagfall.sources.warehouse import CLEAN, QUARANTINE, Warehouse
from flagfall.workspace import cached, materialize_and_clean_up
from tests.compare import assert_same_rows, collect_tuples
from tests.laws import group_by
from tests.samples import (
    ZONES,
    clean,
    data_files,
    day,
    judged,
    offset_pickup_time,
    create_raw_df,
    ride,
    make_trips,
    table,
    typed,
    zones,
)


@pytest.fixture
def written_plans(monkeypatch, settings):
    """Capture the physical plan of every ``DataFrameWriter.parquet`` call during a test."""
    settings("spark.sql.debug.maxToStringFields", 100)
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_anomaly_scoring_uses_one_shuffle_join_when_routes_exceed_broadcast_limit(
    spark, monkeypatch, written_plans
):
    trips_df = clean(spark, [ride(dolocationid=zone) for zone in range(30)])
    expected = collect_tuples(anomaly_scores(trips_df))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 20)
    written_plans.clear()
    assert_same_rows(anomaly_scores(trips_df), expected)
    (scoring_plan,) = (plan for plan in written_plans if "anomaly_score" in plan)
    assert scoring_plan.count("SortMergeJoin") == 1


def test_shift_assignment_shuffles_once_by_day_and_ignores_day_boundaries(
    spark, written_plans
):
    def get_shift_groups(hour_offset: int) -> list[list[float]]:
        """Group twelve hours of trips across five zones by shift, using ``total_amount`` as the trip ID."""
        records = [
            ride(
                offset_pickup_time(hours=hour_offset, minutes=i * 37 % 720),
                seconds=180 + 200 * (i % 5 + i * i % 3),
                pulocationid=i % 5,
                dolocationid=i * i % 3,
                total_amount=i,
            )
            for i in range(200)
        ]
        written_plans.clear()
        assigned_df = assign_shifts(
            clean(spark, records), ShiftAssumptions(shift_hours=3)
        )
        shift_by_total = dict(
            collect_tuples(assigned_df.select("total_amount", "shift_id"))
        )
        assert assigned_df.count() == len(shift_by_total) == len(records)
        return sorted(
            map(
                sorted,
                group_by(
                    shift_by_total, shift_by_total.get, lambda total: total
                ).values(),
            )
        )

    same_day_shifts = get_shift_groups(-2)
    assert len(same_day_shifts) < 150 and get_shift_groups(10) == same_day_shifts
    (pairing_plan,) = (plan for plan in written_plans if " lot#" in plan)
    assert (
        pairing_plan.count("Exchange hashpartitioning") == 1
        and "rangepartitioning" not in pairing_plan
    )


def test_single_partition_batch_is_staged_as_multiple_partitions(spark, settings):
    settings("spark.sql.files.maxRecordsPerFile", 10)
    with arriving(typed(spark, make_trips(40)).coalesce(1)) as batch:
        files = batch.rows.inputFiles()
        assert (
            batch.row_count == 40
            and batch.rows.select(F.spark_partition_id()).distinct().count() > 1
        )
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )


@pytest.fixture
def run_query(spark, tmp_path):
    """Return a query runner for an archive of two landing batches with different pickup dates."""
    records = [
        *make_trips(3),
        ride(passenger_count=0, vendorid=1),
        *make_trips(2, offset_pickup_time(days=1), run_id=2),
    ]
    create_raw_df(spark, records).write.save(str(tmp_path / "raw_trips.parquet"))
    table(spark, "zone_lookup", ZONES).write.save(str(tmp_path / "zone_lookup.parquet"))
    return lambda name: archive_queries()[name](spark, str(tmp_path))


def test_upsert_reads_landing_batch_from_staging(run_query, written_plans):
    assert run_query("upsert_corrections").count() == 6
    upsert_plans = [plan for plan in written_plans if "last_run_id" in plan]
    assert len(upsert_plans) == 2 and not any(
        "tpep_pickup_datetime" in plan for plan in upsert_plans
    )


def test_merge_reads_landing_batch_from_staging(run_query, written_plans):
    assert run_query("merge_landings").count() == 6
    merge_plans = [plan for plan in written_plans if "reject_reason" in plan]
    assert len(merge_plans) == 3 and not any(
        "tpep_pickup_datetime" in plan for plan in merge_plans
    )


def assert_columns_added_after_shuffle(plans: list[str]) -> None:
    """Assert that the clean table's zone names and derived columns are added after the file-sizing rebalance."""
    first_write_plan = next(plan for plan in plans if "do_zone" in plan)
    _, before_shuffle = first_write_plan.split("REBALANCE_PARTITIONS_BY_COL")
    shuffled_columns = before_shuffle.splitlines()[1]
    assert "pickup_ts" in shuffled_columns and not re.search(
        "do_zone|distance_band", shuffled_columns
    )


def test_republish_rewrites_only_changed_partitions(spark, tmp_path, written_plans):
    warehouse = Warehouse(spark, tmp_path)
    publish(
        create_raw_df(spark, [ride(), ride(offset_pickup_time(days=1))]),
        zones(spark),
        warehouse,
    )
    assert_columns_added_after_shuffle(written_plans)
    unchanged_files = data_files(warehouse.clean.path, str(day(0)))

    corrected_df = create_raw_df(
        spark, [ride(), ride(offset_pickup_time(days=1), tip_amount=1)]
    )
    expected = [(day(0), 2.0), (day(1), 1.0)]
    publish(corrected_df, zones(spark), warehouse)
    assert data_files(warehouse.clean.path, str(day(0))) == unchanged_files
    assert_same_rows(
        warehouse.clean.read().select("pickup_date", "tip_amount"), expected
    )

    # Simulate a corrupt Parquet file.
    unchanged_files.pop().with_name("part-9.parquet").write_text("half a file")
    publish(corrected_df, zones(spark), warehouse)
    assert_same_rows(
        warehouse.clean.read().select("pickup_date", "tip_amount"), expected
    )


def test_key_counts_detect_duplicate_rows(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    trips_df = clean(
        spark, [ride(), ride(vendorid=None), ride(offset_pickup_time(days=1))]
    )
    warehouse.clean.write(trips_df.union(trips_df.filter("vendorid IS NULL")))
    assert_same_rows(
        key_counts(warehouse), [(CLEAN, day(0), 3, 2), (CLEAN, day(1), 1, 1)]
    )


def test_quarantine_replay_appends_without_rewriting_clean_files(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    publish_silver(
        create_raw_df(spark, [ride(), ride(seconds=30_000)]), zones(spark), warehouse
    )
    original_files = data_files(warehouse.clean.path)
    replay_quarantine(warehouse, zones(spark), RuleLimits(max_minutes=720).rules())
    assert original_files < data_files(warehouse.clean.path)
    assert collect_tuples(warehouse.stored_trips().select("table_name")) == [
        (CLEAN,),
        (CLEAN,),
    ]


def test_withdrawal_joins_only_rewritten_partitions(run_query, capsys, settings):
    settings("spark.sql.maxMetadataStringLength", 10_000)
    outcomes_df = run_query("withdraw_landing")
    outcomes_df.explain()
    scans = re.findall(r"FileScan .*/silver/.*", capsys.readouterr().out)
    assert scans and all(
        re.search(rf"Filters: \[[^]]*{day(0)}", scan) for scan in scans
    )
    assert_same_rows(
        outcomes_df.groupBy("outcome", "new_table").count(),
        [("removed", None, 4), ("kept", CLEAN, 2)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_tip_rollup",
        "cash_tip_estimates",
        "dedupe_trips",
        "fare_reconciliation",
        "no_tip_model",
        "quarantine_trips",
        "trip_features",
        "near_duplicate_groups",
    ],
)
def test_query_caps_scan_partition_size(spark, run_query, settings, name):
    settings("spark.sql.files.maxPartitionBytes", "128MB")
    run_query(name)
    assert (
        int(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        == session.MAX_SCAN_BYTES
    )


@pytest.mark.parametrize("size", ["1m", "4096", "16777216b"])
def test_limit_scan_size_preserves_smaller_setting(spark, settings, size):
    settings("spark.sql.files.maxPartitionBytes", size)
    session.limit_scan_size(spark)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == size


def test_repair_does_not_reshuffle_valid_trips(run_query, written_plans):
    assert_same_rows(
        run_query("repair_gate_failures").groupBy("status").count(), [("sound", 5)]
    )
    assert_columns_added_after_shuffle(written_plans)
    (passing_plan,) = (plan for plan in written_plans if "sound AS status" in plan)
    assert passing_plan.index("sound AS status") < passing_plan.index(
        "REBALANCE_PARTITIONS_BY_COL"
    )


def test_reconciliation_adds_silver_columns_after_shuffle(run_query, written_plans):
    mismatches_df = run_query("silver_reconciliation").filter(
        "missing_rows + stale_rows > 0"
    )
    assert collect_tuples(mismatches_df) == [(CLEAN, day(1), 2, 0, 2, 0)]
    assert_columns_added_after_shuffle(written_plans)


@pytest.fixture
def small_tasks(monkeypatch, settings):
    """Configure one shuffle partition, a target of 50 rows per partition and no AQE partition coalescing."""
    monkeypatch.setattr(session, "SHUFFLE_ROWS", 50)
    settings("spark.sql.shuffle.partitions", 1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)


def get_max_partition_size(df) -> int:
    return max(
        (size for _, size in df.groupBy(F.spark_partition_id()).count().collect()),
        default=0,
    )


def track_cached_block_sizes(monkeypatch, module) -> list[int]:
    """Patch ``module.cached`` to record the largest partition's row count for each DataFrame it caches."""
    sizes = []

    @contextmanager
    def cache_and_measure(df):
        with cached(df):
            sizes.append(get_max_partition_size(df))
            yield df

    monkeypatch.setattr(module, "cached", cache_and_measure)
    return sizes


def test_upsert_sizes_cached_blocks_for_incoming_and_existing_trips(
    spark, tmp_path, monkeypatch, small_tasks
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    block_sizes = track_cached_block_sizes(monkeypatch, corrections)
    current_trips = corrections.CurrentTrips(spark, tmp_path)
    current_trips.upsert(create_raw_df(spark, make_trips(200)))
    current_trips.upsert(create_raw_df(spark, make_trips(10, run_id=2, tip_amount=3)))
    assert len(block_sizes) == 2 and max(block_sizes) < 80
    assert_same_rows(
        current_trips.read().groupBy("last_run_id", "tip_amount").count(),
        [(1, 2.0, 190), (2, 3.0, 10)],
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_merge_caches_large_landing_batch_in_small_blocks(
    spark, tmp_path, monkeypatch, small_tasks
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    block_sizes = track_cached_block_sizes(monkeypatch, merge)
    warehouse = Warehouse(spark, tmp_path)
    landings = [
        (1, create_raw_df(spark, make_trips(200))),
        (2, create_raw_df(spark, make_trips(120, run_id=2, tip_amount=1))),
    ]
    merge.merge_new_landings(landings, zones(spark), warehouse)
    assert len(block_sizes) == 2 and max(block_sizes) < 80
    assert_same_rows(
        warehouse.stored_trips().groupBy("tip_amount").count(), [(1.0, 120), (2.0, 80)]
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


@pytest.fixture
def run_on_many(spark, tmp_path, monkeypatch, small_tasks):
    """Return a query runner for 200 trips, each ingested twice, that asserts deduplicated partitions stay small."""
    variants = [{}, {"tip_amount": 0}, {"payment_type": 2}, {"passenger_count": 0}]
    trip_specs = [
        (offset_pickup_time(days=days, minutes=i), overrides)
        for days in (0, 60)
        for i, overrides in enumerate(variants)
    ]
    records = [
        record
        for start, overrides in trip_specs
        for record in make_trips(25, start, **overrides)
    ]
    create_raw_df(spark, records * 2).coalesce(1).write.save(
        str(tmp_path / "raw_trips.parquet")
    )
    table(spark, "zone_lookup", ZONES).coalesce(1).write.save(
        str(tmp_path / "zone_lookup.parquet")
    )
    deduplicated_dfs = []

    def deduplicate_spy(*args):
        deduplicated_dfs.append(deduplicate(*args))
        return deduplicated_dfs[-1]

    def run(name: str):
        result_df = archive_queries()[name](spark, str(tmp_path))
        (trips_df,) = deduplicated_dfs
        assert get_max_partition_size(trips_df) < 80
        return result_df

    monkeypatch.setattr(archive, "deduplicate", deduplicate_spy)
    return run


def test_deduplication_scales_partitions_with_row_count(run_on_many):
    assert run_on_many("dedupe_trips").count() == 200


def test_scale_shuffle_partitions_preserves_larger_setting(spark, settings):
    settings("spark.sql.shuffle.partitions", 9)
    session.scale_shuffle_partitions(spark, 3 * session.SHUFFLE_ROWS)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "9"


def test_cash_tip_estimates_use_small_partitions(run_on_many):
    estimates_df = run_on_many("cash_tip_estimates").filter(
        "estimated_tip BETWEEN 0.9 AND 1.1"
    )
    assert_same_rows(estimates_df.groupBy("payment_type").count(), [(1, 50), (2, 50)])


def test_fare_reconciliation_uses_small_partitions(run_on_many):
    assert_same_rows(
        run_on_many("fare_reconciliation").groupBy("gap_cents").count(), [(200, 50)]
    )


def test_no_tip_model_uses_small_partitions(run_on_many):
    scored_df = run_on_many("no_tip_model").filter(
        "no_tip_probability BETWEEN 0.49 AND 0.51"
    )
    assert_same_rows(scored_df.groupBy("no_tip").count(), [(True, 25), (False, 25)])


def test_quarantine_uses_small_partitions(run_on_many):
    assert_same_rows(
        run_on_many("quarantine_trips").groupBy("reject_reason").count(),
        [("bad_passenger_count", 50)],
    )


def test_trip_features_use_small_partitions(run_on_many):
    assert_same_rows(
        run_on_many("trip_features").groupBy("tip_pct").count(), [(0.2, 150), (0.0, 50)]
    )


def test_near_duplicate_detection_scales_partitions_with_row_count(
    spark, monkeypatch, small_tasks
):
    partition_counts = []

    def measured_spy(slots_df):
        partition_counts.append(slots_df.rdd.getNumPartitions())
        return joins.measured(slots_df)

    monkeypatch.setattr(near_duplicates, "measured", measured_spy)
    trips_df = typed(
        spark,
        [
            *(ride(offset_pickup_time(minutes=5 * i)) for i in range(99)),
            ride(offset_pickup_time(seconds=20)),
        ],
    )
    groups_df = near_duplicates.near_duplicate_groups(trips_df)
    assert (
        partition_counts[0] == 4
        and spark.conf.get("spark.sql.shuffle.partitions") == "1"
    )
    assert_same_rows(
        groups_df.select("group_size", "is_first"), [(2, True), (2, False)]
    )


def test_reconciliation_compares_rows_only_in_mismatched_partitions(
    spark, tmp_path, monkeypatch
):
    compared_partitions = []

    def measured_spy(dates_df):
        compared_partitions.extend(collect_tuples(dates_df))
        return joins.measured(dates_df)

    monkeypatch.setattr(stored, "measured", measured_spy)
    warehouse = Warehouse(spark, tmp_path)
    unchanged_records = [*make_trips(3), ride(offset_pickup_time(days=1, hours=1))]
    publish_silver(
        create_raw_df(
            spark,
            [
                *unchanged_records,
                ride(offset_pickup_time(days=1)),
                ride(offset_pickup_time(days=2)),
            ],
        ),
        zones(spark),
        warehouse,
    )
    source_df = judged(
        spark,
        [
            *unchanged_records,
            ride(offset_pickup_time(days=1), tip_amount=1),
            ride(tpep_pickup_datetime=None),
        ],
    )
    mismatches = [
        (CLEAN, day(1), 2, 2, 1, 1),
        (CLEAN, day(2), 0, 1, 0, 1),
        (QUARANTINE, None, 1, 0, 1, 0),
    ]
    report_df = stored.silver_reconciliation(source_df, zones(spark), warehouse)
    assert_same_rows(report_df, [(CLEAN, day(0), 3, 3, 0, 0), *mismatches])
    assert set(compared_partitions) == {mismatch[:2] for mismatch in mismatches}


def test_low_cardinality_columns_are_adjacent_in_shuffle(
    spark, tmp_path, written_plans
):
    publish_silver(
        create_raw_df(spark, [ride()]), zones(spark), Warehouse(spark, tmp_path)
    )
    assert len(written_plans) == 3
    for plan in written_plans:
        shuffled_columns = re.search(
            r"Exchange hashpartitioning(?s:.*?)Project \[(.*)", plan
        )[1]
        assert re.match(
            r"store_and_fwd_flag#.*mta_tax#.*airport_fee#.*fare_amount#.*pulocationid#",
            shuffled_columns,
        )


@pytest.fixture
def write_large_file(spark, tmp_path, monkeypatch, settings):
    """Return an archive writer: ten records go in a small file, the rest in a large one, with scans capped at 100 trips."""

    def write_archive(records: list[dict], row_group_size: int) -> str:
        arrow_table = create_raw_df(spark, records).toArrow()
        raw_dir = tmp_path / "raw_trips.parquet"
        raw_dir.mkdir()
        pq.write_table(arrow_table[:10], raw_dir / "small.parquet")
        pq.write_table(
            arrow_table[10:], raw_dir / "large.parquet", row_group_size=row_group_size
        )
        table(spark, "zone_lookup", ZONES).coalesce(1).write.save(
            str(tmp_path / "zone_lookup.parquet")
        )
        scan_bytes = (raw_dir / "small.parquet").stat().st_size
        settings("spark.sql.files.maxPartitionBytes", scan_bytes)
        for name, limit in {
            "MAX_SCAN_BYTES": scan_bytes,
            "MAX_SCAN_TRIPS": 100,
            "SHUFFLE_ROWS": 50,
        }.items():
            monkeypatch.setattr(archive, name, limit, raising=False)
        return str(tmp_path)

    return write_archive


def get_input_file_names(df) -> set[str]:
    return {
        Path(file).name for (file,) in collect_tuples(df.select(F.input_file_name()))
    }


def test_large_row_group_is_split_before_sorting(spark, monkeypatch, write_large_file):
    max_partition_sizes = []

    def deduplicate_spy(df):
        max_partition_sizes.append(get_max_partition_size(df))
        return deduplicate(df)

    monkeypatch.setattr(archive, "deduplicate", deduplicate_spy)
    trip_specs = [
        (offset_pickup_time(days=days, minutes=tip), tip)
        for days in (0, 60)
        for tip in (0, 2)
    ]
    records = [
        record
        for start, tip in trip_specs
        for record in make_trips(50, start, tip_amount=tip)
    ]
    scored_df = archive_queries()["no_tip_model"](
        spark, write_large_file(records * 2, row_group_size=400)
    )
    assert max(max_partition_sizes) <= 100
    even_odds_df = scored_df.filter("no_tip_probability BETWEEN 0.49 AND 0.51")
    assert_same_rows(even_odds_df.groupBy("no_tip").count(), [(True, 50), (False, 50)])


def test_large_row_group_is_copied_once_without_data_loss(spark, write_large_file):
    records = [
        *make_trips(150),
        *make_trips(150),
        *make_trips(30, run_id=2, vendorid=None, fare_amount="n/a"),
    ]
    trip_archive = archive.Archive(spark, write_large_file(records, row_group_size=400))
    assert materialize_and_clean_up(lambda: trip_archive.records([2])).count() == 30
    assert_same_rows(
        trip_archive.records(), collect_tuples(create_raw_df(spark, records))
    )
    files = get_input_file_names(trip_archive.records())
    assert files == get_input_file_names(trip_archive.records()) and files & {
        "small.parquet",
        "large.parquet",
    } == {"small.parquet"}


def test_large_file_with_small_row_groups_is_read_in_place(spark, write_large_file):
    records_df = archive.Archive(
        spark, write_large_file(make_trips(300), row_group_size=10)
    ).records()
    assert get_input_file_names(records_df) == {"small.parquet", "large.parquet"}
    assert records_df.count() == 300 and get_max_partition_size(records_df) <= 100


@pytest.mark.parametrize(("size", "expected"), [("64MB", "33554432"), ("8m", "8m")])
def test_advisory_partition_size_is_lowered_only_when_above_limit(
    spark, tmp_path, settings, size, expected
):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    archive.Archive(spark, tmp_path)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == expected
