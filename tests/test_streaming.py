"""Tests for streaming jobs across restarts: late records, replayed batches and retractions."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from flagfall.maintenance import arrivals
from flagfall.schemas import ddl
from flagfall.sources.bronze import BRONZE_SCHEMA, LandingZone
from flagfall.sources.warehouse import CLEAN, Warehouse
from flagfall.streaming.first_arrivals import DedupeStream, LateTripStream
from flagfall.streaming.monitors import LandingScorecardStream, RejectAlertStream
from flagfall.streaming.tables import EarningsStream, SilverStream
from flagfall.streaming.zone_activity import BusySpellStream, ZoneDemandStream
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import (
    BASE_PICKUP_TIME,
    Stopped,
    data_files,
    day,
    offset_pickup_time,
    create_raw_df,
    ride,
    make_trips,
    table,
    write_landing_batch,
    zones,
)

FAR_FUTURE_TIMESTAMP = dt.datetime(2037, 1, 1)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that runs a job on new records. With ``crash``, it first fails between write and commit."""
    input_path = str(tmp_path / "inbox")

    def run_job(job, records, crash=False):
        create_raw_df(spark, records).write.mode("append").parquet(input_path)
        stream_df = spark.readStream.schema(ddl(BRONZE_SCHEMA)).parquet(input_path)
        original_process = job.process

        def process_and_fail(batch_df, batch_id):
            original_process(batch_df, batch_id)
            raise Stopped

        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                patch.setattr(job, "process", process_and_fail)
                job.catch_up(stream_df)
        job.catch_up(stream_df)
        return job.result()

    return run_job


def test_dedupe_stream_emits_first_record_per_trip_exactly_once(
    spark, tmp_path, deliver
):
    deliver(
        DedupeStream(spark, tmp_path / "job"),
        [ride(FAR_FUTURE_TIMESTAMP), ride(tpep_pickup_datetime=None)],
    )
    late_records = [
        ride(),
        ride(),
        ride(FAR_FUTURE_TIMESTAMP, tip_amount=0),
        ride(tpep_pickup_datetime="?", tip_amount=0),
    ]
    trips_df = deliver(DedupeStream(spark, tmp_path / "job"), late_records, crash=True)
    assert_same_rows(
        trips_df.select("pickup_ts", "tip_amount"),
        [(FAR_FUTURE_TIMESTAMP, 2.0), (None, 2.0), (BASE_PICKUP_TIME, 2.0)],
    )


def test_silver_stream_skips_processed_files(spark, tmp_path):
    def run_stream():
        job = SilverStream(
            spark, tmp_path / "job", zones(spark), Warehouse(spark, tmp_path / "target")
        )
        job.catch_up(LandingZone(spark, tmp_path / "bronze").stream())
        return job.result()

    write_landing_batch(tmp_path, 1, [ride(passenger_count=None)])
    run_stream()
    (tmp_path / "bronze" / "api_data_1" / "part-0.json").write_text(
        "made-up damage that would be quarantined"
    )
    write_landing_batch(tmp_path, 2, [ride()])
    assert collect_tuples(run_stream().select("table_name", "passenger_count")) == [
        (CLEAN, 1)
    ]


def test_correction_retracts_trip_from_earnings_exactly_once(spark, tmp_path, deliver):
    job = EarningsStream(
        spark, tmp_path / "job", zones(spark), Warehouse(spark, tmp_path / "target")
    )
    assert collect_tuples(
        deliver(job, make_trips(22)).select("trips", "total_revenue")
    ) == [(22, 374.0)]
    corrected_df = deliver(job, [*make_trips(5), ride(passenger_count=0)], crash=True)
    assert collect_tuples(corrected_df.select("trips", "total_revenue")) == [
        (21, 357.0)
    ]


def test_late_trip_is_counted_after_far_future_event(spark, tmp_path, deliver):
    job = ZoneDemandStream(spark, tmp_path / "job")
    deliver(job, [ride(), ride(FAR_FUTURE_TIMESTAMP, total_amount=None)])
    late_records = [
        ride(),
        ride(offset_pickup_time(seconds=899.5), total_amount=-0.1),
        ride(offset_pickup_time(minutes=15)),
        ride(pulocationid=None),
    ]
    expected = [
        (1, BASE_PICKUP_TIME, 2, 16.9),
        (1, offset_pickup_time(minutes=15), 1, 17.0),
        (1, FAR_FUTURE_TIMESTAMP, 1, 0.0),
    ]
    assert_same_rows(deliver(job, late_records, crash=True), expected)


@pytest.mark.parametrize("stream", [ZoneDemandStream, BusySpellStream])
def test_duplicates_rewrite_no_files_and_late_trip_rewrites_one_partition(
    spark, tmp_path, stream
):
    job = stream(spark, tmp_path)
    records = [ride(), ride(offset_pickup_time(days=1))]
    job.process(create_raw_df(spark, records), 0)
    files = set(tmp_path.rglob("*.parquet"))
    summary_files = data_files(job.summary.path)
    job.process(create_raw_df(spark, records), 1)
    assert set(tmp_path.rglob("*.parquet")) == files
    job.process(
        create_raw_df(spark, [*records, ride(offset_pickup_time(days=1), vendorid=1)]),
        2,
    )
    assert summary_files & data_files(job.summary.path) == data_files(
        job.summary.path, str(day(0))
    )


def test_ledger_file_count_stays_bounded_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(arrivals, "MAX_LEDGER_FILES", 2)
    job = DedupeStream(spark, tmp_path)
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        job.process(create_raw_df(spark, make_trips(batch_id + 1)), batch_id)
        assert len(list(tmp_path.rglob("*.parquet"))) <= 2
    assert job.result().count() == 6


def test_late_trip_merges_sessions_across_month_boundary(spark, tmp_path, deliver):
    first, middle, last = (
        dt.datetime(2023, 1, 31, 23, 45) + dt.timedelta(minutes=10 * n)
        for n in range(3)
    )
    after_gap = last + dt.timedelta(minutes=10, milliseconds=1)
    job = BusySpellStream(spark, tmp_path / "job")
    assert deliver(job, [ride(first), ride(last), ride(after_gap)]).count() == 3
    assert_same_rows(
        deliver(job, [ride(middle), ride(last)]),
        [(1, first, last, 3), (1, after_gap, after_gap, 1)],
    )


def test_late_trip_is_reported_once_and_late_duplicates_are_ignored(
    spark, tmp_path, deliver
):
    runs = [
        (1, dt.datetime(2023, 2, 1), dt.date(2023, 1, 1)),
        (2, dt.datetime(2023, 3, 1), dt.date(2023, 2, 1)),
    ]
    job = LateTripStream(spark, tmp_path / "job", table(spark, "landing_runs", runs))
    deliver(job, [ride()])
    second_batch = [
        ride(run_id=2, tip_amount=0),
        ride(run_id=2, vendorid=6),
        ride(run_id=3, vendorid=6),
    ]
    late_trips_df = deliver(
        job,
        [
            *second_batch,
            ride(run_id=3, vendorid=1),
            ride(FAR_FUTURE_TIMESTAMP, run_id=3),
        ],
        crash=True,
    )
    assert_same_rows(
        late_trips_df.select("vendorid", "first_run_id", "delay_days"),
        [(6, 2, 58), (1, 3, None)],
    )


def test_scorecard_aggregates_landing_run_across_micro_batches(
    spark, tmp_path, deliver
):
    job = LandingScorecardStream(spark, tmp_path / "job")
    deliver(job, [ride(total_amount=-1)])
    scorecard_df = deliver(job, [ride(total_amount=-1), ride()], crash=True)
    assert scorecard_df.count() == 8
    assert collect_tuples(scorecard_df.filter("rows_failed > 0")) == [
        (1, "negative_amount", 2, 3, 66.667)
    ]


def test_valid_records_clear_reject_alert(spark, tmp_path, deliver):
    job = RejectAlertStream(spark, tmp_path / "job")
    alerts_df = deliver(job, make_trips(15) + make_trips(5, passenger_count=0))
    assert_same_rows(
        alerts_df,
        [(2, offset_pickup_time(hours=-2 - 6 * n), 20, 5, 0.25) for n in range(4)],
    )
    assert deliver(job, make_trips(5)).isEmpty()
