"""Test data builders and helpers. All trips, zones and responses are synthetic."""

import datetime as dt
import functools
import itertools
import json
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flagfall.archive import TABLES
from flagfall.operators.conform import cast_records
from flagfall.operators.silver import clean_rows, validate_records
from flagfall.operators.zones import ZoneLookup
from flagfall.session import create_local_df

BASE_PICKUP_TIME = dt.datetime(2023, 1, 2, 8)

_DEFAULT_TRIP_FIELDS = {
    "run_id": 1,
    "vendorid": "2",
    "passenger_count": "1.0",
    "ratecodeid": "1.0",
    "pulocationid": "1",
    "dolocationid": "2",
    "payment_type": "1",
    "trip_distance": "2.0",
    "fare_amount": "10.0",
    "extra": "1.0",
    "mta_tax": "0.5",
    "tip_amount": "2.0",
    "tolls_amount": "0.0",
    "improvement_surcharge": "1.0",
    "total_amount": "17.0",
    "congestion_surcharge": "2.5",
    "airport_fee": "0.0",
    "store_and_fwd_flag": "N",
}

ZONES = [
    ("1", "Harbor", "Docks", "Inner"),
    ("2", "Harbor", "Market", "Inner"),
    ("3", "Hills", "Summit", None),
    ("4", "Hills", ' Café "Corner", East ', "Outer"),
    ("5", "Unknown", None, None),
    ("6", "unknown", "Gap", None),
    ("7", None, "Bay", None),
    (" 8.0", "Harbor", "Docks", None),
    ("tbd", "N/A", "Nowhere", None),
]


def offset_pickup_time(**offset: float) -> dt.datetime:
    return BASE_PICKUP_TIME + dt.timedelta(**offset)


def day(days: int) -> dt.date:
    return offset_pickup_time(days=days).date()


def ride(
    start: dt.datetime = BASE_PICKUP_TIME, seconds: float = 600, **overrides
) -> dict:
    """Build a raw trip record from valid defaults and field overrides. None represents a missing field."""
    timestamps = {
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + dt.timedelta(seconds=seconds),
    }
    raw_values = {
        name: value if value is None or name == "run_id" else str(value)
        for name, value in overrides.items()
    }
    return (
        _DEFAULT_TRIP_FIELDS
        | {
            name: ts.isoformat(timespec="milliseconds")
            for name, ts in timestamps.items()
        }
        | raw_values
    )


def make_trips(
    count: int, start: dt.datetime = BASE_PICKUP_TIME, **overrides
) -> list[dict]:
    """Build distinct trips that start one second apart and are otherwise identical."""
    return [
        ride(start + dt.timedelta(seconds=offset), **overrides)
        for offset in range(count)
    ]


def as_json(record: dict) -> str:
    return json.dumps(
        {
            name: value
            for name, value in record.items()
            if value is not None and name != "run_id"
        }
    )


def to_json_array(records: Iterable[dict]) -> str:
    return f"[{','.join(map(as_json, records))}]"


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, TABLES[name])


def create_raw_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Create a raw trips DataFrame with the records spread across multiple partitions."""
    rows = ([record[name] for name in TABLES["raw_trips"]] for record in records)
    return table(spark, "raw_trips", rows).repartition(3)


def typed(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return cast_records(create_raw_df(spark, records), keep=["run_id"])


def judged(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return validate_records(create_raw_df(spark, records))


def clean(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return clean_rows(judged(spark, records), zones(spark))


@functools.cache
def zones(spark: SparkSession) -> ZoneLookup:
    return ZoneLookup.from_text(table(spark, "zone_lookup", ZONES))


def write_zone_file(output_dir: Path, *extra_lines: str) -> str:
    path = output_dir / "zones.csv"
    path.write_text(
        "\n".join(
            [
                "LocationID,Borough,Zone",
                "1,Harbor,Docks",
                "2,Harbor,Market",
                *extra_lines,
            ]
        )
    )
    return str(path)


def write_landing_batch(output_dir: Path, run_id: int, records: Iterable[dict]) -> str:
    """Write a batch to the landing zone under ``output_dir`` and return the landing zone path."""
    batch_dir = output_dir / "bronze" / f"api_data_{run_id}"
    batch_dir.mkdir(parents=True)
    (batch_dir / "part-0.json").write_text("\n".join(map(as_json, records)))
    return str(batch_dir.parent)


def data_files(path: str | Path, partition: str = "*") -> set[Path]:
    """Return the Parquet files of a partitioned table. Each write generates new file names."""
    return set(Path(path).glob(f"pickup_date={partition}/*.parquet"))


class Stopped(Exception):
    """Raised to simulate an application crash at a chosen point."""


def stop_after(max_calls: int, method):
    """Wrap ``method`` to run normally for ``max_calls`` calls and raise ``Stopped`` on later calls."""
    call_counter = itertools.count()
    return lambda *args: method(*args) if next(call_counter) < max_calls else stop()


def stop(*_arguments, **_options):
    raise Stopped
