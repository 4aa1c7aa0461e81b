"""A small synthetic archive of edge cases and deliberately malformed records."""

import datetime as dt
import random
from pathlib import Path

from pyspark.sql import SparkSession

from flagfall.archive import RECORDED_PAGE_SIZE
from flagfall.schemas import RAW_SCHEMA
from tests import samples
from tests.samples import as_json, to_json_array, offset_pickup_time, ride, make_trips

JANUARY, FEBRUARY, MARCH = (dt.date(2023, month, 1) for month in (1, 2, 3))

# Run 20 landed records but is not listed, and run 40 is listed but landed no records.
_RUNS = [
    (10, dt.datetime(2023, 2, 1, 0, 4), JANUARY),
    (30, dt.datetime(2023, 4, 1, 23, 59), dt.date(2023, 3, 15)),
    (40, dt.datetime(2023, 5, 1), dt.date(2023, 4, 1)),
]
_REVISIONS = [
    (1, "2", "Harbor", "Old Market", None),
    (3, " 2 ", "Hills", None, None),
    (2, "99", "Isles", "Pier", None),
    (4, "x", "Isles", "Lost", None),
    (5, "3", "Hills", "Summit", None),
]
_OUTLIER_TIMESTAMPS = [
    dt.datetime(*parts)
    for parts in ((1, 1, 1), (1582, 10, 10), (2037, 6, 1), (9999, 12, 31, 23))
]
# Valid timestamps that fall in years 0 and 10000 once their UTC offset is applied.
_OUT_OF_RANGE_TIMESTAMPS = [
    {
        "tpep_pickup_datetime": f"{hour}:00:00{offset}",
        "tpep_dropoff_datetime": f"{hour}:10:00{offset}",
    }
    for hour, offset in (("0001-01-01T00", "+01:00"), ("9999-12-31T23", "-05:00"))
]
_MALFORMED_VALUES = (
    None,
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "$9.8",
    "17,50",
    "٣",
    " 2 ",
    "-0",
    "2.7",
    "-1",
    "0",
)


def write(spark: SparkSession, output_dir: Path) -> str:
    records = _records()
    tables = {
        "bronze_lines": _build_landing_lines(records),
        "feed_pages": _build_api_responses(records),
        "landing_runs": _RUNS,
        "zone_lookup": samples.ZONES,
        "zone_revisions": _REVISIONS,
    }
    samples.create_raw_df(spark, records).write.parquet(
        str(output_dir / "raw_trips.parquet")
    )
    for name, rows in tables.items():
        samples.table(spark, name, rows).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def _records() -> list[dict]:
    rng = random.Random(7)
    trips = [_generate_random_trip(rng) for _ in range(500)]
    malformed = [
        trip
        | {"run_id": 30, rng.choice(list(RAW_SCHEMA)): rng.choice(_MALFORMED_VALUES)}
        for trip in trips[:200]
    ]
    incomplete_duplicates = [
        trip | {"run_id": 10, "passenger_count": None} for trip in trips[200:230]
    ]
    refunds = [
        trip | {"total_amount": "-" + rng.choice([trip["total_amount"], "3.1"])}
        for trip in trips[180:240]
    ]
    hot_key_duplicates = [
        ride(
            offset_pickup_time(days=7),
            run_id=10 + n % 3 * 10,
            tip_amount=n % 50 or None,
        )
        for n in range(450)
    ]
    edge_cases = [
        dict.fromkeys(RAW_SCHEMA) | {"run_id": 10},
        dict.fromkeys(RAW_SCHEMA, "?") | {"run_id": 20},
        ride(run_id=10, tpep_pickup_datetime=None, total_amount=-17),
        ride(run_id=10, tpep_pickup_datetime=None),
        ride(
            run_id=20,
            tpep_pickup_datetime="2023-01-02 03:00-05:00",
            store_and_fwd_flag="é" * 3000,
        ),
        ride(run_id=20, tpep_pickup_datetime="2023-02-30T08:00:00.000"),
        ride(dt.datetime(1969, 12, 31, 23, 59, 59, 500_000), run_id=10),
        *(
            ride(pickup, run_id=run_id, passenger_count=4 - run_id // 10)
            for pickup in _OUTLIER_TIMESTAMPS
            for run_id in (10, 30)
        ),
        *(
            ride(
                run_id=run_id, vendorid=vendor, passenger_count=passengers, **timestamps
            )
            for timestamps in _OUT_OF_RANGE_TIMESTAMPS
            for run_id in (10, 30)
            for vendor, passengers in ((1, None), (2, 4 - run_id // 10))
        ),
        ride(dt.datetime(2023, 1, 31, 23, 30), seconds=3 * 3600, run_id=30),
        ride(run_id=30, pulocationid=2**31 - 1, dolocationid=-(2**31)),
        ride(run_id=30, total_amount="1e12", fare_amount="2e12", payment_type=3),
        ride(run_id=30, total_amount="17.005", extra="1.005"),
        ride(run_id=30, fare_amount=400, total_amount=407),
        *(
            ride(
                dt.datetime(2023, 1, 31, 23, 59) + dt.timedelta(seconds=30 * n),
                run_id=20,
            )
            for n in range(6)
        ),
        *make_trips(
            40, offset_pickup_time(days=28, hours=2), run_id=10, pulocationid=3
        ),
        *make_trips(
            25, offset_pickup_time(days=35), run_id=20, vendorid=None, passenger_count=9
        ),
    ]
    return (
        trips
        + malformed
        + incomplete_duplicates
        + refunds
        + hot_key_duplicates
        + edge_cases
    )


def _generate_random_trip(rng: random.Random) -> dict:
    days = rng.choice([0, 7, 14, 21, 28, 35, 63, 77])
    fare = rng.randrange(500, 2500) / 100
    tip = rng.choice([0, 1, 2.35, 4])
    return ride(
        offset_pickup_time(
            days=days,
            hours=rng.choice([0, 0, 0, 1, 15]),
            seconds=rng.randrange(7200) / 2,
        ),
        seconds=rng.choice([0, 300, 420.5, 600, 915, 1500, 4000]),
        run_id=rng.choice([10, 20, 30]),
        vendorid=rng.choice([1, 2, 2, None]),
        pulocationid=rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 99]),
        dolocationid=rng.choice([1, 2, 2, 3, 4, 5, 50, None]),
        ratecodeid=rng.choice(["1.0", "1.0", "2.0", None]),
        payment_type=rng.choice([1, 1, 1, 2, 4, None]),
        trip_distance=rng.randrange(1, 600) / 100,
        fare_amount=fare,
        tip_amount=tip,
        total_amount=round(fare + tip + 5, 2),
    )


def _build_landing_lines(records: list[dict]) -> list[tuple]:
    valid_line = as_json(ride())
    malformed = [
        "",
        " \t",
        "{}",
        "[]",
        "null",
        "oops",
        valid_line[:-9],
        valid_line + "x",
        '{"vendorid":2,"Extra":{"extra":"1"}}',
    ]
    return (
        [(record["run_id"], as_json(record)) for record in records]
        + [(30, line) for line in malformed]
        + [(40, "")]
    )


def _build_api_responses(records: list[dict]) -> list[tuple]:
    page_size = RECORDED_PAGE_SIZE
    pages = [
        to_json_array(records[start : start + page_size])
        for start in range(0, 24 * page_size, 3 * page_size)
    ]
    fetches = {
        (1, JANUARY, 1000): [
            (0, 503, None),
            (0, 200, pages[0]),
            (page_size, 200, pages[7]),
            (2 * page_size, 200, pages[0]),
        ],
        (2, JANUARY, page_size + 3): [
            (0, 200, pages[1]),
            (page_size, 200, pages[2]),
            (2 * page_size, 504, "<html>"),
        ],
        (3, JANUARY, 1000): [(0, 200, pages[3]), (page_size, 200, pages[4][:-40])],
        (4, MARCH, 1000): [
            (0, 200, to_json_array(records[-90:-70])),
            (page_size, 200, pages[5]),
        ],
        (5, MARCH, 1000): [(0, 200, "[]")],
    }
    rows = [
        (*fetch, *response)
        for fetch, responses in fetches.items()
        for response in responses
    ]
    return [(response_id, *row) for response_id, row in enumerate(rows)]
