"""Tests for number and timestamp parsing, exact sums, rounding and keys. The malformed inputs are synthetic."""

import datetime as dt
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flagfall.functions import utc
from flagfall.functions.keys import fingerprint, isin_null_safe, trip_id
from flagfall.functions.parsing import parse_double, parse_int, parse_timestamp
from flagfall.functions.totals import (
    exact_mean,
    exact_sum,
    merge_partial_sums,
    fast_round,
    tally,
    partial_sum_to_double,
)
from flagfall.session import create_local_df
from tests.compare import at, collect_tuples
from tests.samples import ride, typed

VALID_NUMBERS = {
    "1": (1.0, 1),
    "1.0": (1.0, 1),
    "2.7": (2.7, 2),
    "-2.7": (-2.7, -2),
    " \t+.5e1\n": (5.0, 5),
    "7.": (7.0, 7),
    "1e12": (1e12, None),
    "2147483647.9": (2147483647.9, 2147483647),
    "2147483648": (2147483648.0, None),
    "-2147483648.9": (-2147483648.9, -2147483648),
}
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "-inf",
    "$5",
    "1,5",
    "1e999",
    "1d",
    "2f",
    "0x1p3",
    "٣",
    "1 2",
    "\x011",
]

VALID_TIMESTAMPS = {
    "2023-01-02T08:00:00.000": "2023-01-02 08:00",
    " 2023-01-02 08:00:00 ": "2023-01-02 08:00",
    "2023-01-02": "2023-01-02 00:00",
    "2023-01-02T08": "2023-01-02 08:00",
    "2023-01-02T08:05Z": "2023-01-02 08:05",
    "2023-01-02T08:00:00.1234569": "2023-01-02 08:00:00.123456",
    "2023-01-02T00:30:00+01:00": "2023-01-01 23:30",
    "2023-01-02T08:00:00.5-0330": "2023-01-02 11:30:00.5",
    "2023-03-12T02:30:00.000": "2023-03-12 02:30",
    "2024-02-29T23:59:59.999": "2024-02-29 23:59:59.999",
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "2023",
    "2023-01",
    "2023-1-2",
    "08:00:00",
    "now",
    "01/02/2023 08:00:00 AM",
    "2023-02-29T08:00:00.000",
    "2023-01-02T24:00:00.000",
    "2023-01-02T08:00:60.000",
    "2023-01-02T08:00:00 EST",
    "2023-01-02T08:00:00+25:00",
]


def evaluate(spark, values, data_type, *columns) -> dict:
    """Evaluate the column expressions for each value, using the same codegen path as for stored data."""
    df = create_local_df(
        spark, ((value,) for value in values), {"value": data_type}
    ).repartition(2)
    return {
        value: tuple(results)
        for value, *results in collect_tuples(df.select("value", *columns))
    }


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_numbers_regardless_of_ansi_mode(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    expected = VALID_NUMBERS | dict.fromkeys(INVALID_NUMBERS, (None, None))
    assert (
        evaluate(spark, expected, "string", parse_double("value"), parse_int("value"))
        == expected
    )


def test_parse_double_normalizes_negative_zero(spark):
    actual = evaluate(spark, ["-0", "-0.0", "-1e-999"], "string", parse_double("value"))
    assert {math.copysign(1, number) for (number,) in actual.values()} == {1}


@trials(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.text("01259.eE+- \tdfxN", max_size=6)
        | st.floats().map(repr)
        | st.text(max_size=3),
        min_size=60,
    )
)
def test_parse_double_returns_finite_number_or_null_for_any_string(spark, texts):
    def parse_with_python(text: str) -> float | None:
        is_number = re.fullmatch(
            r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
        )
        return float(text) if is_number and math.isfinite(float(text)) else None

    assert evaluate(spark, texts, "string", parse_double("value")) == {
        text: (parse_with_python(text),) for text in texts
    }


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parses_timestamps_regardless_of_session_time_zone(spark, settings, zone):
    settings("spark.sql.session.timeZone", zone)
    expected = {
        text: (at(timestamp),) for text, timestamp in VALID_TIMESTAMPS.items()
    } | dict.fromkeys(INVALID_TIMESTAMPS, (None,))
    assert evaluate(spark, expected, "string", parse_timestamp("value")) == expected


def test_fuzzed_feed_timestamps_match_general_parsing_path(spark):
    rng, texts = random.Random(1), set()
    while len(texts) < 20_000:
        chars = list("2023-01-02T08:10:20")
        for _ in range(rng.randint(1, 3)):
            chars.pop(rng.randrange(len(chars)))
            chars.insert(rng.randrange(len(chars) + 1), rng.choice("0123-:T .+Z"))
        texts.add("".join(chars) + ".000")
    actual = evaluate(
        spark,
        texts,
        "string",
        parse_timestamp("value"),
        parse_timestamp("concat(' ', value)"),
    )
    assert {
        text: timestamps
        for text, timestamps in actual.items()
        if timestamps[0] != timestamps[1]
    } == {}


def test_calendar_fields_use_utc_before_and_after_epoch(spark):
    texts = ["2023-02-01T00:30:00", "1969-12-31T23:59:59.5"]
    fields = (
        extract_field(parse_timestamp("value"))
        for extract_field in (utc.date_of, utc.hour_of, utc.month_of)
    )
    assert evaluate(spark, texts, "string", *fields) == {
        texts[0]: (dt.date(2023, 2, 1), 0, dt.date(2023, 2, 1)),
        texts[1]: (dt.date(1969, 12, 31), 23, dt.date(1969, 12, 1)),
    }


def test_fast_round_matches_decimal_round_half_up(spark):
    values = [
        1.005,
        -1.005,
        2.675,
        1e15 + 0.125,
        *(number / 1000 for number in range(-3000, 3000)),
    ]
    expected = {
        value: (float(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)),)
        for value in values
    }
    assert evaluate(spark, values, "double", fast_round("value", 2)) == expected


@pytest.mark.parametrize(
    ("values", "total", "mean"),
    [
        ([0.1] * 10 + [None], 1.0, 0.1),
        ([1e30, 0.01, 0.03, -1e30], 0.04, 0.01),
        ([None], 0.0, None),
    ],
)
def test_sums_are_exact(spark, values, total, mean):
    df = create_local_df(spark, enumerate(values), {"part": "int", "amount": "double"})
    partial_sums_df = df.groupBy(F.col("part") % 3).agg(tally("amount").alias("tally"))
    assert collect_tuples(df.agg(exact_sum("amount"), exact_mean("amount"))) == [
        (total, mean)
    ]
    assert collect_tuples(
        partial_sums_df.agg(partial_sum_to_double(merge_partial_sums("tally")))
    ) == [(total,)]


def test_keys_distinguish_which_column_is_null(spark):
    records = [
        ride(pulocationid=None, dolocationid=1),
        ride(pulocationid=1, dolocationid=None),
    ]
    same_key_record = ride(pulocationid="1.0", dolocationid="", tip_amount=9)
    ids, hashes = zip(
        *collect_tuples(
            typed(spark, [*records, same_key_record]).select(trip_id(), fingerprint())
        )
    )
    assert len(set(ids)) == len(set(hashes)) == 2


@pytest.mark.parametrize("wanted", [{1}, {2, None}, {None}, set()])
def test_isin_null_safe_treats_null_as_a_value(spark, wanted):
    df = create_local_df(spark, [(1,), (2,), (None,)], {"value": "int"})
    assert {
        value for (value,) in collect_tuples(df.filter(isin_null_safe("value", wanted)))
    } == wanted
