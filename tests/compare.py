"""Helpers for comparing Spark results with expected rows from DuckDB or plain Python."""

import datetime as dt
import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flagfall.archive import TABLES

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}

_FIRST_DAY, _LAST_DAY = (
    (day - dt.date(1970, 1, 1)).days for day in (dt.date.min, dt.date.max)
)
_CALENDAR_CYCLE_DAYS = 146_097


def connect(archive_path: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the archive's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{archive_path}/{name}.parquet").create_view(name)
    return connection


def collect_tuples(relation: DataFrame | duckdb.DuckDBPyRelation) -> list[tuple]:
    """Collect all rows as tuples, with timestamps as naive UTC datetimes."""
    table = (
        relation.toArrow() if isinstance(relation, DataFrame) else pa.table(relation)
    )
    return list(
        zip(
            *(_shift_out_of_range_years(column).to_pylist() for column in table.columns)
        )
    )


def _shift_out_of_range_years(column: pa.ChunkedArray) -> pa.ChunkedArray:
    """Shift years 0 and 10000 to 400 and 9600, which have the same calendar and are not otherwise used in tests."""
    if pa.types.is_timestamp(column.type):
        target_type = pa.timestamp("us")
        ticks = column.cast(pa.int64())
        ticks_per_day = 86_400_000_000
    elif pa.types.is_date32(column.type):
        target_type = column.type
        ticks = column.cast(pa.int32())
        ticks_per_day = 1
    else:
        return column
    below_min = pc.less(ticks, _FIRST_DAY * ticks_per_day)
    above_max = pc.greater_equal(ticks, (_LAST_DAY + 1) * ticks_per_day)
    cycles = pc.subtract(below_min.cast(pa.int64()), above_max.cast(pa.int64()))
    return (
        pc.add(ticks, pc.multiply(cycles, _CALENDAR_CYCLE_DAYS * ticks_per_day))
        .cast(ticks.type)
        .cast(target_type)
    )


def collect_dicts(relation: DataFrame | duckdb.DuckDBPyRelation) -> list[dict]:
    column_names = relation.columns
    return [dict(zip(column_names, row)) for row in collect_tuples(relation)]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if pair[0] != pair[1] and not _close(*pair)
    ]
    assert (len(actual), mismatches[:3]) == (
        len(expected),
        [],
    ), f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def assert_matches_sql(actual: DataFrame, archive_path: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` on the archive in DuckDB."""
    with connect(archive_path) as connection:
        expected = connection.sql(sql)
        assert actual.dtypes == list(
            zip(expected.columns, map(spark_type, expected.types))
        )
        assert_same_rows(actual, collect_tuples(expected))


def spark_type(duckdb_type) -> str:
    return _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())


def at(iso_timestamp: str) -> dt.datetime:
    return dt.datetime.fromisoformat(iso_timestamp)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, float(f"{value:.8g}") if isinstance(value, float) else value)
        for value in row
    )


def _close(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
