"""SparkSession creation and session-level helpers."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.schemas import Schema, ddl

T = TypeVar("T")

# These settings do not affect results. They display timestamps in UTC, let Spark split skewed shuffle partitions, and
# keep generated code cached between batches.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MAX_CONCURRENT_ACTIONS = 8

# About a million trips in Parquet. Sorting or grouping them takes over fifteen times as much memory.
MAX_SCAN_BYTES = 16 << 20
_SCAN_SETTING = "spark.sql.files.maxPartitionBytes"

# Target trips per shuffle partition: about 30 MB to read and 100 MB to sort. AQE coalesces smaller partitions.
SHUFFLE_ROWS = 500_000
_SHUFFLE_SETTING = "spark.sql.shuffle.partitions"

# The size of one such partition. Spark measures compressed bytes; sorting needs four times as much memory.
MAX_SHUFFLE_READ_BYTES = 32 << 20
_SHUFFLE_READ_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def build_session(
    app_name: str = "flagfall", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. The master, sizing and ``spark.checkpoint.dir`` are left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | bool) -> Iterator[None]:
    """Temporarily override a Spark SQL setting, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def limit_scan_size(spark: SparkSession) -> None:
    """Cap input partitions at ``MAX_SCAN_BYTES``, so that larger inputs produce more tasks instead of larger ones.

    A lower existing value is kept. The setting must persist because Spark splits files only at execution time.
    """
    _cap_size_setting(spark, _SCAN_SETTING, MAX_SCAN_BYTES)


def limit_shuffle_reads(spark: SparkSession) -> None:
    """Cap the AQE target size for coalesced and rebalanced shuffle partitions at ``MAX_SHUFFLE_READ_BYTES``.

    Otherwise AQE coalesces partitions that are already sized for one task each, increasingly so as the input grows.
    A lower existing value is kept.
    """
    _cap_size_setting(spark, _SHUFFLE_READ_SETTING, MAX_SHUFFLE_READ_BYTES)


def _cap_size_setting(spark: SparkSession, name: str, max_bytes: int) -> None:
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(name).lower()
    ).groups()
    if int(number) * 1024 ** " kmgtp".index(unit) > max_bytes:
        spark.conf.set(name, max_bytes)


def scale_shuffle_partitions(spark: SparkSession, row_count: int) -> None:
    """Raise the shuffle partition count to fit ``row_count`` rows. The setting persists for lazily evaluated results.

    Spark never splits window or aggregation partitions, so with a fixed count each one grows with the input.
    """
    spark.conf.set(_SHUFFLE_SETTING, _required_partitions(spark, row_count))


def scoped_shuffle_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily raise the shuffle partition count to fit ``row_count`` rows. A higher existing value is kept."""
    return setting(spark, _SHUFFLE_SETTING, _required_partitions(spark, row_count))


def _required_partitions(spark: SparkSession, row_count: int) -> int:
    return max(
        int(spark.conf.get(_SHUFFLE_SETTING)), math.ceil(row_count / SHUFFLE_ROWS)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Schema
) -> DataFrame:
    """Create a small DataFrame of parameters or run metrics, using Arrow to avoid running Python tasks."""
    schema = StructType.fromDDL(ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all of them, and raise the first failure."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
