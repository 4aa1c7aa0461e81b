"""Transform job that builds the two silver and three gold tables from all landed records and the zone file."""

import datetime as dt
import functools
import logging
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.dates import Date, aggregate_by_date
from flagfall.functions.keys import fingerprint, isin_null_safe
from flagfall.maintenance.superseded import read_current_rows
from flagfall.operators.earnings import MIN_GROUP_TRIPS, zone_hour_earnings
from flagfall.operators.features import with_features
from flagfall.operators.rules import STANDARD_RULES, Rules, is_clean
from flagfall.operators.scorecard import dq_scorecard
from flagfall.operators.silver import (
    repartition_by_date,
    clean_rows,
    validate_records,
    quarantine_rows,
)
from flagfall.operators.tipping import tipping_behavior
from flagfall.operators.zones import ZoneLookup
from flagfall.schemas import TYPED_SCHEMA
from flagfall.session import run_concurrently
from flagfall.sources.bronze import find_landings, read_landings
from flagfall.sources.files import Location
from flagfall.sources.tables import PartitionedTable
from flagfall.sources.warehouse import (
    CLEAN,
    EARNINGS,
    QUARANTINE,
    SCORECARD,
    TIPPING,
    Warehouse,
    table_name,
)
from flagfall.sources.zone_file import read_zones
from flagfall.workspace import materialize, scratch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunCounts:
    """Trip counts for a run: the total after deduplication and the number that failed validation."""

    total_rows: int
    rejected_rows: int


def transform(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    zone_lookup_path: str,
    run_date: dt.date | None = None,
    rules: Rules = STANDARD_RULES,
    min_trips: int = MIN_GROUP_TRIPS,
) -> RunCounts:
    """Publish all five tables from ``source_path``: a single landing, a glob, or the landings' parent folder.

    Fails before writing anything if the source has no landings or the zone file is invalid.
    """
    records = read_landings(spark, find_landings(spark, source_path))
    zones = read_zones(spark, zone_lookup_path)
    return publish(
        records, zones, Warehouse(spark, target_path), run_date, rules, min_trips
    )


def publish(
    records: DataFrame,
    zones: ZoneLookup,
    warehouse: Warehouse,
    run_date: dt.date | None = None,
    rules: Rules = STANDARD_RULES,
    min_trips: int = MIN_GROUP_TRIPS,
    on_written: Callable[[str], None] = functools.partial(log.info, "wrote %s"),
) -> RunCounts:
    """Write the five tables from raw records, calling ``on_written`` with each table's name.

    Records are parsed, deduplicated and materialized to scratch storage once, and each table reads the columns it
    needs from there. The clean table is written first, then the rest concurrently. Writes are idempotent: silver is
    overwritten by date partition and gold in full, so rerunning recovers from a failure at any point. Unchanged silver
    partitions are skipped, and partitions that receive no rows keep their existing data. Withdrawn landings are
    excluded.
    """
    spark = warehouse.spark

    def write_gold(name: str, df: DataFrame) -> None:
        warehouse.tables[name].write(df)
        on_written(name)

    def write_silver(name: str, build_rows: Callable[[DataFrame], DataFrame]) -> None:
        table = warehouse.silver[name]
        is_unchanged = isin_null_safe(
            "pickup_date", _find_unchanged_dates(table, build_rows(validated_df))
        ).eqNullSafe(True)
        table.write(
            build_rows(repartition_by_date(validated_df.filter(~is_unchanged))),
            arranged=True,
        )
        on_written(name)

    warehouse.journal.recover()
    with scratch(spark) as scratch_folder:
        validated_df = _materialize_validated_trips(
            warehouse.admitted(records), rules, scratch_folder
        )
        write_silver(CLEAN, functools.partial(clean_rows, zones=zones))
        gold_dfs = _build_gold_tables(
            zones.name_pickups(validated_df.filter(is_clean())),
            validated_df,
            run_date,
            rules,
            min_trips,
        )
        write_tasks = [functools.partial(write_silver, QUARANTINE, quarantine_rows)]
        write_tasks += [
            functools.partial(write_gold, name, df) for name, df in gold_dfs.items()
        ]
        counts, *_ = run_concurrently(
            spark, [lambda: RunCounts(*run_counts(validated_df).first()), *write_tasks]
        )
    log.info(
        "%d trips after dedupe, %d rejected", counts.total_rows, counts.rejected_rows
    )
    return counts


def publish_silver(
    records: DataFrame,
    zones: ZoneLookup,
    warehouse: Warehouse,
    rules: Rules = STANDARD_RULES,
) -> dict[str, set[Date]]:
    """Write only silver and return the overwritten dates per table. ``records`` must be complete for those dates."""
    warehouse.journal.recover()
    with scratch(warehouse.spark) as scratch_folder:
        validated_df = _materialize_validated_trips(
            warehouse.admitted(records), rules, scratch_folder
        )
        _, _, tables_by_date = run_concurrently(
            warehouse.spark,
            [
                lambda: warehouse.clean.write(
                    clean_rows(repartition_by_date(validated_df), zones), arranged=True
                ),
                lambda: warehouse.quarantine.write(
                    quarantine_rows(repartition_by_date(validated_df)), arranged=True
                ),
                lambda: aggregate_by_date(validated_df, F.collect_set(table_name())),
            ],
        )
    return {
        name: {day for day, tables in tables_by_date.items() if name in tables}
        for name in warehouse.silver
    }


def _materialize_validated_trips(
    records: DataFrame, rules: Rules, scratch_folder: Location
) -> DataFrame:
    """Validate and materialize trips. Feature columns are added afterwards, as they are cheaper to recompute."""
    validated_df = validate_records(records, rules).select(
        *TYPED_SCHEMA, "reject_reason"
    )
    return with_features(
        materialize(validated_df, (scratch_folder / "judged").path, compression="zstd")
    )


def _find_unchanged_dates(table: PartitionedTable, df: DataFrame) -> set[Date]:
    """Return the dates whose stored partitions match ``df`` by row count and a sum of 64-bit hashes of all columns."""
    if not table.partitions():
        return set()
    checksum_expr = F.struct(
        F.count("*"), F.sum(fingerprint(list(table.columns)).cast("decimal(20,0)"))
    )
    incoming_checksums = aggregate_by_date(df, checksum_expr)
    try:
        stored_checksums = aggregate_by_date(
            table.read_partitions(incoming_checksums), checksum_expr
        )
    except (Py4JJavaError, PySparkException):
        log.warning(
            "could not read %s, so all of the run's dates are written again",
            table.path,
            exc_info=True,
        )
        return set()
    return {
        day
        for day, checksum in stored_checksums.items()
        if checksum == incoming_checksums.get(day)
    }


def refresh_gold(
    warehouse: Warehouse,
    run_date: dt.date | None = None,
    rules: Rules = STANDARD_RULES,
    min_trips: int = MIN_GROUP_TRIPS,
) -> None:
    """Rebuild the gold tables from stored silver data after a job that changed only silver. Bronze is not read.

    A trip present in both silver tables is counted once, using its current version.
    """
    current_dfs, _ = read_current_rows(warehouse)
    reasons_df = (
        current_dfs[CLEAN]
        .select("reject_reason")
        .union(current_dfs[QUARANTINE].select("reject_reason"))
    )
    gold_dfs = _build_gold_tables(
        current_dfs[CLEAN], reasons_df, run_date, rules, min_trips
    )
    write_tasks = (
        functools.partial(warehouse.tables[name].write, df)
        for name, df in gold_dfs.items()
    )
    run_concurrently(warehouse.spark, write_tasks)


def _build_gold_tables(
    clean_df: DataFrame,
    validated_df: DataFrame,
    run_date: dt.date | None,
    rules: Rules,
    min_trips: int,
) -> dict[str, DataFrame]:
    return {
        EARNINGS: zone_hour_earnings(clean_df, min_trips),
        TIPPING: tipping_behavior(clean_df, min_trips),
        SCORECARD: dq_scorecard(validated_df, run_date, rules),
    }


def run_counts(validated_df: DataFrame) -> DataFrame:
    """Return a single row with the total and rejected trip counts."""
    return validated_df.agg(
        F.count("*").alias("total_rows"), F.count_if(~is_clean()).alias("rejected_rows")
    )
