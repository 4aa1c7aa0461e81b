"""Incrementally merge new landings into both silver tables without rereading the full history."""

import functools
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.dates import aggregate_by_date
from flagfall.functions.keys import isin_null_safe
from flagfall.maintenance.arrivals import arriving
from flagfall.operators.conform import cast_records
from flagfall.operators.joins import broadcast_if_small, join_null_safe
from flagfall.operators.rules import STANDARD_RULES, Rules
from flagfall.operators.silver import clean_rows, validate_trips, quarantine_rows
from flagfall.operators.zones import ZoneLookup
from flagfall.schemas import TRIP_KEY, TYPED_SCHEMA
from flagfall.session import run_concurrently
from flagfall.sources.journal import PartitionOverwrite
from flagfall.sources.warehouse import CLEAN, QUARANTINE, Warehouse, table_name
from flagfall.workspace import cached


def merge_new_landings(
    landings: Iterable[tuple[int, DataFrame]],
    zones: ZoneLookup,
    warehouse: Warehouse,
    rules: Rules = STANDARD_RULES,
    get_version: Callable[[int], str] | None = None,
) -> list[int]:
    """Merge each ``(run_id, raw records)`` landing that has not been merged yet, and return the merged run ids.

    A landing whose version has changed was re-ingested and is merged again. Trips it no longer contains are retained.
    """
    merged_run_ids = []
    for run_id, records in landings:
        label = (
            f"{landing_label(run_id)}-{get_version(run_id)}"
            if get_version
            else landing_label(run_id)
        )
        if not warehouse.journal.has_done(label):
            merge_records(records, zones, warehouse, label, rules)
            merged_run_ids.append(run_id)
    return merged_run_ids


def landing_label(run_id: int) -> str:
    """Return the journal label for a landing."""
    return f"landing-{run_id}"


def merge_records(
    records: DataFrame,
    zones: ZoneLookup,
    warehouse: Warehouse,
    label: str,
    rules: Rules = STANDARD_RULES,
) -> None:
    """Upsert raw records into silver, with the same result as a full transform of these and all earlier records.

    A stored trip is replaced only by a duplicate that precedes it in survivorship order, and moves to the other table
    if its validation result changes. A date partition is rewritten only if it gains or loses a row, so merging the
    same records again writes nothing.
    """
    warehouse.journal.recover()
    with arriving(cast_records(warehouse.admitted(records))) as batch:
        readers = (
            functools.partial(table.read_partitions, batch.dates)
            for table in warehouse.silver.values()
        )
        stored_dfs = dict(
            zip(warehouse.silver, run_concurrently(warehouse.spark, readers))
        )
        # Each upserted row carries one flag per table, named after it and set if that table holds an older version.
        flagged_dfs = (
            df.select(
                *TYPED_SCHEMA,
                *(F.lit(name == table).alias(table) for table in stored_dfs),
            )
            for name, df in stored_dfs.items()
        )
        existing_df = functools.reduce(DataFrame.union, flagged_dfs)
        survivors = batch.new_survivors(existing_df, carry=list(stored_dfs))
        with batch.spread_beside(existing_df), cached(
            validate_trips(survivors.drop("displaced"), rules)
        ) as upserts:
            count_exprs = (
                F.struct(
                    F.count_if(table_name() == name).alias("gained"),
                    F.count_if(name).alias("lost"),
                ).alias(name)
                for name in stored_dfs
            )
            changes_by_date = aggregate_by_date(upserts, F.struct(*count_exprs))
            overwrites = {}
            for name, added_df in {
                CLEAN: clean_rows(upserts, zones),
                QUARANTINE: quarantine_rows(upserts),
            }.items():
                dates = {
                    day
                    for day, counts in changes_by_date.items()
                    if counts[name].gained or counts[name].lost
                }
                retained_df = stored_dfs[name].filter(
                    isin_null_safe("pickup_date", dates)
                )
                if stale_count := sum(
                    counts[name].lost for counts in changes_by_date.values()
                ):
                    stale_keys = broadcast_if_small(
                        upserts.filter(name).select(*TRIP_KEY), stale_count
                    )
                    retained_df = join_null_safe(
                        retained_df, stale_keys, TRIP_KEY, "left_anti"
                    )
                overwrites[name] = PartitionOverwrite(
                    dates, retained_df.unionByName(added_df)
                )
            warehouse.journal.replace(label, overwrites)
