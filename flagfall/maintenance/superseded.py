"""Deduplicate trips that are stored in both silver tables.

A transform overwrites only the date partitions for which it has rows. When a correction moves a partition's last trip
to the other table, the stale record is therefore left behind. Jobs that read stored silver must count that trip once.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.dates import Date, aggregate_by_date
from flagfall.functions.keys import fingerprint, isin_null_safe
from flagfall.operators.dedupe import version
from flagfall.operators.joins import broadcast_if_small, join_null_safe, measured
from flagfall.schemas import TRIP_KEY
from flagfall.sources.journal import PartitionOverwrite
from flagfall.sources.warehouse import CLEAN, QUARANTINE, Warehouse
from flagfall.workspace import checkpoint


def read_current_rows(
    warehouse: Warehouse,
) -> tuple[Mapping[str, DataFrame], Mapping[str, set[Date]]]:
    """Return each silver table without its superseded records, and the dates that contain such records.

    The record that comes first in survivorship order is current. Ties go to the quarantined record.
    """
    warehouse.journal.recover()
    dfs = {name: table.read() for name, table in warehouse.silver.items()}
    stale_dates = {}
    # Prefiltering on key hashes excludes nearly all trips, so only the candidates are shuffled in full and compared.
    key_hashes = {
        name: df.select(fingerprint().alias("mark")) for name, df in dfs.items()
    }
    shared_hashes = measured(
        key_hashes[CLEAN].join(key_hashes[QUARANTINE], "mark", "left_semi")
    )
    candidates = {
        name: df.join(shared_hashes, fingerprint() == F.col("mark"), "left_semi")
        for name, df in dfs.items()
    }
    clean_df, quarantined_df = (
        candidates[name].select(*TRIP_KEY, "pickup_date", version().alias(name))
        for name in (CLEAN, QUARANTINE)
    )
    stale_table = (
        F.when(F.col(CLEAN) < F.col(QUARANTINE), QUARANTINE)
        .otherwise(CLEAN)
        .alias("stale_in")
    )
    duplicates_df = join_null_safe(clean_df, quarantined_df, [*TRIP_KEY, "pickup_date"])
    superseded_df = checkpoint(
        duplicates_df.select(*TRIP_KEY, "pickup_date", stale_table)
    )
    for name in warehouse.silver:
        stale_df = superseded_df.filter(F.col("stale_in") == name)
        counts_by_date = aggregate_by_date(stale_df, F.count("*"))
        stale_dates[name] = set(counts_by_date)
        if counts_by_date:
            stale_keys = broadcast_if_small(
                stale_df.select(*TRIP_KEY), sum(counts_by_date.values())
            )
            dfs[name] = join_null_safe(dfs[name], stale_keys, TRIP_KEY, "left_anti")
    return dfs, stale_dates


def remove_superseded(warehouse: Warehouse) -> None:
    """Rewrite the partitions that contain superseded records, so that every trip key is in exactly one table."""
    dfs, stale_dates = read_current_rows(warehouse)
    overwrites = {
        name: PartitionOverwrite(
            dates, dfs[name].filter(isin_null_safe("pickup_date", dates))
        )
        for name, dates in stale_dates.items()
    }
    warehouse.journal.replace("remove-superseded", overwrites)
