"""Revalidate the quarantine table against updated rules and release the trips that now pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.dates import aggregate_by_date
from flagfall.functions.keys import isin_null_safe
from flagfall.maintenance.superseded import remove_superseded
from flagfall.operators.rules import Rules, is_clean, with_reject_reason
from flagfall.operators.silver import clean_rows, quarantine_rows
from flagfall.operators.zones import ZoneLookup
from flagfall.schemas import TRIP_KEY, ZONE_NAMES
from flagfall.sources.journal import PartitionOverwrite
from flagfall.sources.warehouse import CLEAN, QUARANTINE, Warehouse
from flagfall.workspace import materialize


def replay_quarantine(
    warehouse: Warehouse, zones: ZoneLookup, rules: Rules
) -> DataFrame:
    """Move quarantined trips that pass ``rules`` to the clean table, and update the reject reasons of the rest.

    Returns every trip that was in quarantine, with its old and new reason and, if released, its zone names. Released
    trips are appended to the clean table, and only the quarantine partitions that change are rewritten. Superseded
    records are removed first, so they are never released.
    """
    remove_superseded(warehouse)
    quarantined_df = warehouse.quarantine.read().withColumn(
        "old_reason", F.col("reject_reason")
    )
    revalidated_df = materialize(with_reject_reason(quarantined_df, rules))
    changed_df = revalidated_df.filter(F.col("reject_reason") != F.col("old_reason"))
    has_releases_by_date = aggregate_by_date(changed_df, F.max(is_clean()))

    release_dates = {
        day for day, has_releases in has_releases_by_date.items() if has_releases
    }
    released_df = clean_rows(revalidated_df, zones)
    rejected_df = quarantine_rows(
        revalidated_df.filter(isin_null_safe("pickup_date", has_releases_by_date))
    )
    warehouse.journal.replace(
        "replay",
        {
            CLEAN: PartitionOverwrite(release_dates, released_df),
            QUARANTINE: PartitionOverwrite(has_releases_by_date.keys(), rejected_df),
        },
        adding_to=[CLEAN],
    )
    return zones.name_both_ends(revalidated_df).select(
        *TRIP_KEY,
        "old_reason",
        F.col("reject_reason").alias("new_reason"),
        is_clean().alias("released"),
        *(F.when(is_clean(), F.col(name)).alias(name) for name in ZONE_NAMES),
    )
