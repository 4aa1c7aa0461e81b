"""Roll back a faulty landing from the published tables, as if it had never been ingested."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions import utc
from flagfall.functions.dates import Date, collect_distinct_dates
from flagfall.functions.keys import isin_null_safe
from flagfall.functions.parsing import parse_timestamp
from flagfall.operators.dedupe import version
from flagfall.operators.earnings import MIN_GROUP_TRIPS
from flagfall.operators.joins import join_null_safe
from flagfall.operators.rules import STANDARD_RULES, Rules
from flagfall.operators.silver import clean_rows, validate_records, quarantine_rows
from flagfall.operators.zones import ZoneLookup
from flagfall.plans.transform import refresh_gold
from flagfall.schemas import PICKUP_FIELD, TRIP_KEY
from flagfall.sources.journal import PartitionOverwrite
from flagfall.sources.warehouse import CLEAN, QUARANTINE, Warehouse
from flagfall.workspace import materialize, scratch


def withdraw(
    records: DataFrame,
    run_id: int,
    zones: ZoneLookup,
    warehouse: Warehouse,
    run_date: dt.date | None = None,
    rules: Rules = STANDARD_RULES,
    min_trips: int = MIN_GROUP_TRIPS,
) -> bool:
    """Withdraw one landing, given the raw records of all landings. Returns False if there was nothing to do.

    Its pickup date partitions are rebuilt from the other landings, and gold is then rebuilt from silver. The withdrawal
    is recorded first, so no later job re-ingests the landing, and is marked complete only after the gold refresh. An
    interrupted run can therefore be completed by rerunning it.
    """
    completion_label = f"withdrew-{run_id}"
    if warehouse.journal.has_done(completion_label):
        return False
    pickup_date = utc.date_of(parse_timestamp(PICKUP_FIELD))
    dates = collect_distinct_dates(
        records.filter(F.col("run_id") == run_id), pickup_date
    )
    if not dates:
        return False
    warehouse.record_withdrawal(run_id)
    remaining_df = (
        warehouse.admitted(records)
        .withColumn("pickup_date", pickup_date)
        .filter(isin_null_safe("pickup_date", dates))
    )
    with scratch(warehouse.spark) as scratch_dir:
        validated_df = materialize(
            validate_records(remaining_df, rules), (scratch_dir / "judged").path
        )
        rebuilt_dfs = {
            CLEAN: clean_rows(validated_df, zones),
            QUARANTINE: quarantine_rows(validated_df),
        }
        warehouse.journal.replace(
            "withdraw",
            {name: PartitionOverwrite(dates, df) for name, df in rebuilt_dfs.items()},
        )
    refresh_gold(warehouse, run_date, rules, min_trips)
    warehouse.journal.replace(completion_label, {})
    return True


def list_silver_files(warehouse: Warehouse) -> set[tuple[Date, str, str, int]]:
    """Return the date, table, name and size of every silver file. Each write generates new file names."""
    return {
        (day, name, *file_info)
        for name, table in warehouse.silver.items()
        for day in table.partitions()
        for file_info in (table.location / table.folder_name(day)).data_files().items()
    }


def trip_outcomes(
    before: DataFrame, after: DataFrame, rewritten_dates: Collection[Date] | None = None
) -> DataFrame:
    """Classify each trip in ``before`` as ``removed``, ``replaced`` by another version, or ``kept`` in ``after``.

    If given, ``rewritten_dates`` must include every date whose files changed. Trips on all other dates skip the join.
    """
    if rewritten_dates is None:
        return _compare_trips(before, after)
    is_rewritten = isin_null_safe("pickup_date", rewritten_dates).eqNullSafe(True)
    unchanged_df = after.filter(~is_rewritten).selectExpr(
        *TRIP_KEY,
        "table_name AS old_table",
        "table_name AS new_table",
        "reject_reason AS new_reason",
        "'kept' AS outcome",
    )
    return _compare_trips(
        before.filter(is_rewritten), after.filter(is_rewritten)
    ).unionByName(unchanged_df)


def _compare_trips(before: DataFrame, after: DataFrame) -> DataFrame:
    old_df = before.select(
        *TRIP_KEY, F.col("table_name").alias("old_table"), version().alias("old_copy")
    )
    new_df = after.withColumnsRenamed(
        {"table_name": "new_table", "reject_reason": "new_reason"}
    )
    is_same_version = F.col("old_copy") == version()
    outcome = (
        F.when(F.isnull("new_table"), "removed")
        .when(is_same_version, "kept")
        .otherwise("replaced")
    )
    return join_null_safe(old_df, new_df, TRIP_KEY, "left").select(
        *TRIP_KEY, "old_table", "new_table", "new_reason", outcome.alias("outcome")
    )
