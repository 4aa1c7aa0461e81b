"""Trip lineage, per-landing reconciliation and duplicate conflict audits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions import utc
from flagfall.functions.keys import trip_id
from flagfall.operators.dedupe import (
    GROUPING_KEY,
    VALIDATION_COLUMNS,
    dedupe_per_landing,
    unpack,
    version,
)
from flagfall.operators.rules import is_clean
from flagfall.operators.silver import validate_partial_trips
from flagfall.schemas import NON_KEY_COLUMNS, TRIP_KEY


def trip_lineage(typed_df: DataFrame) -> DataFrame:
    """Return one row per trip and source landing, with the trip's record count in that landing.

    ``is_first`` marks the earliest landing, and ``holds_survivor`` marks those with the version deduplication keeps.
    """
    return _add_lineage_columns(dedupe_per_landing(typed_df)).select(
        trip_id().alias("trip_id"),
        *TRIP_KEY,
        "run_id",
        "copies",
        "is_first",
        (F.col("best") == F.col("survivor")).alias("holds_survivor"),
    )


def landing_reconciliation(typed_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Break down each run's records into duplicates, previously seen trips, new clean trips and new rejected trips.

    ``outside_month`` counts records whose pickup falls outside the month the run requested.
    """
    lineage_df = _add_lineage_columns(
        dedupe_per_landing(typed_df, VALIDATION_COLUMNS)
    ).selectExpr("*", *unpack("survivor", VALIDATION_COLUMNS))
    is_new = F.col("is_first")
    count_exprs = {
        "raw_rows": F.sum("copies"),
        "repeated_rows": F.sum(F.col("copies") - 1),
        "known_trips": F.count_if(~is_new),
        "new_clean": F.count_if(is_new & is_clean()),
        "new_rejected": F.count_if(is_new & ~is_clean()),
    }
    monthly_df = (
        validate_partial_trips(lineage_df)
        .groupBy("run_id", utc.month_of("pickup_ts").alias("pickup_month"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    outside_month_rows = F.when(
        F.col("pickup_month") != F.trunc("month_start", "month"), F.col("raw_rows")
    ).otherwise(0)
    return (
        monthly_df.join(runs_df.select("run_id", "month_start"), "run_id", "full")
        .fillna(0, list(count_exprs))
        .groupBy("run_id", "month_start")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.when(F.isnotnull("month_start"), F.sum(outside_month_rows)).alias(
                "outside_month"
            ),
        )
    )


def duplicate_conflicts(typed_df: DataFrame) -> DataFrame:
    """Return trips with conflicting duplicates.

    Each row lists the fields that differ and whether deduplication kept a rejected version over a clean one.
    """
    versions_df = validate_partial_trips(
        typed_df.groupBy(*GROUPING_KEY, *NON_KEY_COLUMNS).agg(
            F.count("*").alias("copies")
        )
    )

    def has_conflict(col_name: str) -> Column:
        is_partly_null = F.count(col_name).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(col_name) != F.max(col_name))

    survivor = F.min(
        F.struct(version(VALIDATION_COLUMNS), is_clean().alias("is_clean"))
    )
    return (
        versions_df.groupBy(*GROUPING_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.concat_ws(
                ",",
                *(F.when(has_conflict(name), name) for name in sorted(NON_KEY_COLUMNS)),
            ).alias("differing_fields"),
            F.count_if(is_clean()).alias("clean_versions"),
            (~survivor["is_clean"] & F.max(is_clean())).alias("clean_copy_lost"),
        )
        .filter(F.col("versions") > 1)
        .select(
            *TRIP_KEY,
            "copies",
            "versions",
            "differing_fields",
            "clean_versions",
            "clean_copy_lost",
        )
    )


def _add_lineage_columns(landing_trips_df: DataFrame) -> DataFrame:
    """Add ``is_first`` and the trip's overall ``survivor``. The window has one row per landing, not per duplicate."""
    trip_window = Window.partitionBy(*GROUPING_KEY)
    return landing_trips_df.withColumns(
        {
            "is_first": F.col("run_id") == F.min("run_id").over(trip_window),
            "survivor": F.min("best").over(trip_window),
        }
    )
