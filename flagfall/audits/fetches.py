"""Completeness audit that checks whether each extraction fetched its full month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions import utc
from flagfall.operators.conform import cast_records
from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.paging import (
    HTTP_OK,
    fetch_outcomes,
    has_failed,
    landed_pages,
    with_records,
)
from flagfall.schemas import TRIP_KEY
from flagfall.sources.feed import latest_responses
from flagfall.workspace import checkpoint, materialize


def page_audit(responses_df: DataFrame, page_size: int) -> DataFrame:
    """Return one row per recorded fetch, with its outcome and coverage metrics for its landed records.

    The outcome is ``failed``, ``capped``, ``stopped_early`` or ``complete``. A fetch stopped early if a short or
    missing page ended pagination while the feed had records at later offsets. The extract job cannot detect this.
    """
    fetches_df = responses_df.groupBy("fetch_id").agg(
        F.min("max_rows").alias("max_rows"),
        F.count("*").alias("responses"),
        F.count_if(F.col("http_status") != HTTP_OK).alias("error_responses"),
    )
    pages_df = materialize(with_records(latest_responses(responses_df)))
    outcomes_df = checkpoint(fetch_outcomes(fetches_df, pages_df, page_size))
    landed_df = landed_pages(
        pages_df, broadcast_if_small(outcomes_df, outcomes_df.count()), page_size
    )
    max_offsets_df = (
        pages_df.filter(F.col("record_count") > 0)
        .groupBy("fetch_id")
        .agg(F.max("page_offset").alias("furthest"))
    )
    outcome = (
        F.when(has_failed(), "failed")
        .when(F.col("landed_rows") == F.col("max_rows"), "capped")
        .when(F.col("furthest") > F.col("next_offset"), "stopped_early")
        .otherwise("complete")
    )
    return (
        outcomes_df.join(max_offsets_df, "fetch_id", "left")
        .join(_aggregate_fetch_coverage(landed_df), "fetch_id", "left")
        .fillna(0, ["trips", "days_covered"])
        .select(
            "fetch_id",
            outcome.alias("outcome"),
            "responses",
            "error_responses",
            "landed_rows",
            (F.col("landed_rows") - F.col("trips")).alias("repeated_rows"),
            "last_pickup_ts",
            "days_covered",
        )
    )


def _aggregate_fetch_coverage(landed_df: DataFrame) -> DataFrame:
    typed_df = cast_records(
        landed_df.select("fetch_id", F.inline("records")), keep=["fetch_id"]
    )
    daily_df = (
        typed_df.select("fetch_id", *TRIP_KEY)
        .distinct()
        .groupBy("fetch_id", utc.date_of("pickup_ts").alias("pickup_date"))
        .agg(F.count("*").alias("trips"), F.max("pickup_ts").alias("last_pickup_ts"))
    )
    return daily_df.groupBy("fetch_id").agg(
        F.sum("trips").alias("trips"),
        F.max("last_pickup_ts").alias("last_pickup_ts"),
        F.count("pickup_date").alias("days_covered"),
    )
