"""Rejection audits: rules that fail together, rejection rates by meter vendor, and sensitivity to rule limits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.rows import record
from flagfall.functions.totals import (
    exact_sum,
    merge_partial_sums,
    tally,
    partial_sum_to_double,
)
from flagfall.operators.rules import RuleLimits, is_clean, with_reject_reason
from flagfall.operators.scorecard import rule_counts
from flagfall.session import create_local_df


def reject_combinations(validated_df: DataFrame) -> DataFrame:
    """Return the trip count, share of rejected trips and total amount for each combination of failed rules."""
    combinations_df = (
        validated_df.filter(~is_clean())
        .groupBy("reject_reason")
        .agg(F.count("*").alias("trips"), exact_sum("total_amount").alias("amount"))
    )
    # The unpartitioned window is safe because eight rules yield at most 255 combinations.
    total_rejected = F.sum("trips").over(Window.partitionBy())
    return combinations_df.select(
        "reject_reason",
        F.array_size(F.split("reject_reason", ",")).alias("rule_count"),
        "trips",
        (F.col("trips") / total_rejected).alias("share_of_rejected"),
        "amount",
    )


def vendor_daily_quality(validated_df: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Return each vendor's daily rejection rate and top failing rule, plus its rate over the prior ``lookback_days``."""
    daily_df = rule_counts(
        validated_df, ["vendorid", "pickup_date"]
    ).withColumnsRenamed({"total_rows": "trips", "rejected_rows": "rejected"})
    rule_sort_keys = F.transform(
        "by_rule", lambda entry: record(order=-entry["rows_failed"], rule=entry["rule"])
    )
    lookback_window = (
        Window.partitionBy("vendorid")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-lookback_days, -1)
    )
    prior_share = F.sum("rejected").over(lookback_window) / F.sum("trips").over(
        lookback_window
    )
    return daily_df.select(
        "vendorid",
        "pickup_date",
        "trips",
        "rejected",
        (F.col("rejected") / F.col("trips")).alias("reject_share"),
        F.when(F.col("rejected") > 0, F.array_min(rule_sort_keys)["rule"]).alias(
            "top_rule"
        ),
        F.when(F.isnotnull("pickup_date"), prior_share).alias("prior_share"),
    )


def rule_limit_sweep(
    validated_df: DataFrame,
    minutes: Sequence[int] = (60, 120, 180, 360, 720, 1440),
    mph: Sequence[int] = (40, 60, 80, 100, 150),
) -> DataFrame:
    """Compute clean trip counts and revenue for each pair of limits, to help choose limits for a quarantine replay.

    Each trip is counted once, under the strictest limits it passes. Cumulative sums then cover all looser pairs.
    """
    limit_cols = {
        "max_minutes": _lowest_passing_limit("duration_min", minutes),
        "max_mph": _lowest_passing_limit("avg_mph", mph),
    }
    passing_df = (
        with_reject_reason(validated_df, RuleLimits(max(minutes), max(mph)).rules())
        .filter(is_clean())
        .withColumns(limit_cols)
    )
    limit_pairs = {(max_minutes, max_mph) for max_minutes in minutes for max_mph in mph}
    sweep_df = create_local_df(
        validated_df.sparkSession, limit_pairs, dict.fromkeys(limit_cols, "int")
    ).join(
        passing_df.groupBy(*limit_cols).agg(
            F.count("*").alias("trips"), tally("total_amount").alias("money")
        ),
        list(limit_cols),
        "left",
    )
    for partition_col, order_col in (limit_cols, reversed(limit_cols)):
        window = Window.partitionBy(partition_col).orderBy(order_col)
        sweep_df = sweep_df.withColumns(
            {
                "trips": F.sum("trips").over(window),
                "money": merge_partial_sums("money", window),
            }
        )
    clean_trips = F.coalesce("trips", F.lit(0)).alias("clean_trips")
    return sweep_df.select(
        *limit_cols, clean_trips, partial_sum_to_double("money").alias("clean_revenue")
    )


def _lowest_passing_limit(col_name: str, limits: Sequence[int]) -> Column:
    """Return the lowest limit that the column value does not exceed. Nulls pass every limit."""
    return F.coalesce(
        *(
            F.when(F.isnull(col_name) | (F.col(col_name) <= limit), limit)
            for limit in sorted(limits)
        )
    )
