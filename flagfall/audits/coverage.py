"""Coverage audits for the clean table: zones without a valid borough, and month-over-month distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.totals import exact_sum
from flagfall.operators.months import beside_previous_month, pickup_month
from flagfall.operators.zones import UNKNOWN_BOROUGH, ZoneLookup

DRIFT_FIELDS = (
    "vendorid",
    "payment_type",
    "passenger_count",
    "pulocationid",
    "pickup_hour",
    "distance_band",
)


def unmatched_zones(clean: DataFrame, zones: ZoneLookup) -> DataFrame:
    """Return pickup and dropoff zone ids without a valid borough, with their trip count, amount and date range."""
    zone_id_by_trip_end = F.create_map(
        F.lit("pickup"), "pulocationid", F.lit("dropoff"), "dolocationid"
    )
    zone_stats_df = (
        clean.select(
            F.explode(zone_id_by_trip_end).alias("trip_end", "zone_id"),
            "total_amount",
            "pickup_date",
        )
        .groupBy("trip_end", "zone_id")
        .agg(
            F.count("*").alias("trips"),
            exact_sum("total_amount").alias("amount"),
            F.min("pickup_date").alias("first_date"),
            F.max("pickup_date").alias("last_date"),
        )
    )
    problem = (
        F.when(F.isnull("zone_id"), "null_id")
        .when(F.isnull("listed"), "not_in_lookup")
        .when(F.isnull("borough"), "null_borough")
        .when(F.col("borough") == UNKNOWN_BOROUGH, "unknown_borough")
    )
    return (
        zone_stats_df.join(
            zones.join_side().withColumn("listed", F.lit(True)), "zone_id", "left"
        )
        .select(
            "trip_end",
            "zone_id",
            problem.alias("problem"),
            "trips",
            "amount",
            "first_date",
            "last_date",
        )
        .dropna(subset="problem")
    )


def month_drift(clean: DataFrame, fields: Sequence[str] = DRIFT_FIELDS) -> DataFrame:
    """Compute each field's month-over-month total variation distance and count values that appeared or disappeared."""
    field_values = F.array(
        *(
            F.struct(F.lit(name), F.col(name).cast("string").alias("value"))
            for name in fields
        )
    )
    value_counts_df = (
        clean.select(
            pickup_month(), F.inline(field_values).alias("field_name", "value")
        )
        .groupBy("month_start", "field_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    field_window = Window.partitionBy("month_start", "field_name")
    curr_rows = F.col("rows")
    prev_rows = F.col("previous_rows")
    return (
        beside_previous_month(value_counts_df, ["field_name", "value"], ["rows"])
        .fillna(0, ["rows", "previous_rows"])
        .withColumns(
            {
                "trips": F.sum(curr_rows).over(field_window),
                "previous_trips": F.sum(prev_rows).over(field_window),
            }
        )
        .filter((F.col("trips") > 0) & (F.col("previous_trips") > 0))
        .groupBy("month_start", "field_name", "trips", "previous_trips")
        .agg(
            (
                F.sum(
                    F.abs(
                        curr_rows / F.col("trips") - prev_rows / F.col("previous_trips")
                    )
                )
                / 2
            ).alias("drift"),
            F.count_if(prev_rows == 0).alias("new_values"),
            F.count_if(curr_rows == 0).alias("lost_values"),
        )
    )
