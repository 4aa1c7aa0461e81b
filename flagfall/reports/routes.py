"""Route reports: summary statistics, fare outliers and congestion. A route is an origin-destination zone pair."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.totals import (
    as_decimal,
    merge_partial_sums,
    tally,
    partial_sum_to_double,
)
from flagfall.operators.joins import measured
from flagfall.operators.quantiles import (
    MEDIAN,
    exact_quantiles,
    grid_quantiles,
    value_counts,
)
from flagfall.operators.zones import ZoneLookup
from flagfall.schemas import ROUTE_KEY, TRIP_KEY, ZONE_NAMES
from flagfall.workspace import materialize

# Minimum number of trips needed to establish a baseline for a route.
MIN_ROUTE_TRIPS = 10

_TRAVEL_TIMES = {"median_duration": MEDIAN, "p90_duration": Fraction(9, 10)}
_FARE_QUARTILES = {"q1_fare": Fraction(1, 4), "q3_fare": Fraction(3, 4)}


def route_matrix(clean: DataFrame, zones: ZoneLookup) -> DataFrame:
    """Build the origin-destination matrix: volume, revenue, mean distance and exact travel-time quantiles per route."""
    by_duration_df = clean.groupBy(*ROUTE_KEY, "duration_min").agg(
        F.count("*").alias("trips"),
        tally("total_amount").alias("revenue"),
        tally("trip_distance").alias("miles"),
        F.count("trip_distance").alias("measured_trips"),
    )
    revenue = partial_sum_to_double(merge_partial_sums("revenue")).alias("revenue")
    mean_distance = F.try_divide(
        partial_sum_to_double(merge_partial_sums("miles")), F.sum("measured_trips")
    ).alias("mean_distance")
    routes_df = grid_quantiles(
        by_duration_df, ROUTE_KEY, "duration_min", _TRAVEL_TIMES, revenue, mean_distance
    )
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("pulocationid"))
    return zones.name_both_ends(routes_df).select(
        *ROUTE_KEY,
        *ZONE_NAMES,
        "trips",
        share.alias("share_of_origin"),
        "revenue",
        "mean_distance",
        *_TRAVEL_TIMES
    )


def route_fare_outliers(
    clean: DataFrame, spreads: int = 3, min_trips: int = MIN_ROUTE_TRIPS
) -> DataFrame:
    """Find trips whose fare is more than ``spreads`` interquartile ranges (IQRs) outside their route's quartiles.

    The IQR has a minimum of 1, so small deviations on a flat-fare route are not flagged as outliers.
    """
    trips_df = materialize(
        clean.dropna(subset=["dolocationid", "fare_amount"]).select(
            *TRIP_KEY, "fare_amount"
        )
    )
    quartiles_df = exact_quantiles(
        value_counts(trips_df, *ROUTE_KEY, "fare_amount"),
        ROUTE_KEY,
        "fare_amount",
        _FARE_QUARTILES,
    )
    eligible_routes_df = quartiles_df.filter(
        F.col("trips") >= min_trips
    ).withColumnRenamed("trips", "route_trips")

    def classify_fare(fare: Column, q1: Column, q3: Column) -> Column:
        margin = F.greatest(q3 - q1, F.lit(1)) * spreads
        is_high = fare - q3 > margin
        is_low = q1 - fare > margin
        return (
            F.when(is_high, "high")
            .when(is_low, "low")
            .when(~is_high & ~is_low, "usual")
        )

    # Filter out fares near the quartiles using doubles. Classify the rest using decimals, or doubles on overflow.
    fare_cols = F.col("fare_amount"), F.col("q1_fare"), F.col("q3_fare")
    return (
        trips_df.join(measured(eligible_routes_df), list(ROUTE_KEY))
        .filter(
            ~F.col("fare_amount").between(
                F.col("q1_fare") - spreads / 2, F.col("q3_fare") + spreads / 2
            )
        )
        .withColumn(
            "side",
            F.coalesce(
                classify_fare(*map(as_decimal, fare_cols)), classify_fare(*fare_cols)
            ),
        )
        .filter(F.col("side") != "usual")
        .select(*TRIP_KEY, "fare_amount", "route_trips", *_FARE_QUARTILES, "side")
    )


def congestion_index(clean: DataFrame, min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    """Compute the mean ratio of trip duration to the route's median, by pickup borough, weekday and hour."""
    group_cols = ("pu_borough", "day_of_week", "pickup_hour")
    duration = F.col("duration_min")
    median_duration = F.col("usual")
    trips = F.col("trips")
    eligible_trips_df = clean.filter(F.isnotnull("dolocationid") & (duration > 0))
    counts_df = materialize(
        value_counts(eligible_trips_df, *ROUTE_KEY, *group_cols, "duration_min")
    )

    by_duration_df = counts_df.groupBy(*ROUTE_KEY, duration).agg(
        F.sum(trips).alias("trips")
    )
    medians_df = grid_quantiles(
        by_duration_df, ROUTE_KEY, "duration_min", {"usual": MEDIAN}
    ).filter(trips >= min_trips)
    per_route_df = (
        counts_df.join(measured(medians_df.drop("trips")), list(ROUTE_KEY))
        .groupBy(*ROUTE_KEY, *group_cols)
        .agg(
            F.sum(trips).alias("trips"),
            F.sum(duration / median_duration * trips).alias("ratios"),
            F.sum(F.when(duration > 2 * median_duration, trips).otherwise(0)).alias(
                "slow_trips"
            ),
        )
    )
    return per_route_df.groupBy(*group_cols).agg(
        F.sum(trips).alias("trips"),
        F.count("*").alias("routes"),
        (F.sum("ratios") / F.sum(trips)).alias("mean_ratio"),
        F.sum("slow_trips").alias("slow_trips"),
    )
