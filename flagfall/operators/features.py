"""Metrics and calendar features derived from typed trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions import utc
from flagfall.functions.totals import fast_round

# Distance bands with their exclusive upper bounds in miles, plus labels for longer and missing distances.
DISTANCE_BANDS = {"0-1 mi": 1, "1-3 mi": 3, "3-10 mi": 10}
LONGEST_BAND = "10+ mi"
UNKNOWN_BAND = "unknown"

# Rate codes of the fixed airport tariffs.
AIRPORT_RATE_CODES = (2, 3)


def trip_seconds() -> Column:
    """Return the trip duration in seconds, truncating both timestamps to whole seconds first."""
    return F.unix_seconds("dropoff_ts") - F.unix_seconds("pickup_ts")


def with_duration_and_speed(trips: DataFrame) -> DataFrame:
    """Add ``duration_min`` (two decimals) and ``avg_mph`` (one decimal, computed from the rounded duration)."""
    # Multiples of 1/60 never produce a rounding tie at two decimals, so rint is equivalent to round.
    with_duration = trips.withColumn(
        "duration_min", F.rint(trip_seconds() * 100 / utc.MINUTE) / 100
    )
    hours = _positive_or_null(F.col("duration_min")) / 60
    return with_duration.withColumn(
        "avg_mph", fast_round(F.col("trip_distance") / hours, 1)
    )


def with_key_features(trips: DataFrame) -> DataFrame:
    """Add the features that depend only on the trip key: duration, speed, hour, weekday, distance band and date."""
    pickup_date = utc.date_of("pickup_ts")
    return with_duration_and_speed(trips).withColumns(
        {
            "pickup_hour": utc.hour_of("pickup_ts"),
            "day_of_week": F.dayname(pickup_date),
            "distance_band": _distance_band(F.col("trip_distance")),
            "pickup_date": pickup_date,
        }
    )


def with_features(trips: DataFrame) -> DataFrame:
    """Add all eight derived columns: the trip key features, the tip as a fraction of the fare, and the airport flag."""
    airport_conditions = (
        F.col("ratecodeid").isin(*AIRPORT_RATE_CODES),
        F.col("airport_fee") > 0,
    )
    return with_key_features(trips).withColumns(
        {
            "tip_pct": F.col("tip_amount") / _positive_or_null(F.col("fare_amount")),
            "is_airport_trip": F.greatest(*airport_conditions, F.lit(False)),
        }
    )


def _distance_band(miles: Column) -> Column:
    band = F.when(miles.isNull(), UNKNOWN_BAND)
    for label, upper_bound in DISTANCE_BANDS.items():
        band = band.when(miles < upper_bound, label)
    return band.otherwise(LONGEST_BAND)


def _positive_or_null(value: Column) -> Column:
    return F.when(value > 0, value)
