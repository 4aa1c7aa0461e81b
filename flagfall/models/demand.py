"""Forecasts of each zone's hourly pickups.

Demand has weekly seasonality, but most zones have too few trips to estimate their own weekly profile. Each estimate
is therefore shrunk toward a coarser one, more strongly when its counts are sparse: the citywide weekly profile is
scaled to the zone, then adjusted by the zone's hour of day and finally by its hour of week, which captures recurring
weekly peaks. Every trip before the cutoff is used, weighted by its date.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flagfall.functions import utc
from flagfall.workspace import checkpoint

_HOURS_PER_WEEK = 7 * 24

# Prior strength: an adjustment gets half weight when this many pickups are expected in the hours it covers.
_PRIOR_PICKUPS = 5.0

# A date with this share of the typical daily volume gets half weight: missing data or bad timestamps are as likely
# a cause as low demand.
_LOW_VOLUME_DAY_SHARE = 0.1


def forecast(
    clean: DataFrame, cutoff: dt.date, days: int = 14, half_weight_days: float = 56
) -> DataFrame:
    """Return hourly forecast and actual pickups from midnight on ``cutoff``, for each zone with an earlier trip.

    Date weights decay with age, reaching one half at ``half_weight_days`` before the latest normal-volume date.
    """
    hour = F.col("hour")
    first_hour = (cutoff - dt.date(1970, 1, 1)).days * 24
    counts = checkpoint(
        clean.groupBy(
            "pulocationid", utc.time_bucket("pickup_ts", utc.HOUR).alias("hour")
        ).agg(F.count("*").alias("trips"))
    )
    rates = _weekly_rates(
        counts.filter(hour < first_hour).withColumn("day", F.floor(hour / 24)),
        half_weight_days,
    )

    forecast_hours = F.filter(
        F.sequence(F.lit(first_hour), F.lit(first_hour + 24 * days - 1)),
        lambda forecast_hour: F.pmod(forecast_hour, F.lit(_HOURS_PER_WEEK))
        == F.col("week_hour"),
    )
    return (
        rates.withColumn("hour", F.explode(forecast_hours.cast("array<bigint>")))
        .join(counts.filter(hour >= first_hour), ["pulocationid", "hour"], "left")
        .select(
            "pulocationid",
            utc.time_bucket_start(hour, utc.HOUR).alias("hour_start"),
            F.coalesce("trips", F.lit(0)).alias("actual_trips"),
            F.col("rate").alias("forecast_trips"),
        )
    )


def _day_weights(history: DataFrame, half_weight_days: float) -> DataFrame:
    """Return a positive ``weight`` per ``day`` that decays smoothly with age and with implausibly low volume."""
    trips = F.col("trips")
    volumes = history.groupBy("day").agg(F.sum(trips).alias("trips"))
    # Trip-weighted geometric mean of daily volume, which is robust to many near-empty outlier dates.
    typical_volume = volumes.agg(
        F.exp(F.sum(trips * F.log(trips)) / F.sum(trips))
    ).scalar()
    scored_days = volumes.withColumn(
        "fullness", 1 / (1 + F.pow(_LOW_VOLUME_DAY_SHARE * typical_volume / trips, 4))
    )
    age = scored_days.filter(F.col("fullness") >= 0.5).agg(
        F.max("day")
    ).scalar() - F.col("day")
    weight = F.col("fullness") / (1 + F.pow(age / half_weight_days, 2))
    return checkpoint(scored_days.select("day", weight.alias("weight")))


def _weekly_rates(history: DataFrame, half_weight_days: float) -> DataFrame:
    """Estimate each zone's pickups in each of the 168 hours of the week, indexed from the epoch's weekday."""
    week_hour = F.col("week_hour")
    weights = _day_weights(history, half_weight_days)
    observed = (
        history.join(weights, "day")
        .groupBy(
            "pulocationid", F.pmod("hour", F.lit(_HOURS_PER_WEEK)).alias("week_hour")
        )
        .agg(F.sum(F.col("trips") * F.col("weight")).alias("trips"))
    )
    weekday_exposure = weights.groupBy(F.pmod("day", F.lit(7)).alias("weekday")).agg(
        F.sum("weight").alias("seen")
    )
    grid = (
        history.select("pulocationid")
        .distinct()
        .withColumn(
            "week_hour", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1)))
        )
        .join(observed, ["pulocationid", "week_hour"], "left")
        .join(weekday_exposure, F.floor(week_hour / 24) == F.col("weekday"), "left")
        .fillna(0, ["trips", "seen"])
    )
    zone_window = Window.partitionBy("pulocationid")
    city_rate = F.coalesce(
        _mean_rate(Window.partitionBy(week_hour)),
        _mean_rate(Window.partitionBy(week_hour % 24)),
        F.lit(0.0),
    )
    return (
        grid.withColumn("rate", city_rate)
        .withColumn("rate", _posterior_rate(zone_window, credible_pickups=1.0))
        .withColumn(
            "rate",
            _posterior_rate(
                Window.partitionBy("pulocationid", week_hour % 24), _PRIOR_PICKUPS
            ),
        )
        .withColumn(
            "rate",
            _posterior_rate(
                Window.partitionBy("pulocationid", week_hour), _PRIOR_PICKUPS
            ),
        )
        .select("pulocationid", week_hour, "rate")
    )


def _mean_rate(window: WindowSpec) -> Column:
    return F.try_divide(F.sum("trips").over(window), F.sum("seen").over(window))


def _posterior_rate(window: WindowSpec, credible_pickups: float) -> Column:
    """Scale ``rate`` by the ratio of observed to expected pickups in the window, as a gamma-Poisson posterior mean."""
    observed, expected = (
        F.sum(pickups).over(window)
        for pickups in (F.col("trips"), F.col("rate") * F.col("seen"))
    )
    return F.col("rate") * (observed + credible_pickups) / (expected + credible_pickups)
