"""Route duration percentiles and heavy hitters, with memory use independent of the number of trips."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.schemas import ROUTE_KEY

_DURATION_QUANTILES = {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99}

# A frequent-items sketch with m counters over n items has a count error of at most _COUNTER_ERROR * n / m.
_COUNTER_ERROR = 3.5

# Routes are sharded across this many sketches so that no single task merges them all. Each shard yields one row.
_SHARDS = 64


def route_durations(clean_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate duration percentiles per route and hour, as observed values with rank error up to ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "duration_min", list(_DURATION_QUANTILES.values()), accuracy
    )
    return (
        clean_df.filter(F.isnotnull("dolocationid") & (F.col("duration_min") > 0))
        .groupBy(*ROUTE_KEY, "pickup_hour")
        .agg(
            F.count("*").alias("trips"),
            *(estimates[i].alias(name) for i, name in enumerate(_DURATION_QUANTILES)),
        )
    )


def frequent_routes(
    clean_df: DataFrame, share: float = 0.002, tolerance: float = 0.001
) -> DataFrame:
    """Return every route with at least ``share`` of all trips, and none with less than ``share - tolerance``.

    Count error is at most ``tolerance`` times the trip total. The bounds are deterministic and hold for any row order.
    """
    if not 0 < tolerance < share:
        raise ValueError("tolerance must lie between 0 and share")
    num_counters = math.ceil(2 * _COUNTER_ERROR / tolerance)
    top_k = min(num_counters, math.ceil(1 / (share - tolerance)))
    shards_df = (
        clean_df.filter(F.isnotnull("dolocationid"))
        .select(F.concat_ws(" ", *ROUTE_KEY).alias("route"))
        .groupBy(F.pmod(F.hash("route"), F.lit(_SHARDS)))
        .agg(
            F.count("*").alias("trips"),
            F.expr(f"approx_top_k(route, {top_k}, {num_counters})").alias("heaviest"),
        )
    )
    zone_ids = (
        F.split("item", " ")[i].cast("int").alias(name)
        for i, name in enumerate(ROUTE_KEY)
    )
    return (
        shards_df.withColumn("total_trips", F.sum("trips").over(Window.partitionBy()))
        .select(F.inline("heaviest"), "total_trips")
        .filter(F.col("count") >= F.col("total_trips") * (share - tolerance / 2))
        .select(*zone_ids, F.col("count").alias("estimated_trips"), "total_trips")
    )
