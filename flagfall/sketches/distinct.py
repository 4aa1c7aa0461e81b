"""Approximate distinct trip and route counts from daily HyperLogLog sketches, avoiding a deduplication shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions import utc
from flagfall.functions.keys import fingerprint
from flagfall.schemas import ROUTE_KEY, TRIP_KEY

# 2^15 registers: at most about 16 KB per sketch, with a standard error of about 0.6%.
REGISTER_BITS = 15

_DISTINCT_KEYS = {"trips": TRIP_KEY, "routes": ROUTE_KEY}


def daily_sketches(typed_df: DataFrame) -> DataFrame:
    """Compute the record count and HLL sketches of the trip and route keys for each pickup date."""
    daily_df = typed_df.groupBy(utc.date_of("pickup_ts").alias("period_start")).agg(
        F.count("pickup_ts").alias("records"),
        *(
            F.hll_sketch_agg(fingerprint(key), REGISTER_BITS).alias(name)
            for name, key in _DISTINCT_KEYS.items()
        ),
    )
    return daily_df.filter(F.col("records") > 0)


def distinct_counts(daily_df: DataFrame) -> DataFrame:
    """Estimate daily, monthly and overall distinct counts from daily sketches. Each key counts once per period."""
    merge_aggs = [F.coalesce(F.sum("records"), F.lit(0)).alias("records")]
    merge_aggs += [F.hll_union_agg(name).alias(name) for name in _DISTINCT_KEYS]
    sketches_by_grain = {
        "day": daily_df,
        "month": daily_df.groupBy(
            F.trunc("period_start", "month").alias("period_start")
        ).agg(*merge_aggs),
        "all": daily_df.agg(
            F.lit(None).cast("date").alias("period_start"), *merge_aggs
        ),
    }
    estimates = [
        F.hll_sketch_estimate(name).alias(f"distinct_{name}") for name in _DISTINCT_KEYS
    ]
    daily_counts_df, monthly_counts_df, overall_counts_df = (
        sketches_df.select(
            F.lit(grain).alias("grain"), "period_start", "records", *estimates
        )
        for grain, sketches_df in sketches_by_grain.items()
    )
    return daily_counts_df.union(monthly_counts_df).union(overall_counts_df)
