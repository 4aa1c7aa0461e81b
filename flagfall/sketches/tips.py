"""Tip quantiles for any period, computed from daily KLL sketches without rescanning the trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.operators.months import pickup_month
from flagfall.schemas import CARD

# About 25 KB per sketch at most, with a rank error of about 0.3%.
SKETCH_SIZE = 1000

_GROUP = ("pu_borough", "distance_band")
_QUANTILES = {"p25_tip_pct": 0.25, "median_tip_pct": 0.5, "p90_tip_pct": 0.9}


def daily_sketches(clean_df: DataFrame) -> DataFrame:
    """Build a KLL sketch of card tips, as a percentage of the fare, per pickup date, borough and distance band."""
    return (
        clean_df.filter((F.col("payment_type") == CARD) & F.isnotnull("tip_pct"))
        .groupBy("pickup_date", *_GROUP)
        .agg(
            F.count("*").alias("trips"),
            F.kll_sketch_agg_double(F.col("tip_pct") * 100, SKETCH_SIZE).alias("tips"),
        )
    )


def tip_quantiles(daily_df: DataFrame) -> DataFrame:
    """Estimate tip quantiles per borough, distance band and month, plus all-time rows with a null ``month_start``."""
    rollup_month = F.explode(F.array(pickup_month(), F.lit(None)))
    merged_df = (
        daily_df.withColumn("month_start", rollup_month)
        .groupBy(*_GROUP, "month_start")
        .agg(
            F.sum("trips").alias("trips"),
            F.kll_merge_agg_double("tips", SKETCH_SIZE).alias("tips"),
        )
    )
    estimates = (
        F.kll_sketch_get_quantile_double("tips", F.lit(p)).alias(name)
        for name, p in _QUANTILES.items()
    )
    return merged_df.select(*_GROUP, "month_start", "trips", *estimates)
