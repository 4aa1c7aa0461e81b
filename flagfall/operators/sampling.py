"""Deterministic sampling: the first rows of each month, as in a capped extract, or a sample stratified by day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions import utc
from flagfall.functions.keys import fingerprint
from flagfall.operators.dedupe import GROUPING_KEY, version
from flagfall.operators.joins import measured
from flagfall.operators.months import MONTHLY_ROW_CAP
from flagfall.operators.running import running_sum, with_running
from flagfall.schemas import TRIP_KEY, TYPED_SCHEMA
from flagfall.workspace import materialize

_HASH_BUCKET_BITS = 16


def limit_per_month(typed: DataFrame, max_rows: int = MONTHLY_ROW_CAP) -> DataFrame:
    """Return the earliest ``max_rows`` records of each month, ranked deterministically by their values.

    Hourly counts, which read only the pickup time, identify the hour in which each month reaches its cap. Only records
    up to that hour are shuffled. Identical records are ranked as one row, so no single task has to sort a whole month
    or a heavily duplicated record.
    """
    bucketed = typed.select(
        utc.month_of("pickup_ts").alias("month_start"),
        utc.time_bucket("pickup_ts", utc.HOUR).alias("hour"),
        *TYPED_SCHEMA,
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("month_start").orderBy("hour")
    ) - F.col("count")
    needed_hours = (
        bucketed.groupBy("month_start", "hour")
        .count()
        .select(F.when(preceding_count < max_rows, F.col("hour")).alias("needed_hour"))
        .dropna()
    )
    # The join is null-safe only to stop Spark inferring an IsNotNull filter, which would reparse every pickup time.
    candidates = bucketed.join(
        measured(needed_hours),
        F.col("hour").eqNullSafe(F.col("needed_hour")),
        "left_semi",
    )

    nulls_last_keys = [
        part
        for name in GROUPING_KEY
        for part in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]
    distinct_records = (
        candidates.groupBy("month_start", *TYPED_SCHEMA)
        .agg(F.count("*").alias("copies"))
        .withColumn("order", F.struct(*nulls_last_keys, version().alias("version")))
    )
    ranked = with_running(
        distinct_records,
        ["month_start"],
        ["pickup_ts", "order"],
        {"last_rank": running_sum("copies")},
    )
    first_rank = F.col("last_rank") - F.col("copies") + 1
    ranks = F.sequence(first_rank, F.least("last_rank", F.lit(max_rows)))
    return ranked.filter(first_rank <= max_rows).select(
        "month_start", F.explode(ranks).alias("month_rank"), *TYPED_SCHEMA
    )


def stratified_sample(
    trips: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample ceil(n / ``downsample_factor``) of each day's n distinct trips, with weights that sum to n.

    Each day's trips with the lowest seeded key hashes are selected. Hashes are grouped into 65,536 buckets by their
    leading bits. Bucket counts are enough to include or exclude every bucket except the boundary bucket, where the
    day's quota is reached, so only that one is sorted.
    """
    hashed = materialize(
        trips.select(
            *TRIP_KEY,
            utc.date_of("pickup_ts").alias("pickup_date"),
            fingerprint(seed=seed).alias("ticket"),
        )
    )
    hashed = hashed.dropna(subset="pickup_date").withColumn(
        "lot", F.shiftright("ticket", 64 - _HASH_BUCKET_BITS)
    )

    day_window = Window.partitionBy("pickup_date")
    boundary_buckets = (
        hashed.groupBy("pickup_date", F.col("lot").alias("last_lot"))
        .count()
        .withColumns(
            {
                "trips": F.sum("count").over(day_window),
                "reached": F.sum("count").over(day_window.orderBy("last_lot")),
            }
        )
        .withColumn("quota", F.ceil(F.col("trips") / downsample_factor))
        .withColumn("places_left", F.col("quota") - F.col("reached") + F.col("count"))
        .filter(F.col("places_left").between(1, F.col("count")))
        .select(
            "pickup_date",
            "last_lot",
            "places_left",
            (F.col("trips") / F.col("quota")).alias("weight"),
        )
    )
    joined = hashed.join(measured(boundary_buckets), "pickup_date")
    boundary_sample = (
        joined.filter(F.col("lot") == F.col("last_lot"))
        .withColumn(
            "place", F.row_number().over(day_window.orderBy("ticket", *TRIP_KEY))
        )
        .filter(F.col("place") <= F.col("places_left"))
    )
    columns = [*TRIP_KEY, "pickup_date", "weight"]
    return (
        joined.filter(F.col("lot") < F.col("last_lot"))
        .select(columns)
        .union(boundary_sample.select(columns))
    )
