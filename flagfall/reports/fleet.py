"""Fleet activity reports: net flow by zone, concurrent trips, wait times and demand spikes."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flagfall.functions import utc
from flagfall.functions.rows import explode_structs, record
from flagfall.functions.totals import merge_partial_sums, tally, partial_sum_to_double
from flagfall.workspace import checkpoint

_MINUTE_MICROS = utc.MINUTE * utc.MICROS
_HOUR_MICROS = utc.HOUR * utc.MICROS

# Partitioning events by location and time slice reduces skew by spreading the busiest location across many tasks.
_SLICE_SECONDS = 10 * utc.MINUTE
_SLICE_MICROS = _SLICE_SECONDS * utc.MICROS


def zone_net_flow(clean: DataFrame) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) per zone and clock hour, with a running total since midnight."""
    events = explode_structs(
        record(zone_id="pulocationid", instant="pickup_ts", arrives=False),
        record(zone_id="dolocationid", instant="dropoff_ts", arrives=True),
    )
    hourly_df = (
        clean.filter(F.isnotnull("dolocationid"))
        .select(events)
        .groupBy(
            "zone_id",
            utc.time_bucket_start(utc.time_bucket("instant", utc.HOUR), utc.HOUR).alias(
                "hour_start"
            ),
        )
        .agg(
            F.count_if(~F.col("arrives")).alias("pickups"),
            F.count_if("arrives").alias("dropoffs"),
        )
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
    )
    day_window = Window.partitionBy("zone_id", utc.date_of("hour_start")).orderBy(
        "hour_start"
    )
    return hourly_df.withColumn("day_balance", F.sum("net_inflow").over(day_window))


def trips_in_progress(clean: DataFrame) -> DataFrame:
    """Compute active trips, occupied minutes and peak concurrency per pickup borough and clock hour.

    Trips are split at hour boundaries into at most seven segments. Their start and end events are shuffled once and
    summed cumulatively within each time slice. One row per slice then carries the active count forward to the next.
    """
    start = F.unix_micros("pickup_ts")
    end = F.unix_micros("dropoff_ts")
    hours = F.sequence(
        utc.time_bucket("pickup_ts", utc.HOUR),
        utc.time_bucket(F.timestamp_micros(end - 1), utc.HOUR),
    )
    hour_start = F.col("hour") * _HOUR_MICROS
    segment_start = F.greatest(start, hour_start)
    segment_end = F.least(end, hour_start + _HOUR_MICROS)
    events = explode_structs(
        record(
            instant=segment_start,
            change=1,
            micros=(segment_end - segment_start).cast("double"),
        ),
        record(instant=segment_end, change=-1, micros=None),
    )
    slice_keys = ["hour", "pu_borough", "slice"]
    slices_df = (
        clean.filter(start < end)
        .select("pu_borough", "pickup_ts", "dropoff_ts", F.explode(hours).alias("hour"))
        .select("pu_borough", "hour", events)
        .withColumn("slice", F.floor((F.col("instant") - hour_start) / _SLICE_MICROS))
        .withColumn(
            "gain",
            F.sum("change").over(Window.partitionBy(slice_keys).orderBy("instant")),
        )
        .groupBy(slice_keys)
        .agg(
            F.sum("change").alias("change"),
            F.count("micros").alias("entering"),
            F.sum("micros").alias("micros"),
            F.max(record(gain="gain", minus_instant=-F.col("instant"))).alias("top"),
        )
    )
    active_at_start = F.sum("change").over(
        Window.partitionBy("hour", "pu_borough").orderBy("slice")
    ) - F.col("change")
    peak = F.max(
        record(
            under_way=F.col("carried") + F.col("top.gain"),
            minus_instant="top.minus_instant",
        )
    )
    return (
        slices_df.withColumn("carried", active_at_start)
        .groupBy("hour", "pu_borough")
        .agg(
            utc.time_bucket_start(F.col("hour"), utc.HOUR).alias("hour_start"),
            F.sum("entering").alias("trips"),
            (F.sum("micros") / _MINUTE_MICROS).alias("occupied_minutes"),
            peak["under_way"].alias("peak_trips"),
            F.timestamp_micros(-peak["minus_instant"]).alias("peak_at"),
        )
        .drop("hour")
    )


def wait_after_dropoff(clean: DataFrame, max_wait_minutes: int = 60) -> DataFrame:
    """Compute the mean wait for the zone's next pickup and its mean total amount, per dropoff zone and hour of day.

    This is a forward as-of match without a join. Events are shuffled once by zone and time slice, and most dropoffs
    match within their slice. One row per slice passes its first pickup and unmatched dropoff times to a second stage.
    """
    max_wait_micros = max_wait_minutes * _MINUTE_MICROS
    events = explode_structs(
        record(zone_id="dolocationid", time="dropoff_ts", is_dropoff=True, total=None),
        record(
            zone_id="pulocationid",
            time="pickup_ts",
            is_dropoff=False,
            total="total_amount",
        ),
    )
    timeline_df = (
        clean.select(events)
        .filter(F.isnotnull("zone_id"))
        .withColumn("slice", utc.time_bucket("time", _SLICE_SECONDS))
        .repartition("zone_id", "slice")
        .groupBy("zone_id", "slice", F.unix_micros("time").alias("instant"))
        .agg(
            F.count_if("is_dropoff").alias("dropoffs"),
            F.when(
                ~F.every("is_dropoff"),
                record(instant=F.unix_micros("time"), total=F.max("total")),
            ).alias("pickup"),
        )
        .withColumn("next", _next_pickup(["zone_id", "slice"], "instant"))
    )
    is_unmatched = F.isnull("next") & (F.col("dropoffs") > 0)
    slices_df = timeline_df.groupBy("zone_id", "slice").agg(
        F.min("pickup").alias("pickup"),
        F.collect_list(F.when(is_unmatched, F.struct("instant", "dropoffs"))).alias(
            "open"
        ),
        record(dropoffs=F.sum("dropoffs"), **_wait_totals(max_wait_micros)).alias(
            "closed"
        ),
    )

    # Replicate each slice to earlier days within the maximum wait, so each day can be processed independently.
    slice_start = F.col("slice") * _SLICE_SECONDS
    first_day = F.floor((slice_start - max_wait_minutes * utc.MINUTE) / utc.DAY)
    day = F.floor(slice_start / utc.DAY)
    first_row_totals = F.when(F.col("pos") > 0, None).otherwise(F.col("closed"))
    cross_slice_df = (
        slices_df.withColumn("day", F.explode(F.sequence(first_day, day)))
        .withColumn("next", _next_pickup(["zone_id", "day"], "slice"))
        .filter((F.col("day") == day) & (F.col("closed.dropoffs") > 0))
        .select("zone_id", "slice", "next", "closed", F.posexplode_outer("open"))
        .select("zone_id", "slice", "next", "col.*", first_row_totals.alias("closed"))
    )
    cross_slice_totals = _wait_totals(max_wait_micros)
    matched_count, priced_count = (
        F.sum(f"closed.{name}") + cross_slice_totals[name]
        for name in ("matched", "priced")
    )
    wait_minutes, total_amount = (
        partial_sum_to_double(merge_partial_sums(f"closed.{name}"))
        + partial_sum_to_double(cross_slice_totals[name])
        for name in ("minutes", "total")
    )
    hour = utc.hour_of(utc.time_bucket_start(F.col("slice"), _SLICE_SECONDS))
    return cross_slice_df.groupBy(
        F.col("zone_id").alias("dolocationid"), hour.alias("dropoff_hour")
    ).agg(
        F.sum("closed.dropoffs").alias("dropoffs"),
        matched_count.alias("matched"),
        F.try_divide(wait_minutes, matched_count).alias("mean_wait_min"),
        F.try_divide(total_amount, priced_count).alias("mean_next_total"),
    )


def _next_pickup(partition_cols: list[str], order_col: str) -> Column:
    """Return the first non-null ``pickup`` after the current row in its window partition."""
    lookahead_window = (
        Window.partitionBy(partition_cols)
        .orderBy(F.desc(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last("pickup", ignorenulls=True).over(lookahead_window)


def _wait_totals(max_wait_micros: int) -> dict[str, Column]:
    """Build aggregates over the ``dropoffs`` whose ``next`` pickup is within the maximum wait of their ``instant``."""
    wait_micros = F.col("next.instant") - F.col("instant")
    matched_count = F.when(wait_micros <= max_wait_micros, F.col("dropoffs")).otherwise(
        0
    )
    return {
        "matched": F.sum(matched_count),
        "priced": F.sum(matched_count * F.isnotnull("next.total").cast("int")),
        "minutes": tally(matched_count * (wait_micros / _MINUTE_MICROS)),
        "total": tally(matched_count * F.col("next.total")),
    }


def demand_spikes(
    clean: DataFrame, min_score: float = 4, weeks: int = 4, min_weeks: int = 3
) -> DataFrame:
    """Find hours when a zone's pickups far exceed its mean for the same weekday and hour of the previous ``weeks``.

    The baseline uses only earlier dates with at least one trip citywide, so data gaps do not cause false positives.
    """
    counts_df = checkpoint(
        clean.groupBy("pulocationid", "pickup_date", "pickup_hour").agg(
            F.count("*").alias("trips")
        )
    )

    def build_lookback_window(*partition_cols: str) -> WindowSpec:
        weekday_window = Window.partitionBy(*partition_cols, F.weekday("pickup_date"))
        return weekday_window.orderBy(F.unix_date("pickup_date")).rangeBetween(
            -7 * weeks, -7
        )

    dates_df = counts_df.select("pickup_date").distinct()
    baselines_df = dates_df.withColumn(
        "baseline_days", F.count("*").over(build_lookback_window()).cast("int")
    )
    return (
        counts_df.withColumn(
            "before",
            F.sum("trips").over(build_lookback_window("pulocationid", "pickup_hour")),
        )
        .join(baselines_df.filter(F.col("baseline_days") >= min_weeks), "pickup_date")
        .withColumn(
            "expected", F.try_divide(F.coalesce("before", F.lit(0)), "baseline_days")
        )
        .withColumn(
            "score",
            (F.col("trips") - F.col("expected")) / F.sqrt(F.col("expected") + 1),
        )
        .filter(F.col("score") >= min_score)
        .select(
            "pulocationid",
            "pickup_date",
            "pickup_hour",
            "trips",
            "baseline_days",
            "expected",
            "score",
        )
    )
