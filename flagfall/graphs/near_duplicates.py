"""Detect near-duplicate trips that were resent with clock drift and are missed by exact deduplication.

Two trips match if all their non-timestamp key columns are equal and both their pickup and dropoff times are within
the tolerance. To avoid pairwise comparison, trips are treated as (pickup, dropoff) points and bucketed into a grid
whose cell width is the tolerance: all trips in a cell match, and any other match must be in an adjacent cell.
Duplicate groups are the connected components of the cells.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions import utc
from flagfall.functions.keys import fingerprint
from flagfall.functions.rows import explode_structs, record
from flagfall.graphs.components import label_components
from flagfall.operators.joins import measured
from flagfall.operators.running import running_min, with_running
from flagfall.schemas import TRIP_KEY
from flagfall.session import scoped_shuffle_partitions
from flagfall.workspace import materialize, materialize_and_clean_up

_TIMESTAMP_COLUMNS = ("pickup_ts", "dropoff_ts")
_RIDE_KEY = (
    "total_amount",
    "trip_distance",
    "pulocationid",
    "dolocationid",
    "vendorid",
)

# (pickup, dropoff) offsets to four of a cell's eight neighbours; the other four are covered by symmetry.
_NEIGHBOR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def near_duplicate_groups(trips: DataFrame, tolerance_seconds: int = 30) -> DataFrame:
    """Return trips that match directly or transitively, with their group's size and earliest member.

    Exact duplicates in ``trips`` are counted once.
    """
    members = materialize_and_clean_up(lambda: _label_groups(trips, tolerance_seconds))
    timestamps = F.struct(*_TIMESTAMP_COLUMNS)
    groups = members.groupBy("cell").agg(
        F.count("*").alias("group_size"), F.min(timestamps).alias("first")
    )
    return members.join(
        measured(groups.filter(F.col("group_size") > 1)), "cell"
    ).select(
        *TRIP_KEY,
        "group_size",
        *(F.col(f"first.{name}").alias(f"group_{name}") for name in _TIMESTAMP_COLUMNS),
        (timestamps == F.col("first")).alias("is_first"),
    )


def _label_groups(trips: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Return candidate duplicates, each labelled with its group's representative ``cell``."""
    trip_keys = materialize(trips.select(*TRIP_KEY)).dropna(
        subset=list(_TIMESTAMP_COLUMNS)
    )
    x, y = (utc.time_bucket(name, tolerance_seconds) for name in _TIMESTAMP_COLUMNS)
    cell = record(x=x, y=y, ride=F.struct(*_RIDE_KEY))
    # Candidate filtering explodes each trip into two bucket pairs, doubling the rows to shuffle.
    with scoped_shuffle_partitions(trips.sparkSession, 2 * trip_keys.count()):
        points = materialize(
            _filter_candidates(trip_keys, tolerance_seconds)
            .distinct()
            .withColumn("cell", cell)
        )
    return label_components(
        points, "cell", _find_linked_cells(points, tolerance_seconds)
    )


def _filter_candidates(trip_keys: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Keep the few trips that share a ride key with another trip in the same or an adjacent pickup bucket."""
    bucketed = trip_keys.withColumns(
        {
            "ride": fingerprint(_RIDE_KEY),
            "slot": utc.time_bucket("pickup_ts", tolerance_seconds),
        }
    )
    pickups_differ, dropoffs_differ = (
        F.min(name) != F.max(name) for name in _TIMESTAMP_COLUMNS
    )
    candidate_buckets = (
        bucketed.withColumn("first_slot", F.expr("explode(array(slot - 1, slot))"))
        .groupBy("ride", "first_slot")
        .agg((pickups_differ | dropoffs_differ).alias("shared"))
        .filter("shared")
        .selectExpr("ride", "explode(array(first_slot, first_slot + 1)) AS slot")
    )
    return bucketed.join(
        measured(candidate_buckets), ["ride", "slot"], "left_semi"
    ).select(*TRIP_KEY)


def _find_linked_cells(points: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Return the pairs of adjacent cells connected by at least one pair of matching trips.

    A point matches one in the neighbouring (far) cell if that point's offset within its own cell is no greater along
    each axis of the step. For cells sharing a side, comparing their extreme offsets is enough. Diagonal neighbours
    need a running minimum of the dropoff offset, ordered by the pickup offset.
    """
    directions = explode_structs(
        *(
            record(dx=dx, dy=dy, far=far)
            for dx, dy in _NEIGHBOR_OFFSETS
            for far in (0, 1)
        )
    )
    dx = F.col("dx")
    dy = F.col("dy")
    far = F.col("far")
    x_offset, y_offset = (
        F.pmod(F.unix_micros(name), F.lit(tolerance_seconds * utc.MICROS))
        for name in _TIMESTAMP_COLUMNS
    )
    offset = F.when(dy == 0, x_offset).otherwise(dy * y_offset)
    offset_bounds = (
        points.select("*", directions)
        .groupBy(
            (F.col("cell.x") - far * dx).alias("x"),
            (F.col("cell.y") - far * dy).alias("y"),
            "cell.ride",
            dx,
            dy,
            (F.abs(dx * dy) * x_offset).alias("along"),
        )
        .agg(
            F.max(F.when(far == 0, offset)).alias("near_depth"),
            F.min(F.when(far == 1, offset)).alias("far_depth"),
        )
    )
    return (
        with_running(
            offset_bounds,
            ["x", "y", "ride", "dx", "dy"],
            ["along"],
            {"least_far_depth": running_min("far_depth")},
        )
        .filter(F.col("least_far_depth") <= F.col("near_depth"))
        .select(
            F.struct("x", "y", "ride").alias("near_cell"),
            record(x=F.col("x") + dx, y=F.col("y") + dy, ride="ride").alias("far_cell"),
        )
    )
