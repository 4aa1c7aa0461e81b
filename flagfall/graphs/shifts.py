"""Infer vehicle shifts to measure earnings per working minute, including waiting time.

The feed has no vehicle id. A trip is assumed to follow another if a cab of the same vendor made a dropoff shortly
before, in its pickup zone or, failing that, close enough to have driven there. The chains are one consistent
interpretation of the data, suitable for fleet-wide metrics; they do not identify individual cabs.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions import utc
from flagfall.functions.keys import fingerprint, trip_id
from flagfall.functions.rows import explode_structs, record
from flagfall.functions.totals import exact_sum
from flagfall.graphs.components import find_roots
from flagfall.operators.joins import measured
from flagfall.operators.quantiles import MEDIAN, grid_quantiles, value_counts
from flagfall.schemas import TRIP_KEY_SCHEMA, TRIP_KEY, ddl
from flagfall.workspace import materialize, materialize_and_clean_up

_MINUTE_MICROS = utc.MINUTE * utc.MICROS
_TIMESTAMP_COLUMNS = ("pickup_ts", "dropoff_ts")

# The timestamp and zone columns of each trip endpoint (dropoff and pickup).
_ENDPOINT_COLUMNS = {
    "do": ("dropoff_ts", "dolocationid"),
    "pu": ("pickup_ts", "pulocationid"),
}

# Columns the trip matcher passes through unchanged. Timestamps are epoch microseconds to avoid time zone conversion.
_PASSTHROUGH_COLUMNS = TRIP_KEY_SCHEMA | dict.fromkeys(
    (*_TIMESTAMP_COLUMNS, "trip", "day"), "bigint"
)


@dataclass(frozen=True)
class ShiftAssumptions:
    """Parameters for shift inference: the minimum and maximum gap between trips, and the shift length.

    A cab with no match in its own zone tries the busiest zone within each ``drive_minutes`` limit, in order.
    """

    turnaround_seconds: int = 60
    max_wait_minutes: int = 60
    shift_hours: int = 12
    drive_minutes: tuple[int, ...] = (8, 20)

    def __post_init__(self) -> None:
        if self.turnaround_seconds < 1:
            raise ValueError(
                "turnaround_seconds must be at least 1, or trips could follow each other in a circle"
            )


def shift_earnings(
    clean: DataFrame, habits: ShiftAssumptions = ShiftAssumptions()
) -> DataFrame:
    """Return one row per ``shift_id`` with its zones, times, trip count and revenue per occupied and working minute."""
    working_min = (
        F.unix_micros("ended_at") - F.unix_micros("started_at")
    ) / _MINUTE_MICROS
    occupied_min = (
        F.sum(F.unix_micros("dropoff_ts") - F.unix_micros("pickup_ts")) / _MINUTE_MICROS
    )
    return (
        assign_shifts(clean, habits)
        .groupBy("shift_id", "vendorid")
        .agg(
            F.min("pickup_ts").alias("started_at"),
            F.max("dropoff_ts").alias("ended_at"),
            F.min_by("pulocationid", "pickup_ts").alias("first_zone_id"),
            F.max_by("dolocationid", "pickup_ts").alias("last_zone_id"),
            F.count("*").alias("trips"),
            exact_sum("total_amount").alias("revenue"),
            occupied_min.alias("occupied_min"),
        )
        .withColumn("waiting_min", working_min - F.col("occupied_min"))
        .withColumn("revenue_per_occupied_min", F.try_divide("revenue", "occupied_min"))
        .withColumn("revenue_per_working_min", F.try_divide("revenue", working_min))
    )


def assign_shifts(
    clean: DataFrame, habits: ShiftAssumptions = ShiftAssumptions()
) -> DataFrame:
    """Return each trip's key and ``shift_id``, which is the stable ``trip_id`` of the shift's first trip.

    A chain longer than one shift is split every ``shift_hours``, measured from its first pickup.
    """
    trips = materialize(
        clean.select(*TRIP_KEY, F.monotonically_increasing_id().alias("trip")),
        compression="zstd",
    )
    segments = materialize(_chain_within_days(trips, habits), compression="zstd")
    roots = measured(
        materialize_and_clean_up(lambda: _find_chain_roots(segments, habits))
    )
    root_segments = segments.filter(F.isnull("follows")).withColumn(
        "root", F.col("head")
    )
    continuations = (
        segments.filter(F.isnotnull("follows")).drop("start").join(roots, "head")
    )
    shift_index = F.floor(
        (F.unix_micros("pickup_ts") - F.col("start"))
        / (habits.shift_hours * utc.HOUR * utc.MICROS)
    )
    chained = root_segments.unionByName(continuations).select(
        *TRIP_KEY, "root", shift_index.alias("turn")
    )
    shift_window = Window.partitionBy("root", "turn").orderBy("pickup_ts")
    # The trip id is long, so compute it after the shuffle and only for each shift's first trip.
    with_first_id = chained.withColumn(
        "shift_id", F.when(F.row_number().over(shift_window) == 1, trip_id())
    )
    return with_first_id.select(
        *TRIP_KEY, F.first("shift_id").over(shift_window).alias("shift_id")
    )


def _epoch_day(micros: Column) -> Column:
    return F.floor(micros / (utc.DAY * utc.MICROS))


def _chain_within_days(trips: DataFrame, habits: ShiftAssumptions) -> DataFrame:
    """Assign each trip to a segment: the part of its chain that falls on its pickup ``day``.

    ``head`` is the segment's first trip, ``start`` its pickup time, and ``follows`` its predecessor on another day,
    if any.

    Whether two endpoints match depends only on the endpoints that reach their stand between them, so each matching
    pass looks no further than the maximum wait plus the drive time. With that much overlap from adjacent days, each
    vendor and day can be matched independently, with exactly the same result as over the full history.
    """
    max_wait = max(habits.max_wait_minutes, 0) * _MINUTE_MICROS
    margin = sum(
        max_wait + max(limit, 0) * _MINUTE_MICROS
        for limit in (0, *habits.drive_minutes)
    )
    pickup, dropoff = (
        F.coalesce(*map(F.unix_micros, names), F.lit(0))
        for names in (_TIMESTAMP_COLUMNS, _TIMESTAMP_COLUMNS[::-1])
    )
    days = (
        F.sequence(
            _epoch_day(micros - (margin - max_wait)), _epoch_day(micros + margin)
        )
        for micros in (pickup, dropoff)
    )
    partitioned = trips.withColumn("day", F.explode(F.array_union(*days))).repartition(
        "day", "vendorid"
    )

    hubs = _rank_hubs(trips, habits) if habits.drive_minutes else None
    for prefix, (_, zone) in _ENDPOINT_COLUMNS.items():
        partitioned = partitioned.withColumns(
            {f"{prefix}_stand_0": F.col(zone), f"{prefix}_minutes_0": F.lit(0)}
        )
        if hubs is not None:
            partitioned = partitioned.join(
                hubs.toDF(zone, *(f"{prefix}_{name}" for name in hubs.columns[1:])),
                zone,
                "left",
            )
    return (
        partitioned.withColumns(
            {"lot": fingerprint(), "is_own": _epoch_day(pickup) == F.col("day")}
        )
        .withColumns({name: F.unix_micros(name) for name in _TIMESTAMP_COLUMNS})
        .groupBy("day", "vendorid")
        .applyInArrow(
            _make_trip_matcher(habits),
            ddl(
                _PASSTHROUGH_COLUMNS
                | dict.fromkeys(("head", "start", "follows"), "bigint")
            ),
        )
        .withColumns({name: F.timestamp_micros(name) for name in _TIMESTAMP_COLUMNS})
    )


def _find_chain_roots(segments: DataFrame, habits: ShiftAssumptions) -> DataFrame:
    """Map the ``head`` of each continuation segment to its chain's ``root`` trip and ``start`` time."""
    dropoff = F.unix_micros("dropoff_ts")
    wait_deadline = dropoff + habits.max_wait_minutes * _MINUTE_MICROS
    overnight = segments.filter(
        (_epoch_day(dropoff) != F.col("day"))
        | (_epoch_day(wait_deadline) != F.col("day"))
    )
    heads = segments.filter("trip = head").selectExpr("head AS node", "follows AS trip")
    edges = materialize(
        heads.join(overnight.selectExpr("trip", "head AS parent", "start"), "trip")
    )
    starts = edges.selectExpr("parent AS root", "start")
    return (
        find_roots(edges)
        .join(starts, "root")
        .selectExpr("node AS head", "root", "start")
    )


def _rank_hubs(trips: DataFrame, habits: ShiftAssumptions) -> DataFrame:
    """Return the busiest reachable stand and the drive time to it, per ``zone_id`` and matching pass."""
    candidate = F.struct("busy", "stand", "minutes")
    limits = dict(enumerate(habits.drive_minutes, 1))
    busiest = (
        F.max(F.when(F.col("minutes") <= limit, candidate)).alias(f"hub_{n}")
        for n, limit in limits.items()
    )
    hub_exprs = (
        f"int(hub_{n}.{field}) AS {field}_{n}"
        for n in limits
        for field in ("stand", "minutes")
    )
    return measured(
        _median_travel_times(trips)
        .groupBy("zone_id")
        .agg(*busiest)
        .selectExpr("zone_id", *hub_exprs)
    )


def _median_travel_times(trips: DataFrame) -> DataFrame:
    """Return median ``minutes`` per ``zone_id`` and ``stand`` (0 within a zone), with stand traffic as ``busy``."""
    minutes = F.ceil(
        (F.unix_micros("dropoff_ts") - F.unix_micros("pickup_ts")) / _MINUTE_MICROS
    )
    zone_cols = ("pulocationid", "dolocationid")
    legs = explode_structs(
        *(
            record(zone_id=a, stand=b, minutes=minutes * int(a != b))
            for a in zone_cols
            for b in zone_cols
        )
    )
    counts = value_counts(
        trips.filter(minutes > 0).select(legs).dropna(), "zone_id", "stand", "minutes"
    )
    medians = grid_quantiles(
        counts, ["zone_id", "stand"], "minutes", {"minutes": MEDIAN}
    )
    return medians.withColumn("busy", F.sum("trips").over(Window.partitionBy("stand")))


def _make_trip_matcher(habits: ShiftAssumptions) -> Callable[[pa.Table], pa.Table]:
    """Build the function that matches dropoffs to pickups for one vendor and day.

    The first pass matches within zones, and later passes retry unmatched endpoints through each hub. Available cabs at
    a stand form a stack: a pickup pops the latest arrival, and cabs that are never matched end their shift. As in
    bracket matching, a cumulative sum gives the stack depth, and a pickup matches the last dropoff at the same depth.

    The closure captures only plain values, so executors do not need this package installed.
    """
    num_passes = 1 + len(habits.drive_minutes)
    turnaround = habits.turnaround_seconds * utc.MICROS
    max_wait = habits.max_wait_minutes * _MINUTE_MICROS

    def match_trips(trips: pa.Table) -> pa.Table:
        count = len(trips)

        def concat_endpoints(names: list[str]) -> tuple[np.ndarray, np.ndarray]:
            """Return all dropoff values followed by all pickup values, and their non-null mask."""
            values = pa.chunked_array(
                [chunk for name in names for chunk in trips[name].chunks]
            )
            return values.fill_null(0).to_numpy(), values.is_valid().to_numpy()

        micros, unmatched = concat_endpoints(
            [ts_col for ts_col, _ in _ENDPOINT_COLUMNS.values()]
        )
        by_fingerprint = np.lexsort((trips["trip"].to_numpy(), trips["lot"].to_numpy()))
        tiebreak_order = np.concatenate([by_fingerprint, by_fingerprint + count])
        parent = np.full(count, -1)
        for pass_index in range(num_passes):
            stand, has_stand = concat_endpoints(
                [f"{prefix}_stand_{pass_index}" for prefix in _ENDPOINT_COLUMNS]
            )
            minutes, _ = concat_endpoints(
                [f"{prefix}_minutes_{pass_index}" for prefix in _ENDPOINT_COLUMNS]
            )
            events = tiebreak_order[(unmatched & has_stand)[tiebreak_order]]
            drive_time = minutes[events].astype(np.int64) * _MINUTE_MICROS
            events = events[
                np.lexsort(
                    (
                        micros[events]
                        + np.where(
                            events < count, drive_time + turnaround, -drive_time
                        ),
                        stand[events],
                    )
                )
            ]
            depth = np.cumsum(np.where(events < count, 1, -1)) + (events >= count)
            by_depth = np.argsort(depth, kind="stable")
            dropoff = events[by_depth[:-1]]
            pickup = events[by_depth[1:]]
            is_candidate = (
                (dropoff < count)
                & (pickup >= count)
                & (stand[dropoff] == stand[pickup])
                & (np.diff(depth[by_depth]) == 0)
            )
            is_match = is_candidate & (micros[pickup] - micros[dropoff] <= max_wait)
            parent[pickup[is_match] - count] = dropoff[is_match]
            unmatched[dropoff[is_match]] = unmatched[pickup[is_match]] = False

        is_pickup_day = trips["is_own"].to_numpy()
        head = np.where(
            is_pickup_day & (parent >= 0) & is_pickup_day[parent],
            parent,
            np.arange(count),
        )
        for _ in range(count.bit_length()):
            head = head[head]
        head = head[is_pickup_day]
        segment_cols = {
            "head": trips["trip"].take(head),
            "start": trips["pickup_ts"].take(head),
            "follows": trips["trip"].take(
                pa.array(parent[head], mask=parent[head] < 0)
            ),
        }
        return pa.table(
            {name: trips[name].filter(trips["is_own"]) for name in _PASSTHROUGH_COLUMNS}
            | segment_cols
        )

    return match_trips
