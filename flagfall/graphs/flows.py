"""Graph analyses of passenger flows between zones.

Trips are aggregated once into weighted edges between zones. Each iteration is then a join and an aggregation over
those edges, so its cost does not depend on the number of trips.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions import utc
from flagfall.functions.rows import explode_structs, record
from flagfall.functions.totals import exact_sum
from flagfall.operators.features import trip_seconds
from flagfall.operators.joins import broadcast_if_small, measured
from flagfall.operators.quantiles import MEDIAN, grid_quantiles, value_counts
from flagfall.schemas import ROUTE_KEY
from flagfall.session import create_local_df
from flagfall.workspace import checkpoint

_STEPS_PER_CHECKPOINT = 10
_TRANSITION_COLUMNS = {"zone_id": "bigint", "to": "bigint", "chance": "double"}

# Outside the 32-bit range, so it cannot collide with a zone ID.
_HUB = 1 << 32


def zone_flow_rank(
    clean: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each zone's departures, arrivals and PageRank in the passenger flow graph.

    Teleportation is modelled as an extra hub node connected to every zone. Each iteration is then a single join,
    with no separate sum for dangling nodes. Dropping the hub and renormalizing gives exactly PageRank.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    route_counts = checkpoint(
        value_counts(clean.filter(F.isnotnull("dolocationid")), *ROUTE_KEY)
    )
    endpoints = explode_structs(
        record(zone_id="pulocationid", departures="trips", arrivals=0),
        record(zone_id="dolocationid", departures=0, arrivals="trips"),
    )
    traffic_aggs = (F.sum(name).alias(name) for name in ("departures", "arrivals"))
    zones = checkpoint(
        route_counts.select(endpoints).groupBy("zone_id").agg(*traffic_aggs)
    )
    zone_count = zones.count()
    if zone_count == 0:
        return zones.withColumn("score", F.lit(0.0))

    route_probability = F.col("trips") / F.sum("trips").over(
        Window.partitionBy("pulocationid")
    )
    transitions = measured(
        create_local_df(
            clean.sparkSession, [(_HUB, _HUB, 1 - damping)], _TRANSITION_COLUMNS
        )
        .union(route_counts.select(*ROUTE_KEY, damping * route_probability))
        .union(
            zones.select(
                "zone_id",
                F.lit(_HUB),
                F.when(F.col("departures") > 0, 1 - damping).otherwise(1),
            )
        )
        .union(zones.select(F.lit(_HUB), "zone_id", F.lit(damping / zone_count)))
    )
    scores = zones.select(
        F.col("zone_id").cast("bigint"), F.lit(1 / zone_count).alias("score")
    )
    delta = 1.0
    while delta > tolerance:
        next_scores = scores
        for _ in range(_STEPS_PER_CHECKPOINT):
            contributions = next_scores.join(transitions, "zone_id").groupBy(
                F.col("to").alias("zone_id")
            )
            next_scores = contributions.agg(
                F.sum(F.col("score") * F.col("chance")).alias("score")
            )
        prev_scores = scores.withColumnRenamed("score", "previous")
        scores = checkpoint(next_scores)
        (delta,) = (
            scores.join(prev_scores, "zone_id")
            .agg(F.sum(F.abs(F.col("score") - F.col("previous"))))
            .first()
        )
    # The hub holds the remaining probability mass, so renormalize the zone scores without it.
    (hub_score,) = scores.filter(F.col("zone_id") == _HUB).select("score").first()
    return zones.join(scores, "zone_id").withColumn(
        "score", F.col("score") / (1 - hub_score)
    )


def fastest_zone_paths(clean: DataFrame, min_trips: int = 5) -> DataFrame:
    """Compute all-pairs shortest paths between connected zones, weighting each edge by its median travel time.

    Runs Bellman-Ford from all zones at once: each iteration extends only the paths improved by the previous one.
    """
    interzone_trips = clean.filter(
        (F.col("duration_min") > 0) & (F.col("pulocationid") != F.col("dolocationid"))
    )
    duration_counts = value_counts(
        interzone_trips.withColumn("seconds", trip_seconds()), *ROUTE_KEY, "seconds"
    )
    medians = grid_quantiles(duration_counts, ROUTE_KEY, "seconds", {"median": MEDIAN})
    edges = checkpoint(
        medians.filter(F.col("trips") >= min_trips).select(*ROUTE_KEY, "median")
    )
    outgoing_edges = measured(edges.toDF("to_zone_id", "next_zone_id", "leg_seconds"))

    direct_paths = edges.toDF("from_zone_id", "to_zone_id", "direct_seconds")
    paths = direct_paths.withColumnRenamed(
        "direct_seconds", "travel_seconds"
    ).withColumn("legs", F.lit(1))
    hop_count = 1
    while not (frontier := paths.filter(F.col("legs") == hop_count)).isEmpty():
        hop_count += 1
        extended_paths = (
            frontier.join(outgoing_edges, "to_zone_id")
            .filter(F.col("next_zone_id") != F.col("from_zone_id"))
            .select(
                "from_zone_id",
                "next_zone_id",
                F.col("travel_seconds") + F.col("leg_seconds"),
                F.lit(hop_count),
            )
        )
        # The fractional term breaks ties in favour of the path found earlier, which has fewer hops.
        sort_key = F.col("travel_seconds") + F.col("legs") / (hop_count + 1)
        paths = checkpoint(
            paths.union(extended_paths)
            .groupBy("from_zone_id", "to_zone_id")
            .agg(
                F.min("travel_seconds").alias("travel_seconds"),
                F.min_by("legs", sort_key).alias("legs"),
            )
        )
    return paths.join(direct_paths, ["from_zone_id", "to_zone_id"], "left")


def next_fares_value(clean: DataFrame, fares: int = 10) -> DataFrame:
    """Compute expected revenue and minutes for the next ``fares`` trips, using a Markov chain over zone and hour."""
    if fares < 1:
        raise ValueError("fares must be at least 1")
    state_cols = ["pulocationid", "pickup_hour"]
    next_state_cols = ["dolocationid", "dropoff_hour"]
    measures = {"expected_revenue": "total_amount", "expected_minutes": "duration_min"}
    transitions = checkpoint(
        clean.dropna(subset=["dolocationid", "total_amount"])
        .withColumn("dropoff_hour", utc.hour_of("dropoff_ts"))
        .groupBy(*state_cols, *next_state_cols)
        .agg(
            F.count("*").alias("trips"),
            *(exact_sum(source).alias(source) for source in measures.values()),
        )
    )
    state_count = transitions.select(*state_cols).distinct().count()

    def compute_expected_values(transitions_with_values: DataFrame) -> DataFrame:
        trip_count = F.col("trips")
        means = (
            (
                F.sum(F.col(source) + trip_count * F.coalesce(name, F.lit(0)))
                / F.sum(trip_count)
            ).alias(name)
            for name, source in measures.items()
        )
        return transitions_with_values.groupBy(*state_cols).agg(
            F.sum(trip_count).alias("trips"), *means
        )

    state_values = compute_expected_values(
        transitions.withColumns(dict.fromkeys(measures, F.lit(0.0)))
    )
    for step in range(1, fares):
        if step % _STEPS_PER_CHECKPOINT == 0:
            state_values = checkpoint(state_values)
        next_values = state_values.drop("trips").toDF(*next_state_cols, *measures)
        state_values = compute_expected_values(
            transitions.join(
                broadcast_if_small(next_values, state_count), next_state_cols, "left"
            )
        )
    return state_values.withColumn("revenue_per_min", F.try_divide(*measures))
