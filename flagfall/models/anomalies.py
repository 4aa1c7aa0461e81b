"""Detect anomalies among clean trips, which pass every fixed validation rule.

Each signal of a trip, such as its fare, is compared with that of a peer group, such as the trips with the same rate
code, distance and duration. Each peer group's baseline is estimated from quantiles, which are robust to the anomalies
themselves. A trip's score combines the robust z-score of each signal (its distance from the median, divided by the
spread) with the rarity of its missing values.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.keys import fingerprint
from flagfall.functions.rows import explode_structs, record
from flagfall.operators.joins import look_up
from flagfall.operators.quantiles import MEDIAN, grid_quantiles, value_counts
from flagfall.operators.running import with_row_number
from flagfall.schemas import ROUTE_KEY, TRIP_KEY
from flagfall.session import setting
from flagfall.workspace import materialize


@dataclass(frozen=True)
class Signal:
    """A SQL expression for a value to score, and the grouping columns of its close and distant peer groups."""

    value: str
    close_peers: tuple[str, ...]
    distant_peers: tuple[str, ...]


# Bucket columns and their source columns. Each bucket is about 30% wider than the previous one.
_CLASSES = {
    "distance_class": "trip_distance",
    "duration_class": "duration_min",
    "fare_class": "fare_amount",
}

SIGNALS = {
    "distance": Signal("trip_distance", ROUTE_KEY, ("duration_class",)),
    "duration": Signal(
        "duration_min", ("distance_class", "pickup_hour"), ("distance_band",)
    ),
    "fare": Signal(
        "fare_amount",
        ("ratecodeid", "distance_class", "duration_class"),
        ("distance_band",),
    ),
    "tip": Signal("tip_amount", ("payment_type", "fare_class"), ("payment_type",)),
    "other_charges": Signal(
        "total_amount - fare_amount - tip_amount",
        ("pulocationid", "is_airport_trip", "distance_band"),
        ("is_airport_trip",),
    ),
}

# Peer group levels from broadest to narrowest, and the statistics that make up a baseline.
_PEER_LEVELS = ("overall", "distant", "close")
_BASELINE_STATS = ("median", "below", "above")

# A group of this size has its baseline shrunk halfway toward the next broader group's. Smaller groups shrink more.
CREDIBLE_PEERS = 30

# Columns that can be null in a clean trip. A null is scored by its surprisal in bits, so rarer nulls score higher.
_OPTIONAL_COLUMNS = (
    "trip_distance",
    "fare_amount",
    "total_amount",
    "tip_amount",
    "dolocationid",
)

# Values are asinh-transformed and quantized into steps of about 1%, which suits skewed amounts and also handles zero
# and negative ones. The spread is floored at about 10%, so flat fares do not end up with a near-zero spread.
_QUANTIZATION_STEPS = 100
_MIN_SPREAD = 10

_QUANTILES = {"low": Fraction(1, 20), "median": MEDIAN, "high": Fraction(19, 20)}
_QUANTILE_Z_SCORE = 1.645

# The JVM does not JIT-compile methods over this many bytes, so whole-stage codegen should not fuse a trip's lookups
# into a larger one.
_CODEGEN_HUGE_METHOD_LIMIT = 8000


def anomaly_scores(clean: DataFrame) -> DataFrame:
    """Rank all clean trips by descending anomaly score, with each one's most anomalous signal and its typical value."""
    trips = signals_df = materialize(_extract_signals(clean), compression="zstd")
    baselines = materialize(_blend_baselines(signals_df))
    baseline_counts = dict(baselines.groupBy("signal").count().collect())
    # Join each signal's baselines separately, so one that is too large to broadcast does not force others to shuffle.
    for name in SIGNALS:
        lookup_df = baselines.filter(F.col("signal") == name).selectExpr(
            "peers", *(f"{stat} AS {name}_{stat}" for stat in _BASELINE_STATS)
        )
        trips = trips.withColumn(
            "peers", F.xxhash64(f"{name}_distant", f"{name}_close")
        )
        trips = look_up(
            trips, lookup_df, "peers", TRIP_KEY, "left", baseline_counts.get(name, 0)
        )

    deviations = [*map(_deviation, SIGNALS), _missing_value_score(signals_df)]
    scored_df = trips.select(
        *TRIP_KEY,
        F.sqrt(sum(deviation["spreads"] ** 2 for deviation in deviations)).alias(
            "anomaly_score"
        ),
        F.greatest(*deviations).alias("worst"),
    )
    with setting(
        clean.sparkSession,
        "spark.sql.codegen.hugeMethodLimit",
        _CODEGEN_HUGE_METHOD_LIMIT,
    ):
        ranked_df = with_row_number(
            scored_df, "anomaly_rank", F.desc("anomaly_score"), *TRIP_KEY
        )
    typical_value = F.sinh(F.col("worst.median") / _QUANTIZATION_STEPS).alias("usual")
    return ranked_df.select(
        *TRIP_KEY,
        "anomaly_rank",
        "anomaly_score",
        "worst.signal",
        "worst.observed",
        typical_value,
    )


def _extract_signals(clean: DataFrame) -> DataFrame:
    """Return each trip's key, raw and quantized signals, null flags, and a hash key for each of its peer groups."""
    bucket_columns = {
        name: F.floor(4 * F.asinh(column)) for name, column in _CLASSES.items()
    }
    signal_columns = {name: F.expr(signal.value) for name, signal in SIGNALS.items()}
    return clean.withColumns(bucket_columns | signal_columns).select(
        *TRIP_KEY,
        *SIGNALS,
        *(F.isnull(name).alias(f"lacks_{name}") for name in _OPTIONAL_COLUMNS),
        *(
            F.rint(_QUANTIZATION_STEPS * F.asinh(name))
            .try_cast("int")
            .alias(f"{name}_step")
            for name in SIGNALS
        ),
        *(
            fingerprint(signal.distant_peers, 1).alias(f"{name}_distant")
            for name, signal in SIGNALS.items()
        ),
        *(
            fingerprint(signal.close_peers, 2).alias(f"{name}_close")
            for name, signal in SIGNALS.items()
        ),
    )


def _blend_baselines(signals_df: DataFrame) -> DataFrame:
    """Return one blended baseline per ``signal`` and observed pair of distant and close peer groups (``peers``).

    Blending per pair instead of per trip means each trip needs only one lookup per signal.
    """
    structs = (
        record(
            signal=F.lit(n),
            distant=f"{n}_distant",
            close=f"{n}_close",
            step=f"{n}_step",
        )
        for n in SIGNALS
    )
    counts = value_counts(
        signals_df.select(explode_structs(*structs)),
        "signal",
        "distant",
        "close",
        "step",
    )
    counts = materialize(counts.withColumn("overall", F.lit(0).cast("bigint")))
    baselines = materialize(_compute_peer_baselines(counts))
    peer_groups = counts.select("signal", *_PEER_LEVELS).distinct()
    for level in _PEER_LEVELS:
        peer_groups = peer_groups.join(
            baselines.toDF("signal", level, f"{level}_norm"), ["signal", level], "left"
        )

    def blend_stat(stat: str) -> Column:
        value = F.col("overall_norm")[stat]
        for baseline in (F.col("distant_norm"), F.col("close_norm")):
            weight = F.coalesce(baseline["trust"], F.lit(0.0))
            value = (1 - weight) * value + weight * F.coalesce(baseline[stat], F.lit(0))
        return value.alias(stat)

    return peer_groups.select(
        "signal",
        F.xxhash64("distant", "close").alias("peers"),
        *map(blend_stat, _BASELINE_STATS),
    )


def _compute_peer_baselines(counts: DataFrame) -> DataFrame:
    """Return each peer group's quantized median, lower and upper spreads, and credibility weight (``trust``)."""
    exploded_df = counts.filter(F.isnotnull("step")).withColumn(
        "peers", F.explode(F.array(*_PEER_LEVELS))
    )
    totals = exploded_df.groupBy("signal", "peers", "step").agg(
        F.sum("trips").alias("trips")
    )
    lower_spread, upper_spread = (
        F.greatest(
            F.abs(F.col(quantile) - F.col("median")) / _QUANTILE_Z_SCORE,
            F.lit(_MIN_SPREAD),
        )
        for quantile in ("low", "high")
    )
    weight = 1 / (1 + F.pow(CREDIBLE_PEERS / F.col("trips"), 2))
    stats = record(
        median="median", below=lower_spread, above=upper_spread, trust=weight
    )
    return grid_quantiles(totals, ["peers", "signal"], "step", _QUANTILES).select(
        "signal", "peers", stats.alias("norm")
    )


def _deviation(name: str) -> Column:
    """Return a struct with a signal's absolute z-score (0 if missing), using the spread on its side of the median."""
    median, lower_spread, upper_spread = (
        F.col(f"{name}_{stat}") for stat in _BASELINE_STATS
    )
    residual = F.col(f"{name}_step") - median
    z_score = F.greatest(F.lit(0.0), residual / upper_spread, -residual / lower_spread)
    return record(spreads=z_score, signal=F.lit(name), observed=name, median=median)


def _missing_value_score(df: DataFrame) -> Column:
    """Score a trip's rarest missing value, as a struct with the same fields as ``_deviation``."""
    total, *null_counts = df.agg(
        F.count("*"), *(F.count_if(f"lacks_{name}") for name in _OPTIONAL_COLUMNS)
    ).first()
    null_scores = (
        record(
            spreads=F.col(f"lacks_{name}").cast("double")
            * math.log2((total + 1) / (null_count + 1)),
            signal=F.lit(f"missing_{name}"),
            observed=None,
            median=None,
        )
        for name, null_count in zip(_OPTIONAL_COLUMNS, null_counts)
    )
    return F.greatest(*null_scores)
