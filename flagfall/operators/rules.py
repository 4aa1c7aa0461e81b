"""Row-level data quality rules that determine whether a trip is clean or quarantined."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.rows import evaluate_once

# Maps each rule name to its SQL failure condition. Reject reasons are listed in this order.
Rules = Mapping[str, str]


@dataclass(frozen=True)
class RuleLimits:
    """Configurable thresholds and options for the standard rules."""

    max_minutes: float = 360
    max_mph: float = 80
    allow_missing_passengers: bool = False

    def rules(self) -> Rules:
        return {
            "null_timestamp": "pickup_ts IS NULL OR dropoff_ts IS NULL",
            "dropoff_before_pickup": "dropoff_ts < pickup_ts",
            "trip_too_long": f"duration_min > {self.max_minutes}",
            "negative_amount": "fare_amount < 0 OR total_amount < 0",
            "zero_distance_with_fare": "trip_distance = 0 AND fare_amount > 0",
            "impossible_speed": f"avg_mph > {self.max_mph}",
            "bad_passenger_count": f"NOT coalesce(passenger_count BETWEEN 1 AND 6, {self.allow_missing_passengers})",
            "missing_pickup_zone": "pulocationid IS NULL",
        }


STANDARD_RULES = RuleLimits().rules()


def reject_reason(rules: Rules = STANDARD_RULES) -> Column:
    """Return the comma-separated names of failed rules, empty for a clean trip. A null condition is not a failure."""
    return F.concat_ws(
        ",", *(F.when(F.expr(condition), name) for name, condition in rules.items())
    )


def with_reject_reason(trips: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add or replace ``reject_reason``. The trips must already have their duration and speed columns."""
    return trips.drop("reject_reason").select(
        "*", evaluate_once(reject_reason=reject_reason(rules))
    )


def is_clean(reason_column: str = "reject_reason") -> Column:
    return F.col(reason_column) == ""


def reason_contains_rule(rule: str, reason_column: str = "reject_reason") -> Column:
    """Check whether the reject reason includes ``rule``."""
    return F.find_in_set(F.lit(rule), F.col(reason_column)) > 0
