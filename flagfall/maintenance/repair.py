"""Repair clean trips that fail the quality gate by imputing values where possible, and hold back the rest."""

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.audits.money import MAX_AMOUNT, to_cents
from flagfall.functions.dates import collect_distinct_dates
from flagfall.operators import gate
from flagfall.operators.joins import measured
from flagfall.operators.quantiles import MEDIAN, exact_quantiles, value_counts
from flagfall.schemas import CHARGE_COLUMNS, CLEAN_TRIPS, ROUTE_KEY, TRIP_KEY
from flagfall.sources.journal import Journal, PartitionOverwrite
from flagfall.sources.tables import PartitionedTable
from flagfall.workspace import materialize, scratch

SOUND = "sound"
REPAIRED = "repaired"
HELD = "held"

# Maps each repairable column to the report column that holds its final value.
_REPAIRABLE_COLUMNS = {
    "fare_amount": "final_fare",
    "total_amount": "final_total",
    "trip_distance": "final_distance",
}
_ORIGINAL_COLUMNS = {name: f"original_{name}" for name in _REPAIRABLE_COLUMNS}


class RepairedTrips:
    """The clean trips split into two tables: those ``passing`` the gate, as is or repaired, and those ``held`` back.

    A passing trip has its final values in the standard columns, alongside its ``status`` and original values.
    Derived columns are not recomputed.
    """

    def __init__(self, spark: SparkSession, path: str):
        columns = {
            "status": "string",
            **dict.fromkeys(_ORIGINAL_COLUMNS.values(), "double"),
            **CLEAN_TRIPS,
        }
        self.passing = PartitionedTable(spark, f"{path}/passing_trips", columns)
        self.held = PartitionedTable(spark, f"{path}/held_trips", CLEAN_TRIPS)
        self._journal = Journal(
            spark, f"{path}/_journal", {"passing": self.passing, "held": self.held}
        )

    def publish(self, clean_df: DataFrame) -> None:
        """Rebuild both tables from a stored clean table. Raises ``QualityGateError`` if ``passing`` fails the gate."""
        self._journal.recover()
        trips = clean_df.withColumns(
            {original: F.col(name) for name, original in _ORIGINAL_COLUMNS.items()}
        )
        valid = trips.filter(gate.passes())
        with scratch(clean_df.sparkSession) as scratch_dir:
            imputed = materialize(
                _impute_values(trips.filter(~gate.passes()), valid),
                (scratch_dir / "mended").path,
            )
            repaired = imputed.filter(gate.passes()).withColumn(
                "status", F.lit(REPAIRED)
            )
            # Valid trips are read from single-date files, so only the few repaired ones need rebalancing by date.
            passing = valid.withColumn("status", F.lit(SOUND)).unionByName(
                repaired.hint("rebalance", "pickup_date")
            )
            held = _restore_original_values(imputed.filter(~gate.passes()))
            dates = (
                collect_distinct_dates(clean_df)
                | self.passing.partitions()
                | self.held.partitions()
            )
            overwrites = {
                "passing": PartitionOverwrite(dates, passing, arranged=True),
                "held": PartitionOverwrite(dates, held),
            }
            self._journal.replace("repair", overwrites)
        if failed_rules := gate.failed_rules(gate.evaluate(self.passing.read())):
            raise gate.QualityGateError(failed_rules)

    def report(self) -> DataFrame:
        """Return each trip's original key, its status, and its final fare, total and distance."""
        final_columns = {
            final_name: F.col(name) for name, final_name in _REPAIRABLE_COLUMNS.items()
        }
        passing = _restore_original_values(
            self.passing.read().withColumns(final_columns)
        )
        held = self.held.read().withColumns({"status": F.lit(HELD), **final_columns})
        return passing.unionByName(held, allowMissingColumns=True).select(
            *TRIP_KEY, "status", *final_columns
        )


def _restore_original_values(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {name: F.col(original) for name, original in _ORIGINAL_COLUMNS.items()}
    )


def _impute_values(invalid_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Impute a missing fare or total so the charges reconcile, and an invalid distance with the route's median."""
    has_valid_distance = F.coalesce(F.col("trip_distance") >= 0, F.lit(False))
    routes = measured(
        invalid_df.filter(~has_valid_distance).select(*ROUTE_KEY).distinct()
    )
    distance_counts = value_counts(
        valid_df.join(routes, list(ROUTE_KEY), "semi"), *ROUTE_KEY, "trip_distance"
    )
    medians = measured(
        exact_quantiles(
            distance_counts, ROUTE_KEY, "trip_distance", {"median": MEDIAN}
        ).drop("trips")
    )

    other_charges = (
        F.coalesce(to_cents(name), F.lit(0.0))
        for name in CHARGE_COLUMNS
        if name != "fare_amount"
    )
    non_fare_cents = functools.reduce(operator.add, other_charges)
    imputed_columns = {
        "fare_amount": F.coalesce(
            "fare_amount", _cents_to_amount(to_cents("total_amount") - non_fare_cents)
        ),
        "total_amount": F.coalesce(
            "total_amount", _cents_to_amount(to_cents("fare_amount") + non_fare_cents)
        ),
        "trip_distance": F.when(has_valid_distance, F.col("trip_distance")).otherwise(
            F.col("median")
        ),
    }
    return (
        invalid_df.join(medians, list(ROUTE_KEY), "left")
        .withColumns(imputed_columns)
        .drop("median")
    )


def _cents_to_amount(cents: Column) -> Column:
    """Convert cents to an amount, or null if it or any of the trip's other amounts is too large to be exact."""
    amount = cents / 100 + 0.0
    return F.when(
        F.greatest(*map(F.abs, (amount, "total_amount", *CHARGE_COLUMNS)))
        <= MAX_AMOUNT,
        amount,
    )
