"""Incrementally refresh the zone-hour earnings from stored totals, one batch of records at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.maintenance.arrivals import TripLedger, arriving
from flagfall.operators import earnings
from flagfall.operators.conform import cast_records
from flagfall.operators.dedupe import VALIDATION_COLUMNS, to_signed_deltas, version
from flagfall.operators.rules import RuleLimits, is_clean
from flagfall.operators.silver import validate_partial_trips
from flagfall.operators.zones import ZoneLookup
from flagfall.schemas import TRIP_KEY, TYPED_SCHEMA, ZONE_HOUR_EARNINGS, ddl
from flagfall.sources.tables import RotatingTable, StepPartitionedTable
from flagfall.workspace import cached

# Totals are keyed by zone id and zone names are added only on publish, so updating the lookup requires no rebuild.
_TOTALS_KEY = {"pulocationid": "int", "day_of_week": "string", "pickup_hour": "int"}

# Earnings depend only on a trip's key columns and on whether it passes validation.
_TRIP_STATE_SCHEMA = {
    name: TYPED_SCHEMA[name] for name in (*TRIP_KEY, *VALIDATION_COLUMNS)
}
_SUPERSEDED_SCHEMA = {
    "displaced": f"struct<{ddl(dict.fromkeys(VALIDATION_COLUMNS, 'double'))}>"
}


class RunningEarnings:
    """Incremental earnings state: each trip's surviving record, and totals for all groups, even below ``min_trips``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zones: ZoneLookup,
        limits: RuleLimits = RuleLimits(),
        min_trips: int = earnings.MIN_GROUP_TRIPS,
    ):
        self.survivors = TripLedger(
            spark, f"{path}/survivors", _TRIP_STATE_SCHEMA | _SUPERSEDED_SCHEMA
        )
        self.totals = RotatingTable(
            spark, f"{path}/totals", _TOTALS_KEY | earnings.TOTALS
        )
        self.zones = zones
        self.rules = limits.rules()
        self.min_trips = min_trips

    def advance(self, step: int, records: DataFrame) -> DataFrame:
        """Apply one step's raw records and return the cumulative earnings through that step.

        Steps must arrive in ascending order. Repeating a step with the same records is idempotent. Totals are
        retained only for the last two steps; those of older steps are recomputed from the ledger.
        """
        committed = [
            stored_step
            for stored_step in self.totals.steps()
            if self.survivors.has_recorded(stored_step)
        ]
        if not self.survivors.has_recorded(step):
            self._apply(step, max(committed, default=None), records)
            committed.append(step)
        totals = (
            self.totals.read_step(step)
            if step in committed
            else self._change_in_totals(self.survivors.read(step))
        )
        # A slot has one row per zone, and a single shuffle by slot covers both aggregating by zone name and ranking.
        enriched_df = self.zones.name_pickups(totals).repartition(*earnings.SLOT)
        return earnings.rank_totals(
            earnings.merge_totals(enriched_df, earnings.GROUP), self.min_trips
        )

    def _change_in_totals(self, upserts: DataFrame) -> DataFrame:
        """Return the totals delta: add each upserted record and subtract the one it supersedes, each only if clean."""
        deltas = validate_partial_trips(
            to_signed_deltas(upserts, version(VALIDATION_COLUMNS), "displaced"),
            self.rules,
        )
        return earnings.earnings_totals(
            deltas.filter(is_clean()), list(_TOTALS_KEY), F.col("sign")
        )

    def _apply(self, step: int, previous_step: int | None, records: DataFrame) -> None:
        """Write the new totals, then commit the step to the ledger, so an interruption preserves the previous state."""
        if previous_step is not None and step < previous_step:
            raise ValueError(
                f"step {step} comes too late: step {previous_step} was already applied"
            )
        with (
            arriving(cast_records(records).select(*_TRIP_STATE_SCHEMA)) as batch,
            cached(
                batch.new_survivors(
                    self.survivors.known_before(step, batch), VALIDATION_COLUMNS
                )
            ) as upserts,
        ):
            totals = self.totals.read_step(previous_step).unionByName(
                self._change_in_totals(upserts)
            )
            self.totals.write_step(
                step, earnings.merge_totals(totals, list(_TOTALS_KEY)), previous_step
            )
            self.survivors.record(step, batch, upserts)


class EarningsVersions:
    """Snapshots of the earnings table, one per landing."""

    def __init__(self, spark: SparkSession, path: str, zones: ZoneLookup):
        self.state = RunningEarnings(spark, f"{path}/state", zones)
        self.table = StepPartitionedTable(
            spark, f"{path}/versions", ZONE_HOUR_EARNINGS, partition="run_id"
        )

    def apply(self, run_id: int, records: DataFrame) -> None:
        """Publish or overwrite the snapshot for one landing. Landings must arrive in ascending ``run_id`` order."""
        self.table.write_step(
            run_id, self.state.advance(run_id, records).repartition(1)
        )

    def read(self) -> DataFrame:
        return self.table.read()
