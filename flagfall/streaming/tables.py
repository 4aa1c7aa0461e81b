"""Streaming jobs that incrementally update the published silver and earnings tables."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.maintenance.merge import merge_records
from flagfall.maintenance.running_earnings import RunningEarnings
from flagfall.operators.rules import STANDARD_RULES, Rules
from flagfall.operators.zones import ZoneLookup
from flagfall.sources.warehouse import Warehouse
from flagfall.streaming.job import StreamJob


class SilverStream(StreamJob):
    """Merges every batch into the clean and quarantine tables, which are its only state."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zones: ZoneLookup,
        warehouse: Warehouse,
        rules: Rules = STANDARD_RULES,
    ):
        super().__init__(spark, path)
        self.zones = zones
        self.warehouse = warehouse
        self.rules = rules

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_records(
            batch_df, self.zones, self.warehouse, f"batch-{batch_id}", self.rules
        )

    def result(self) -> DataFrame:
        return self.warehouse.stored_trips()


class EarningsStream(StreamJob):
    """Republishes the ranked zone-hour earnings after every batch, from incrementally updated totals."""

    def __init__(
        self, spark: SparkSession, path: str, zones: ZoneLookup, warehouse: Warehouse
    ):
        super().__init__(spark, path)
        self.state = RunningEarnings(spark, f"{self.path}/state", zones)
        self.table = warehouse.earnings

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(self.state.advance(batch_id, batch_df))

    def result(self) -> DataFrame:
        return self.table.read()
