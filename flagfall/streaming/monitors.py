"""Streaming data quality monitors that validate each record independently, without deduplication.

Both are plain streaming aggregations. Their state has one row per landing, or per vendor and window, so it is never
evicted and the small output table is overwritten after every batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flagfall.operators.conform import cast_records
from flagfall.operators.rules import is_clean
from flagfall.operators.scorecard import per_rule, rule_counts
from flagfall.operators.silver import validate_trips
from flagfall.schemas import Schema
from flagfall.session import setting
from flagfall.sources.tables import SummaryTable
from flagfall.streaming.job import StreamJob

_STATE_PARTITIONS = 4

_SCORECARD_SCHEMA = {
    "run_id": "bigint",
    "rule": "string",
    "rows_failed": "bigint",
    "total_rows": "bigint",
    "pct_of_total": "double",
}
_ALERT_SCHEMA = {
    "vendorid": "int",
    "window_start": "timestamp",
    "records": "bigint",
    "rejected": "bigint",
    "reject_share": "double",
}


class _Monitor(StreamJob):
    """A streaming aggregation with small state that overwrites a single table after every batch."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, path: str, name: str, schema: Schema):
        super().__init__(spark, path)
        self.table = SummaryTable(spark, f"{self.path}/{name}", schema)

    def start(
        self, records_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        # A streaming query keeps the config it starts with, and writes one state file per shuffle partition per batch.
        with setting(
            records_df.sparkSession, "spark.sql.shuffle.partitions", _STATE_PARTITIONS
        ):
            return super().start(records_df, interval)

    def result(self) -> DataFrame:
        return self.table.read()


class LandingScorecardStream(_Monitor):
    """Counts the records that fail each validation rule, per landing."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "scorecard", _SCORECARD_SCHEMA)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return rule_counts(
            validate_trips(cast_records(records_df, keep=["run_id"])), ["run_id"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(per_rule(batch_df, ["run_id"]))


class RejectAlertStream(_Monitor):
    """Flags 24-hour sliding windows where a vendor's reject rate is too high. Later valid records can clear an alert."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_records: int = 20,
        max_reject_rate: float = 0.2,
    ):
        super().__init__(spark, path, "alerts", _ALERT_SCHEMA)
        self.min_records = min_records
        self.max_share = max_reject_rate

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return (
            validate_trips(cast_records(records_df))
            .groupBy("vendorid", F.window("pickup_ts", "24 hours", "6 hours"))
            .agg(
                F.count("*").alias("records"), F.count_if(~is_clean()).alias("rejected")
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        reject_rates_df = batch_df.withColumns(
            {
                "window_start": F.col("window.start"),
                "reject_share": F.col("rejected") / F.col("records"),
            }
        )
        exceeds_threshold = (F.col("records") >= self.min_records) & (
            F.col("reject_share") > self.max_share
        )
        self.table.write(reject_rates_df.filter(exceeds_threshold))
