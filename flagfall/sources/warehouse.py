"""The five published tables and their layout under the warehouse root."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall import schemas
from flagfall.functions.keys import isin_null_safe
from flagfall.operators.rules import is_clean
from flagfall.sources.files import Location
from flagfall.sources.journal import Journal
from flagfall.sources.tables import PartitionedTable, SummaryTable
from flagfall.workspace import new_scratch_folder

CLEAN = "clean_trips"
QUARANTINE = "quarantine_trips"
EARNINGS = "zone_hour_earnings"
TIPPING = "tipping_behavior"
SCORECARD = "dq_scorecard"


def table_name() -> Column:
    """Return a column with the name of each validated trip's target silver table."""
    return F.when(is_clean(), CLEAN).otherwise(QUARANTINE).alias("table_name")


class Warehouse:
    """Two silver trip tables, partitioned by pickup date, and three gold summary tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.clean = PartitionedTable(
            spark, f"{self.path}/silver/{CLEAN}", schemas.CLEAN_TRIPS
        )
        self.quarantine = PartitionedTable(
            spark, f"{self.path}/silver/{QUARANTINE}", schemas.QUARANTINE_TRIPS
        )
        self.earnings = SummaryTable(
            spark, f"{self.path}/gold/{EARNINGS}", schemas.ZONE_HOUR_EARNINGS
        )
        self.tipping = SummaryTable(
            spark, f"{self.path}/gold/{TIPPING}", schemas.TIPPING_BEHAVIOR
        )
        self.scorecard = SummaryTable(
            spark, f"{self.path}/gold/{SCORECARD}", schemas.DQ_SCORECARD
        )

        self.silver = {CLEAN: self.clean, QUARANTINE: self.quarantine}
        self.tables = self.silver | {
            EARNINGS: self.earnings,
            TIPPING: self.tipping,
            SCORECARD: self.scorecard,
        }
        self.journal = Journal(spark, f"{self.path}/silver/_journal", self.silver)
        self._withdrawals = Location(spark, f"{self.path}/silver/_withdrawn")

    def record_withdrawal(self, run_id: int) -> None:
        (self._withdrawals / str(run_id)).make_folder()

    def admitted(self, raw_df: DataFrame) -> DataFrame:
        """Filter out raw records whose landing was withdrawn from this warehouse."""
        withdrawn_ids = [int(name) for name in self._withdrawals.names()]
        return (
            raw_df.filter(~isin_null_safe("run_id", withdrawn_ids).eqNullSafe(True))
            if withdrawn_ids
            else raw_df
        )

    def stored_trips(self) -> DataFrame:
        """Union both silver tables, tagging each trip with its ``table_name``. Zone names are null in quarantine."""
        clean_df, quarantine_df = (
            table.read().withColumn("table_name", F.lit(name))
            for name, table in self.silver.items()
        )
        return clean_df.unionByName(quarantine_df, allowMissingColumns=True).select(
            "table_name",
            *schemas.TYPED_SCHEMA,
            "pickup_date",
            "reject_reason",
            *schemas.ZONE_NAMES,
        )


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch storage."""
    return Warehouse(spark, new_scratch_folder(spark, "warehouse"))
