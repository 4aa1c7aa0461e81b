"""Base class for streaming jobs: a checkpoint and state directory, and methods to start or drain the stream."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job over raw records. A new instance with the same ``path`` resumes from the last checkpoint.

    After a failure Spark replays the last micro-batch with the same ID, so ``process`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def prepare(self, records_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return records_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored output with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current output."""

    def start(
        self, records_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval``, such as "5 minutes". Without one, use ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(records_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
            .option("checkpointLocation", f"{self.path}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, records_df: DataFrame) -> None:
        """Process all available records, then stop."""
        self.start(records_df).awaitTermination()
