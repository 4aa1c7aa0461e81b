"""Parquet tables with an explicit schema."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from flagfall.functions.dates import Date
from flagfall.schemas import Schema, ddl
from flagfall.session import create_local_df
from flagfall.sources.files import Location

PartitionValue = dt.date | Date | int

# Spark's placeholder for a null value in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A folder of Parquet files. Reading a table that does not exist yet returns an empty DataFrame."""

    partition: str | None = None

    def __init__(self, spark: SparkSession, path: str, columns: Schema):
        self.spark = spark
        self.location = Location(spark, path)
        self.path = self.location.path
        self.columns = columns

    def empty(self) -> DataFrame:
        return create_local_df(self.spark, [], self.columns)

    def read(self) -> DataFrame:
        return self._scan(self.path) if self.location.exists() else self.empty()

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(ddl(self.columns)).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.columns)


class SummaryTable(Table):
    """A single-file table whose size does not grow with the number of trips."""

    def write(self, df: DataFrame) -> None:
        """Overwrite the table. Uses repartition instead of coalesce to keep the upstream stage parallel."""
        df.select(*self.columns).repartition(1).write.mode("overwrite").parquet(
            self.path
        )


class PartitionedTable(Table):
    """A table partitioned by a single column, including a partition for nulls."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Schema,
        partition: str = "pickup_date",
    ):
        super().__init__(spark, path, columns)
        self.partition = partition

    def folder_name(self, value: PartitionValue) -> str:
        return f"{self.partition}={NULL_PARTITION if value is None else value}"

    def partitions(self) -> set[str | None]:
        """Return the existing partition values as they appear in folder names, with None for the null partition."""
        prefix = f"{self.partition}="
        values = (
            name.removeprefix(prefix)
            for name in self.location.names()
            if name.startswith(prefix)
        )
        return {None if value == NULL_PARTITION else value for value in values}

    def read_partitions(self, values: Collection[PartitionValue]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        folders = self.existing_folders(values)
        return (
            self._scan(*(folder.path for folder in folders))
            if folders
            else self.empty()
        )

    def write(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Rebalancing writes one file per small partition and splits large ones across as many tasks as needed. Set
        ``arranged`` to skip it when the rows are already distributed that way.
        """
        self._writer(df, arranged).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.path)

    def empty_partitions(self, values: Collection[PartitionValue]) -> None:
        """Truncate the given partitions, which the dynamic overwrite in ``write`` cannot do."""
        for folder in self.existing_folders(values):
            self.empty().drop(self.partition).write.mode("overwrite").parquet(
                folder.path
            )

    def _writer(self, df: DataFrame, arranged: bool = False) -> DataFrameWriter:
        df = df.select(*self.columns)
        return (
            df if arranged else df.hint("rebalance", self.partition)
        ).write.partitionBy(self.partition)

    def existing_folders(self, values: Collection[PartitionValue]) -> list[Location]:
        folder_names = {self.folder_name(value) for value in values}
        return (
            [
                self.location / name
                for name in self.location.names()
                if name in folder_names
            ]
            if folder_names
            else []
        )


class StepPartitionedTable(Table):
    """A table partitioned by job step number. Rewriting a step overwrites it, so retries are idempotent."""

    def __init__(
        self, spark: SparkSession, path: str, columns: Schema, partition: str = "step"
    ):
        super().__init__(spark, path, {partition: "bigint", **columns})
        self.partition = partition

    def write_step(self, step: int, df: DataFrame) -> None:
        data_columns = [name for name in self.columns if name != self.partition]
        df.select(data_columns).write.mode("overwrite").parquet(
            (self.location / f"{self.partition}={step}").path
        )


class RotatingTable(Table):
    """State snapshots for the latest steps of a job, stored in two folders that are overwritten alternately."""

    _MARKER = "_step="

    def steps(self) -> dict[int, Location]:
        """Return the folder of each fully written step, keyed by step number."""
        return {
            int(name.removeprefix(self._MARKER)): folder
            for folder in self._folders()
            for name in folder.names()
            if name.startswith(self._MARKER)
        }

    def read_step(self, step: int | None) -> DataFrame:
        """Read the snapshot of a stored step, or the empty initial state if ``step`` is None."""
        return self.empty() if step is None else self._scan(self.steps()[step].path)

    def write_step(self, step: int, df: DataFrame, previous_step: int | None) -> None:
        """Write a step's snapshot, preserving that of ``previous_step`` because ``df`` may be derived from it."""
        prev_folder = self.steps().get(previous_step)
        folder = next(
            folder
            for folder in self._folders()
            if prev_folder is None or folder.path != prev_folder.path
        )
        df.select(*self.columns).write.mode("overwrite").parquet(folder.path)
        (folder / f"{self._MARKER}{step}").make_folder()

    def _folders(self) -> list[Location]:
        return [self.location / "even", self.location / "odd"]
