"""Compaction of the small files that repeated appends leave in a date-partitioned table."""

import itertools
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.dates import Date, aggregate_by_date
from flagfall.operators.joins import broadcast_if_small, join_null_safe
from flagfall.session import create_local_df
from flagfall.sources.journal import JournaledTable, PartitionOverwrite
from flagfall.sources.tables import PartitionedTable

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Most dates produce a small file, so each task writes several.
_FILES_PER_TASK = 8


def file_layout(
    table: PartitionedTable, dates: Collection[Date] | None = None
) -> DataFrame:
    """Count data ``files`` and ``bytes`` per partition from the file listing alone, optionally limited to ``dates``."""
    folders = table.existing_folders(table.partitions() if dates is None else dates)
    if not any(folder.names() for folder in folders):
        return create_local_df(
            table.spark,
            [],
            {table.partition: "date", "files": "bigint", "bytes": "bigint"},
        )
    schema = f"path string, modificationTime timestamp, length bigint, content binary, {table.partition} date"
    reader = (
        table.spark.read.format("binaryFile")
        .schema(schema)
        .option("basePath", table.path)
    )
    files_df = reader.load([folder.path for folder in folders])
    return files_df.groupBy(table.partition).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(
    table: JournaledTable,
    target_bytes: int = TARGET_FILE_BYTES,
    dates: Collection[Date] | None = None,
) -> set[Date]:
    """Compact partitions with small files, optionally limited to ``dates``, and return the rewritten dates.

    All rows are preserved. Merged files compress better, so a large partition may need another pass. Each pass reduces
    its file count, and passes repeat until a subsequent call would be a no-op.
    """
    table.journal.recover()
    compacted_dates = set()
    while file_counts := _find_fragmented_partitions(table, target_bytes, dates):
        repartitioned_df = _repartition_for_compaction(
            table.read_partitions(file_counts), table.partition, file_counts
        )
        table.replace(
            "compact",
            PartitionOverwrite(file_counts.keys(), repartitioned_df, arranged=True),
        )
        compacted_dates.update(dates := file_counts.keys())
    return compacted_dates


def _find_fragmented_partitions(
    table: PartitionedTable, target_bytes: int, dates: Collection[Date] | None
) -> dict[Date, int]:
    """Return the target file count for each partition that has at least twice that many files."""
    target_files = F.ceil(F.col("bytes") / target_bytes)
    return aggregate_by_date(
        file_layout(table, dates).filter(F.col("files") >= 2 * target_files),
        F.max(target_files),
        table.partition,
    )


def _repartition_for_compaction(
    df: DataFrame, date_col: str, file_counts: Mapping[Date, int]
) -> DataFrame:
    """Distribute each date's rows across one task per target file, hashing on source file name and row index."""
    spark = df.sparkSession
    total_files = sum(file_counts.values())
    num_tasks = min(
        total_files,
        max(
            spark.sparkContext.defaultParallelism,
            total_files // _FILES_PER_TASK,
            *file_counts.values(),
        ),
    )
    task_offsets = itertools.accumulate(file_counts.values(), initial=0)
    layout_df = create_local_df(
        spark,
        zip(file_counts, file_counts.values(), task_offsets),
        {date_col: "string", "_files": "int", "_first_task": "int"},
    ).withColumn(date_col, F.col(date_col).cast("date"))
    hashed_df = df.withColumn(
        "_place", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    task_id = (F.col("_first_task") + F.pmod("_place", "_files")) % num_tasks
    joined_df = join_null_safe(
        hashed_df, broadcast_if_small(layout_df, len(file_counts)), [date_col]
    )
    return joined_df.repartitionById(num_tasks, task_id.cast("int"))
