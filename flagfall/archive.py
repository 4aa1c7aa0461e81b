"""Read access to an archive: the inputs of past runs, stored as Parquet tables in one directory.

Every package has a ``queries`` module whose functions take a session and an archive path, run one job or analysis over
the whole archive, and return the result. Any output is written to a new directory in working storage.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.keys import isin_null_safe
from flagfall.operators.conform import cast_records
from flagfall.operators.dedupe import VALIDATION_COLUMNS, deduplicate
from flagfall.operators.rules import is_clean
from flagfall.operators.silver import clean_rows, validate_trips, validate_partial_trips
from flagfall.operators.zones import ZoneLookup
from flagfall.schemas import ddl
from flagfall.session import (
    MAX_SCAN_BYTES,
    SHUFFLE_ROWS,
    limit_scan_size,
    limit_shuffle_reads,
    scale_shuffle_partitions,
)
from flagfall.sources import bronze, zone_file
from flagfall.sources.bronze import LandingZone
from flagfall.sources.feed import FETCH_SCHEMA, RecordedFeed
from flagfall.sources.files import Location
from flagfall.workspace import application_folder, materialize, new_scratch_folder

_ZONE_COLUMNS = dict.fromkeys(zone_file.HEADERS, "string")

# Schemas of the archive tables, each stored as <name>.parquet.
TABLES = {
    "raw_trips": bronze.BRONZE_SCHEMA,
    "bronze_lines": {"run_id": "bigint", "line_text": "string"},
    "feed_pages": {
        "response_id": "bigint",
        **FETCH_SCHEMA,
        "page_offset": "bigint",
        "http_status": "int",
        "body": "string",
    },
    "landing_runs": {
        "run_id": "bigint",
        "started_at": "timestamp",
        "month_start": "date",
    },
    "zone_lookup": _ZONE_COLUMNS,
    "zone_revisions": {"revision_id": "bigint", **_ZONE_COLUMNS},
}

# Page size used when recording the feed.
RECORDED_PAGE_SIZE = 25

# Approximate size of one trip in Parquet.
_TRIP_BYTES = 16

# Twice the usual number of trips per task. Files whose splits exceed this are worth rewriting as smaller files.
MAX_SCAN_TRIPS = 2 * MAX_SCAN_BYTES // _TRIP_BYTES


class Archive:
    """Reader for an archive's tables and its trips at each cleaning stage. No stage is cached between calls."""

    def __init__(self, spark: SparkSession, path: str):
        limit_scan_size(spark)
        limit_shuffle_reads(spark)
        self.spark = spark
        self.path = str(path).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table and scale up the session's shuffle partitions to match its size."""
        location = self._location(name)
        scale_shuffle_partitions(self.spark, location.size() // _TRIP_BYTES)
        return self.spark.read.schema(ddl(TABLES[name])).parquet(location.path)

    def records(self, run_ids: Sequence[int] | None = None) -> DataFrame:
        """Return raw records for the given runs (default: all), in splits small enough for one task to sort."""
        raw_df = self.table("raw_trips")
        if self._divided_records is not None:
            raw_df = raw_df.filter(~_is_from_large_file()).union(self._divided_records)
        return _filter_by_run_ids(raw_df, run_ids)

    def run_ids(self, table: str = "raw_trips") -> list[int]:
        """Return the distinct run ids in a table, in ascending order."""
        return sorted(
            row.run_id
            for row in self.table(table).select("run_id").distinct().collect()
        )

    def landings(self) -> Iterator[tuple[int, DataFrame]]:
        """Yield each landing's run id and raw records, in ingestion order."""
        return ((run_id, self.records([run_id])) for run_id in self.run_ids())

    def typed(self) -> DataFrame:
        """Return all records cast to their column types, keeping ``run_id``."""
        return cast_records(self.records(), keep=["run_id"])

    def trips(self) -> DataFrame:
        """Return the typed records, deduplicated to one row per trip."""
        return deduplicate(self.typed())

    def judged(self, itemized: bool = False) -> DataFrame:
        """Return deduplicated, validated trips with their derived columns and ``reject_reason``.

        Most analyses need only the fare and the total. The other charges, their derived columns and the flag are
        included only if ``itemized`` is set, to avoid parsing and shuffling unused columns during deduplication.
        """
        if itemized:
            return validate_trips(self.trips())
        return validate_partial_trips(deduplicate(self.typed(), VALIDATION_COLUMNS))

    def clean(self, itemized: bool = False) -> DataFrame:
        """Return clean trips without zone names, for analyses that only need zone ids."""
        return self.judged(itemized).filter(is_clean())

    def clean_by_pickup_zone(self, itemized: bool = False) -> DataFrame:
        """Return clean trips with ``pu_borough`` and ``pu_zone``.

        Only the pickup zone is joined, because Spark cannot prune an unused join.
        """
        return self.zones.name_pickups(self.clean(itemized))

    def clean_table_rows(self) -> DataFrame:
        """Return clean trips with the full silver table schema."""
        return clean_rows(self.judged(itemized=True), self.zones)

    @cached_property
    def zones(self) -> ZoneLookup:
        return ZoneLookup.from_text(self.table("zone_lookup"))

    def feed(self) -> RecordedFeed:
        return RecordedFeed(self.table("feed_pages"))

    def restore_landings(
        self, target: LandingZone | None = None, run_ids: Sequence[int] | None = None
    ) -> LandingZone:
        """Restore the archived lines of the given runs (default: all) to bronze directories."""
        landing_zone = target or LandingZone(
            self.spark, new_scratch_folder(self.spark, "bronze")
        )
        landing_zone.land_lines(_filter_by_run_ids(self.table("bronze_lines"), run_ids))
        return landing_zone

    def restore_zone_file(self) -> str:
        """Write the archived zone lookup to a CSV file and return its path."""
        path = new_scratch_folder(self.spark, "zones")
        zone_file.write_zone_entries(self.table("zone_lookup"), path)
        return path

    def _location(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}.parquet")

    @cached_property
    def _divided_records(self) -> DataFrame | None:
        """Return the records of large files, copied into smaller files, or None if Spark can already split them.

        One task reads a whole Parquet row group regardless of the scan size limit. Copying streams those rows,
        whereas deduplication would buffer them all for sorting.
        """
        if self._location("raw_trips").size() <= MAX_SCAN_BYTES:
            return None
        large_files_df = self.table("raw_trips").filter(_is_from_large_file())
        split_counts_df = large_files_df.groupBy(
            "_metadata.file_path", "_metadata.file_block_start"
        ).count()
        if split_counts_df.filter(F.col("count") > MAX_SCAN_TRIPS).isEmpty():
            return None
        # The copy must survive cleanup if this property is first accessed inside materialize_and_clean_up.
        path = f"{application_folder(self.spark)}/records-{uuid.uuid4().hex}"
        return materialize(large_files_df, path, maxRecordsPerFile=str(SHUFFLE_ROWS))


def _is_from_large_file() -> Column:
    return F.col("_metadata.file_size") > MAX_SCAN_BYTES


def _filter_by_run_ids(rows: DataFrame, run_ids: Sequence[int] | None) -> DataFrame:
    return rows if run_ids is None else rows.filter(isin_null_safe("run_id", run_ids))
