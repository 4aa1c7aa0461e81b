"""Zone lookup for enriching trips with pickup and dropoff borough and zone names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.parsing import parse_int

# Placeholder borough used by the lookup for zones with no real location.
UNKNOWN_BOROUGH = "Unknown"

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64
_MAX_IDS_IN_MESSAGE = 20


class DuplicateZoneError(ValueError):
    """Raised when the lookup has duplicate zone ids, which would duplicate trips in a join."""


@dataclass(frozen=True)
class ZoneLookup:
    """Lookup table of ``zone_id``, ``borough`` and ``zone``, with unique ids and an estimated size in bytes."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def from_text(cls, raw_df: DataFrame) -> ZoneLookup:
        """Parse and validate the string columns ``locationid``, ``borough`` and ``zone_name``.

        Unparseable ids become null and match no trips. Empty names become null.
        """
        zones_df = raw_df.select(
            parse_int("locationid").alias("zone_id"),
            F.nullif("borough", F.lit("")).alias("borough"),
            F.nullif("zone_name", F.lit("")).alias("zone"),
        )
        row_bytes = (
            F.octet_length(F.concat_ws("", "borough", "zone")) + _ROW_OVERHEAD_BYTES
        )
        id_stats_df = zones_df.groupBy("zone_id").agg(
            F.count("zone_id").alias("uses"), F.sum(row_bytes).alias("bytes")
        )
        duplicate_count, size_bytes = id_stats_df.agg(
            F.count_if(F.col("uses") > 1), F.sum("bytes")
        ).first()
        if duplicate_count:
            sample_rows = (
                id_stats_df.filter(F.col("uses") > 1)
                .orderBy("zone_id")
                .take(_MAX_IDS_IN_MESSAGE)
            )
            sample_ids = ", ".join(str(row.zone_id) for row in sample_rows)
            raise DuplicateZoneError(
                f"the zone lookup repeats {duplicate_count} zone id(s): {sample_ids}"
            )
        return cls(zones_df, size_bytes or 0)

    def join_side(self) -> DataFrame:
        """Return the lookup with a join hint: broadcast if small, otherwise sort-merge, where AQE handles skew."""
        return (
            F.broadcast(self.rows)
            if self.size_bytes <= MAX_BROADCAST_BYTES
            else self.rows.hint("merge")
        )

    def name_pickups(self, trips: DataFrame) -> DataFrame:
        """Add or replace ``pu_borough`` and ``pu_zone``. Both are null for ids missing from the lookup."""
        return self._name(trips, "pulocationid", "pu_borough", "pu_zone")

    def name_both_ends(self, trips: DataFrame) -> DataFrame:
        """Add or replace ``pu_borough``, ``pu_zone``, ``do_borough`` and ``do_zone``."""
        return self._name(
            self.name_pickups(trips), "dolocationid", "do_borough", "do_zone"
        )

    def _name(
        self, trips: DataFrame, zone_id: str, borough: str, zone: str
    ) -> DataFrame:
        return trips.drop(borough, zone).join(
            self.join_side().toDF(zone_id, borough, zone), zone_id, "left"
        )
