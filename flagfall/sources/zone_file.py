"""Read and write the zone lookup CSV file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.zones import ZoneLookup

# Maps each DataFrame column to its CSV header. Only service_zone is optional.
HEADERS = {
    "locationid": "LocationID",
    "borough": "Borough",
    "zone_name": "Zone",
    "service_zone": "service_zone",
}

# RFC 4180 quoting, preserving leading and trailing whitespace in names.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_zone_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV file as string columns. Columns are matched by header, so their order does not matter."""
    df = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path)
    if "service_zone" not in map(str.lower, df.columns):
        df = df.withColumn("service_zone", F.lit(None).cast("string"))
    return df.select(*(F.col(header).alias(name) for name, header in HEADERS.items()))


def read_zones(spark: SparkSession, path: str) -> ZoneLookup:
    """Read the CSV file into a ``ZoneLookup``. Raises ``DuplicateZoneError`` on duplicate location IDs."""
    return ZoneLookup.from_text(read_zone_entries(spark, path))


def write_zone_entries(entries_df: DataFrame, path: str) -> None:
    """Write the entries as a single CSV file in the directory ``path``, which must not already exist."""
    output_df = entries_df.select(
        *(F.col(name).alias(header) for name, header in HEADERS.items())
    )
    output_df.repartition(1).write.options(**_CSV_OPTIONS).csv(path)
