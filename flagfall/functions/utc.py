"""UTC calendar fields, computed from epoch seconds so that they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-width time bucket containing the timestamp."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def time_bucket_start(bucket: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp for a bucket index from ``time_bucket``."""
    return F.timestamp_seconds(bucket * bucket_seconds)


def date_of(instant: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def hour_of(instant: Column | str) -> Column:
    return F.pmod(time_bucket(instant, HOUR), F.lit(24)).cast("int")


def month_of(instant: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(date_of(instant), "month")
