"""Helpers for collecting dates to the driver as Spark-formatted strings, matching partition directory names.

A UTC offset can shift a valid timestamp into year 0 or 10000, which is out of range for a Python date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Date = str | None


def aggregate_by_date(
    df: DataFrame, agg_expr: Column, date_col: Column | str = "pickup_date"
) -> dict[Date, object]:
    """Aggregate by date and collect the results as a dict, including the null date."""
    date_col = F.col(date_col) if isinstance(date_col, str) else date_col
    aggregated = df.groupBy(date_col.alias("date")).agg(agg_expr)
    return dict(aggregated.withColumn("date", F.col("date").cast("string")).collect())


def collect_distinct_dates(
    df: DataFrame, date_col: Column | str = "pickup_date"
) -> set[Date]:
    return set(aggregate_by_date(df, F.count("*"), date_col))
