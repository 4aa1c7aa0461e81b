"""Exact quantiles from value counts, so the cost per group scales with distinct values instead of rows.

Quantile p is the value at position ceil(p * n) of a group's n values in ascending order. Values must be non-null.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.operators.running import running_sum, with_running

Quantiles = Mapping[str, Fraction]

MEDIAN = Fraction(1, 2)


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Count the rows for each distinct combination of ``columns``, as ``trips``."""
    return df.groupBy(*columns).agg(F.count("*").alias("trips"))


def exact_quantiles(
    counts: DataFrame, group: Sequence[str], value: str, quantiles: Quantiles
) -> DataFrame:
    """Compute each group's ``trips`` and named quantiles from ``value_counts``, for values of any cardinality."""
    sums = {
        "_reached": running_sum("trips"),
        "_onward": running_sum("trips", backward=True),
    }
    cumulative = with_running(counts, group, [value], sums).withColumn(
        "_size", F.expr("_reached + _onward - trips")
    )
    return _aggregate_quantiles(cumulative, group, value, quantiles)


def grid_quantiles(
    counts: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Quantiles,
    *aggregates: Column
) -> DataFrame:
    """Compute exact quantiles of discretized values in one shuffle, plus any ``aggregates`` over each group's counts.

    Bounded cardinality limits the window size even for large groups: clean trips have only 21,601 possible durations.
    """
    group_window = Window.partitionBy(*group)
    sums = {
        "_reached": F.sum("trips").over(group_window.orderBy(value)),
        "_size": F.sum("trips").over(group_window),
    }
    return _aggregate_quantiles(
        counts.withColumns(sums), group, value, quantiles, *aggregates
    )


def _aggregate_quantiles(
    cumulative: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Quantiles,
    *aggregates: Column
) -> DataFrame:
    quantile_columns = (
        F.min(
            F.when(
                F.col("_reached") * p.denominator >= F.col("_size") * p.numerator,
                F.col(value),
            )
        ).alias(name)
        for name, p in quantiles.items()
    )
    return cumulative.groupBy(*group).agg(
        F.sum("trips").alias("trips"), *quantile_columns, *aggregates
    )
