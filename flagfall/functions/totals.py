"""Exact decimal sums that are independent of row order and partitioning.

A *partial sum* is a struct that can be stored and merged. It holds whole millionths in a decimal, which covers every
realistic amount, distance and duration. The remainder (extra decimal places, or magnitudes of a billion or more) is
summed separately as a double, so outliers do not overflow, get dropped or reduce the precision of the exact part.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_SCALE_FACTOR = 1e6
_MAX_EXACT_VALUE = 1e9
_SCALED_SUM_TYPE = "decimal(28,0)"

PARTIAL_SUM_TYPE = f"struct<millionths: {_SCALED_SUM_TYPE}, rest: double>"


def tally(value: Column | str) -> Column:
    """Aggregate the non-null values into a partial sum."""
    value = _to_column(value)
    scaled = F.when(
        F.abs(value) < _MAX_EXACT_VALUE, F.rint(value * _SCALE_FACTOR)
    ).otherwise(0.0)
    return _make_partial_sum(
        F.sum(scaled.cast("bigint").cast("decimal(18,0)")),
        F.sum(value - scaled / _SCALE_FACTOR),
    )


def merge_partial_sums(
    partial_sums: Column | str, window: WindowSpec | None = None
) -> Column:
    """Merge partial sums over the group, or over a window if one is given."""
    field_sums = [
        F.sum(_to_column(partial_sums)[field]) for field in ("millionths", "rest")
    ]
    return _make_partial_sum(
        *(
            field_sum if window is None else field_sum.over(window)
            for field_sum in field_sums
        )
    )


def partial_sum_to_double(partial_sum: Column | str) -> Column:
    """Convert a partial sum to the nearest double, or 0 if it is empty."""
    partial_sum = _to_column(partial_sum)
    return F.coalesce(
        (partial_sum["millionths"] * F.lit(Decimal("0.000001"))).cast("double")
        + partial_sum["rest"],
        F.lit(0.0),
    )


def exact_sum(value: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return partial_sum_to_double(tally(value))


def exact_mean(value: Column | str) -> Column:
    """Return the mean of the non-null values, or null if there are none."""
    return F.try_divide(exact_sum(value), F.count(value))


def fast_round(value: Column | str, decimals: int) -> Column:
    """Round like Spark's ``round``, falling back to it only near ties because its string conversion is slow."""
    value = _to_column(value)
    scaled = value * 10**decimals
    use_fast_path = (F.abs(scaled - F.rint(scaled)) < 0.49) & (
        F.abs(value) < _MAX_EXACT_VALUE
    )
    return F.when(use_fast_path, F.rint(scaled) / 10**decimals + 0.0).otherwise(
        F.round(value, decimals)
    )


def as_decimal(value: Column | str) -> Column:
    """Cast a double to its shortest decimal form for exact comparisons. Magnitudes of 1e18 or more become null."""
    return _to_column(value).try_cast("decimal(33,15)")


def _make_partial_sum(scaled_sum: Column, remainder: Column) -> Column:
    return F.struct(
        scaled_sum.cast(_SCALED_SUM_TYPE).alias("millionths"), remainder.alias("rest")
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
