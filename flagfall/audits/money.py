"""Audits for fare issues that row-level rules miss: mismatched totals, and refunded charges left in clean revenue."""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.keys import fingerprint
from flagfall.functions.rows import evaluate_once
from flagfall.functions.totals import as_decimal
from flagfall.operators.dedupe import GROUPING_KEY
from flagfall.operators.joins import measured
from flagfall.operators.rules import is_clean
from flagfall.operators.running import (
    running_max,
    running_min,
    running_sum,
    with_running,
)
from flagfall.schemas import CHARGE_COLUMNS, TRIP_KEY
from flagfall.workspace import materialize

# Above this amount, a double can no longer represent a sum of cents exactly.
MAX_AMOUNT = 1e12

# A refund matches its charge on every trip key column except the total.
_RIDE_KEY = tuple(name for name in GROUPING_KEY if name != "total_amount")


def fare_reconciliation(trips_df: DataFrame) -> DataFrame:
    """Return trips whose total differs from the sum of their eight charges in whole cents. Null charges count as 0."""
    charges_cents = functools.reduce(
        operator.add,
        (F.coalesce(to_cents(name), F.lit(0.0)) for name in CHARGE_COLUMNS),
    )
    in_range = F.greatest(*map(F.abs, ("total_amount", *CHARGE_COLUMNS))) <= MAX_AMOUNT
    cents_columns = evaluate_once(
        charges_cents=F.when(in_range, charges_cents).cast("bigint"),
        total_cents=to_cents("total_amount").try_cast("bigint"),
    )
    null_charges = functools.reduce(
        operator.add, (F.isnull(name).cast("int") for name in CHARGE_COLUMNS)
    )
    return (
        trips_df.select(*TRIP_KEY, cents_columns, null_charges.alias("null_charges"))
        .selectExpr(
            *TRIP_KEY,
            "charges_cents",
            "total_cents - charges_cents AS gap_cents",
            "null_charges",
        )
        .filter("gap_cents <> 0")
    )


def to_cents(col_name: str) -> Column:
    """Convert an amount to whole cents. Decimal rounding is slow, so it is applied only to rare fractional cents."""
    return F.expr(
        f"rint(100 * if(rint(100 * {col_name}) / 100 = {col_name}, {col_name}, round({col_name}, 2)))"
    )


def refund_matches(validated_df: DataFrame) -> DataFrame:
    """Match each refund to the charge for the same ride whose total is nearest to the refunded amount.

    A ride's refunds and charges are sorted together by absolute amount, so the nearest charge is either the preceding
    or the following one. This avoids a pairwise join, so a ride can have any number of refunds and charges.
    """
    total = F.col("total_amount")
    transactions_df = materialize(
        validated_df.select(*TRIP_KEY, is_clean().alias("is_clean")).filter(total != 0)
    )
    refunded_rides_df = measured(
        transactions_df.filter(total < 0)
        .select(fingerprint(_RIDE_KEY).alias("ride"))
        .distinct()
    )
    is_charge = (total > 0) & F.isnotnull("pickup_ts")
    candidates_df = transactions_df.join(
        refunded_rides_df, fingerprint(_RIDE_KEY) == F.col("ride"), "left_semi"
    ).withColumns(
        {
            "size": F.abs(total),
            "charges": is_charge.cast("int"),
            "charge": F.when(is_charge, F.struct(total.alias("total"), "is_clean")),
        }
    )
    running_aggs = {
        "below": running_max("charge"),
        "above": running_min("charge", backward=True),
        "charges_below": running_sum("charges"),
        "charges_above": running_sum("charges", backward=True),
    }
    refunds_df = with_running(
        candidates_df, _RIDE_KEY, ["size", "total_amount"], running_aggs
    ).filter(total < 0)

    amounts = F.col("below.total"), F.col("size"), F.col("above.total")
    use_lower = F.coalesce(
        _lower_is_nearer(*map(as_decimal, amounts)),
        _lower_is_nearer(*amounts),
        F.isnull("above"),
    )
    match_kind = (
        F.when(F.isnull("match"), "none")
        .when(F.col("match.total") == F.col("size"), "full")
        .otherwise("partial")
    )
    return refunds_df.withColumn(
        "match", F.when(use_lower, F.col("below")).otherwise(F.col("above"))
    ).select(
        *TRIP_KEY,
        (F.col("charges_below") + F.col("charges_above")).alias("candidates"),
        F.col("match.total").alias("charge_total"),
        F.col("match.is_clean").alias("charge_is_clean"),
        match_kind.alias("match_kind"),
    )


def _lower_is_nearer(lower: Column, amount: Column, upper: Column) -> Column:
    return amount - lower <= upper - amount
