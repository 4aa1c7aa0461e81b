"""Tip models that predict the probability of no tip and estimate unrecorded cash tips."""

import functools
import operator
import sys

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.models.additive import (
    outlier_weight,
    fit_logistic_model,
    fit_linear_model,
    predicted_probability,
)
from flagfall.operators.tipping import is_paid_by_card
from flagfall.schemas import CHARGE_COLUMNS, TRIP_KEY

# No feature depends on the tip, the total amount or the payment type.
_FACTORS = {
    "origin": "pulocationid",
    "origin_borough": "pu_borough",
    "destination_borough": "do_borough",
    "time_of_day": "pickup_hour",
    "vendor": "vendorid",
    "tariff": "ratecodeid",
    "fare_size": "floor(log2(fare_amount))",
}

# Bills and tip rates far above these are mostly data entry errors and get near-zero training weight.
_PLAUSIBLE_BILL = 1000.0
_PLAUSIBLE_TIP_RATE = 3.0

_TYPICAL_BILL = 20.0
_TYPICAL_TIP_RATE = 0.15


def has_known_tip() -> Column:
    return is_paid_by_card() & F.isnotnull("tip_amount")


def has_usable_tip() -> Column:
    return is_paid_by_card() & (F.col("tip_amount") >= 0)


def fit_no_tip(trips: DataFrame) -> PipelineModel:
    """Fit a logistic model of the probability that a card trip has no tip."""
    return fit_logistic_model(
        trips.filter(has_known_tip()), _FACTORS, F.col("tip_amount") == 0
    )


def predict_no_tip(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Return the ``no_tip`` label and its predicted probability for each card trip with a known tip."""
    return model.transform(trips.filter(has_known_tip())).select(
        *TRIP_KEY,
        (F.col("tip_amount") == 0).alias("no_tip"),
        predicted_probability().alias("no_tip_probability"),
    )


def fit_tip_rate(trips: DataFrame) -> PipelineModel:
    """Fit the tip per dollar billed on card trips. Weighting by the bill keeps estimated totals calibrated."""
    rate = F.col("tip_amount") / _pre_tip_amount()
    weight = (
        _pre_tip_amount()
        / _TYPICAL_BILL
        * outlier_weight(_pre_tip_amount(), _PLAUSIBLE_BILL)
        * outlier_weight(rate, _PLAUSIBLE_TIP_RATE)
    )
    return fit_linear_model(
        trips.filter(has_usable_tip()), _FACTORS, rate, weight, _TYPICAL_TIP_RATE
    )


def estimate_tips(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Estimate each positive-fare trip's tip as the mean for comparable card trips, regardless of payment type."""
    estimate = _clip_to_finite(
        F.greatest("prediction", F.lit(0.0)) * _pre_tip_amount()
    ).alias("estimated_tip")
    scored = model.transform(trips.filter(F.col("fare_amount") > 0))
    return scored.select(*TRIP_KEY, "payment_type", "tip_amount", estimate)


def _pre_tip_amount() -> Column:
    """Sum all charges except the tip, with the fare as a lower bound."""
    charges = (
        F.coalesce(name, F.lit(0.0)) for name in CHARGE_COLUMNS if name != "tip_amount"
    )
    return _clip_to_finite(
        F.greatest(functools.reduce(operator.add, charges), "fare_amount")
    )


def _clip_to_finite(amount: Column) -> Column:
    return F.least(amount, F.lit(sys.float_info.max))
