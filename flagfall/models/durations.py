"""Trip duration model, using features known at pickup.

Time of day, location and distance have multiplicative effects on pace, so the model is additive on a log scale.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.models.additive import outlier_weight, fit_linear_model
from flagfall.schemas import TRIP_KEY

# Starting and stopping add a fixed overhead to every trip, equivalent to about a tenth of a mile.
_MILES = "(trip_distance + 0.1)"

_FACTORS = {
    "coarse_length": "size(filter(array(0.3, 1, 3, 8, 20), edge -> trip_distance >= edge))",
    "fine_length": f"floor(5 * ln({_MILES}))",
    "time_of_day": "pickup_hour",
    "weekend_time": "if(day_of_week IN ('Sat', 'Sun'), pickup_hour, NULL)",
    "origin": "pulocationid",
    "boroughs": "array(pu_borough, do_borough)",
}

_PRIOR_MINUTES_PER_MILE = 5
_PLAUSIBLE_PACE_FACTOR = 20


def is_moving() -> Column:
    return (F.col("trip_distance") > 0) & (F.col("duration_min") > 0)


def fit(trips: DataFrame) -> PipelineModel:
    """Fit a linear model of log minutes per mile, downweighting trips with an outlier pace."""
    log_pace = F.log(F.col("duration_min") / F.expr(_MILES))
    prior_log_pace = math.log(_PRIOR_MINUTES_PER_MILE)
    weight = outlier_weight(log_pace - prior_log_pace, math.log(_PLAUSIBLE_PACE_FACTOR))
    return fit_linear_model(
        trips.filter(is_moving()), _FACTORS, log_pace, weight, prior_log_pace
    )


def predict(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Return the actual duration and ``predicted_min`` for each trip with a positive distance and duration."""
    predicted = (F.expr(_MILES) * F.exp("prediction")).alias("predicted_min")
    return model.transform(trips.filter(is_moving())).select(
        *TRIP_KEY, "duration_min", predicted
    )
