"""Fare model with a base fare, a per-mile rate and a per-minute rate for each tariff."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.models.additive import outlier_weight
from flagfall.schemas import TRIP_KEY
from flagfall.session import create_local_df

# Rate codes that may have their own tariff. All other codes, including null, use the standard metered rate.
SPECIAL_RATE_CODES = (2, 3, 4, 5, 6)

# Fares far above this get near-zero training weight, so a single outlier cannot dominate the initial fit.
_PLAUSIBLE_FARE = 1000.0

# Huber threshold: residuals above this many dollars are penalized linearly instead of quadratically.
_HUBER_DOLLARS = 1.0
_IRLS_ITERATIONS = 2

_RIDGE_PENALTY = 1e-4

_TRAINING_SCHEMA = {"ratecodeid": "int"} | dict.fromkeys(
    ("trip_distance", "duration_min", "label", "trust"), "double"
)


def is_priced() -> Column:
    """Check whether a trip has the positive fare, distance and duration required for training."""
    return (
        (F.col("fare_amount") > 0)
        & (F.col("trip_distance") > 0)
        & (F.col("duration_min") > 0)
    )


def fit(trips: DataFrame) -> PipelineModel:
    """Fit tariffs by iteratively reweighted least squares to downweight inflated fares. Each fit is a single pass."""
    meter_features = {"miles": "trip_distance", "minutes": "duration_min"}
    feature_exprs = meter_features | {
        f"rate_{code}_{name}": f"if(ratecodeid = {code}, {value}, 0)"
        for code in SPECIAL_RATE_CODES
        for name, value in {"base": "1", **meter_features}.items()
    }
    select_list = ", ".join(
        f"{value} AS {name}" for name, value in feature_exprs.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
    ]

    # An all-zero dummy row with negligible weight keeps the fit defined when there are no trips.
    dummy_row = create_local_df(
        trips.sparkSession, [(None, 0.0, 0.0, 0.0, 1e-6)], _TRAINING_SCHEMA
    )
    base_weight = outlier_weight(F.col("fare_amount"), _PLAUSIBLE_FARE)
    labelled = trips.withColumns(
        {"label": F.col("fare_amount"), "trust": base_weight}
    ).filter(is_priced() & (base_weight > 0))
    training_data = PipelineModel(stages).transform(
        labelled.select(*_TRAINING_SCHEMA).union(dummy_row)
    )

    regression = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
    )
    model = regression.fit(training_data.withColumn("weight", F.col("trust")))
    huber_weight = _HUBER_DOLLARS / F.greatest(
        F.abs(F.col("label") - F.col("prediction")), F.lit(_HUBER_DOLLARS)
    )
    for _ in range(_IRLS_ITERATIONS):
        reweighted = model.transform(training_data).withColumn(
            "weight", F.col("trust") * huber_weight
        )
        model = regression.fit(reweighted.drop("prediction"))
    return PipelineModel([*stages, model])


def predict(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Return the actual fare and ``predicted_fare`` for each trip that satisfies ``is_priced``."""
    predicted = F.greatest("prediction", F.lit(0.0)).alias("predicted_fare")
    return model.transform(trips.filter(is_priced())).select(
        *TRIP_KEY, "fare_amount", predicted
    )
