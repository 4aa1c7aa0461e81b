"""Regression models with only categorical features, fitted on aggregated cells instead of individual trips.

Trips with identical features can be aggregated into one cell before fitting without changing the result. Training
therefore shuffles partial sums once, and the solver iterates over a table whose size is bounded by the feature
cardinalities. Every category seen in training gets a coefficient. Unseen categories are treated as average.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.session import create_local_df
from flagfall.workspace import checkpoint, scratch

# Maps each feature name to the SQL expression for a trip's category. Null is its own category.
Factors = Mapping[str, str]

_CELL_SCHEMA = {"categories": "array<string>", "label": "double", "weight": "double"}

# L2 regularization strength: each coefficient shrinks toward zero as if this much weight of average trips were added,
# which limits overfitting on rare categories.
_SHRINKAGE = 10.0


def outlier_weight(value: Column, threshold: float) -> Column:
    """Return a sample weight near 1 for typical values, 0.5 at ``threshold``, and decaying quickly to 0 beyond it."""
    return 1 / (1 + F.pow(value / threshold, 4))


def fit_linear_model(
    trips: DataFrame, factors: Factors, target: Column, weight: Column, prior: float
) -> PipelineModel:
    """Fit an additive model of the weighted mean of ``target``. With no trips, ``prediction`` is ``prior``."""
    categorizer = _categorizer(factors)
    categorized_df = categorizer.transform(trips.filter(weight > 0))
    cells = categorized_df.groupBy("categories").agg(
        F.sum(weight * target) / F.sum(weight), F.sum(weight)
    )
    return _fit(LinearRegression(), categorizer, cells, [prior])


def fit_logistic_model(
    trips: DataFrame, factors: Factors, label: Column
) -> PipelineModel:
    """Fit an additive model of the log odds of ``label``. With no trips, ``predicted_probability`` is 0.5."""
    categorizer = _categorizer(factors)
    cells = (
        categorizer.transform(trips).groupBy("categories", label.cast("double")).count()
    )
    *transformers, model = _fit(
        LogisticRegression(family="binomial", tol=1e-5), categorizer, cells, [0.0, 1.0]
    ).stages
    # A newly fitted model's training summary references the session, which cannot always be serialized to executors.
    # Saving and reloading the model drops the summary.
    with scratch(trips.sparkSession) as scratch_dir:
        model.save((scratch_dir / "model").path)
        return PipelineModel(
            [*transformers, LogisticRegressionModel.load((scratch_dir / "model").path)]
        )


def predicted_probability() -> Column:
    return vector_to_array(F.col("probability"))[1]


def _categorizer(factors: Factors) -> SQLTransformer:
    category_exprs = ", ".join(
        f"concat_ws('=', '{name}', CAST({sql} AS string))"
        for name, sql in factors.items()
    )
    return SQLTransformer(
        statement=f"SELECT *, array({category_exprs}) AS categories FROM __THIS__"
    )


def _fit(
    estimator: LinearRegression | LogisticRegression,
    categorizer: SQLTransformer,
    observed_df: DataFrame,
    prior_labels: Sequence[float],
) -> PipelineModel:
    prior = create_local_df(
        observed_df.sparkSession,
        [(["prior"], label, 1.0) for label in prior_labels],
        _CELL_SCHEMA,
    )
    # The solver aggregates per partition. Unlike a cache, a checkpoint lets Spark coalesce small partitions first.
    cells = checkpoint(prior.union(observed_df))
    (total_weight,) = cells.agg(F.sum("weight")).first()
    vocab_size = cells.select(F.explode("categories")).distinct().count()
    vectorizer = CountVectorizer(
        inputCol="categories", outputCol="features", vocabSize=vocab_size
    ).fit(cells)
    estimator.setParams(
        weightCol="weight", regParam=_SHRINKAGE / total_weight, standardization=False
    )
    return PipelineModel(
        [categorizer, vectorizer, estimator.fit(vectorizer.transform(cells))]
    )
