"""Least-squares linear regression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from traitmill.functions.names import column
from traitmill.functions.numeric import weighted_sum
from traitmill.models.training import TrainingSet
from traitmill.operators.metrics import regression_scores
from traitmill.operators.moments import Moments, column_moments
from traitmill.operators.splitting import Split
from traitmill.runtime import create_local_table

_COLLINEARITY_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearModel:
    """Predicts the intercept plus the weighted sum of the features."""

    features: Sequence[str]
    weights: np.ndarray
    intercept: float

    def prediction(self) -> Column:
        """Return the prediction as a column expression."""
        return weighted_sum(self.features, self.weights, self.intercept)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a `prediction` column."""
        return rows.withColumn("prediction", self.prediction())

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return `(term, coefficient)` rows for the intercept, followed by each feature."""
        terms = [
            ("intercept", float(self.intercept)),
            *zip(self.features, self.weights.tolist()),
        ]
        return create_local_table(spark, terms, "term string, coefficient double")


def solve_least_squares(moments: Moments, features: Sequence[str]) -> LinearModel:
    """Regress the last column of `moments` on its first `len(features)` columns.

    If features are constant or collinear, return the minimum-norm solution in standardized weights.
    """
    n_features = len(features)
    scale = np.sqrt(np.maximum(np.diag(moments.scatter)[:n_features], 0))
    scale[scale == 0] = 1
    correlation = moments.scatter[:n_features, :n_features] / np.outer(scale, scale)
    solution = np.linalg.lstsq(
        correlation, moments.scatter[:n_features, -1] / scale, _COLLINEARITY_TOLERANCE
    )
    weights = solution[0] / scale
    return LinearModel(
        features, weights, moments.mean[-1] - moments.mean[:n_features] @ weights
    )


def fit_linear(train: TrainingSet) -> LinearModel:
    """Fit ordinary least squares with an intercept, using the moments of the training data."""
    train.require_rows()
    return solve_least_squares(
        column_moments(train.rows, [*train.features, train.label]), train.features
    )


def error_by_feature_count(
    split: Split, features: Sequence[str], label: str
) -> DataFrame:
    """Return `train_mse`, `test_mse` and `test_r2` for each feature count `n_features`.

    Each model uses the first `n_features` features. All models are fitted from one set of moments
    and evaluated in a single additional pass.
    """
    moments = column_moments(split.train, [*features, label])
    models = [
        solve_least_squares(moments, features[:count])
        for count in range(1, len(features) + 1)
    ]
    predictions = split.rows.select(
        "is_test",
        column(label).alias("label"),
        array(*(model.prediction() for model in models)).alias("predictions"),
    ).selectExpr(
        "is_test", "label", "posexplode(predictions) AS (position, prediction)"
    )
    return (
        regression_scores(predictions, ["position", "is_test"])
        .groupBy(expr("position + 1 AS n_features"))
        .agg(
            expr("max(mse) FILTER (WHERE NOT is_test) AS train_mse"),
            expr("max(mse) FILTER (WHERE is_test) AS test_mse"),
            expr("max(r2) FILTER (WHERE is_test) AS test_r2"),
        )
    )
