"""Euclidean k-means clustering using MLlib."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit

from traitmill.functions.numeric import squared_distance
from traitmill.models.training import ML_VECTOR, TrainingSet
from traitmill.settings import SEED


@dataclass(frozen=True)
class KMeansModel:
    """Fitted k-means model. `centres` has one row per cluster, indexed from 0."""

    features: Sequence[str]
    centres: np.ndarray

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the nearest `cluster` and the `distance` to its centre. Ties go to the lowest id."""
        costs = array(
            *(squared_distance(self.features, centre) for centre in self.centres)
        )
        prediction_cols = {
            "cluster": expr("int(array_position(_costs, array_min(_costs))) - 1"),
            "distance": expr("sqrt(array_min(_costs))"),
        }
        return (
            rows.withColumn("_costs", costs).withColumns(prediction_cols).drop("_costs")
        )

    def summary(self, rows: DataFrame) -> DataFrame:
        """Return each cluster's `n_rows`, `cost` (sum of squared distances) and centre `c1`, `c2`, ..."""
        cost = expr("sum(distance * distance) AS cost")
        totals = (
            self.transform(rows)
            .groupBy("cluster")
            .agg(count("*").alias("n_rows"), cost)
        )
        axes = enumerate(self.centres.T.tolist(), 1)
        return totals.withColumns(
            {f"c{n}": lit(axis)[col("cluster")] for n, axis in axes}
        )


def fit_kmeans(
    train: TrainingSet,
    k: int = 3,
    max_iter: int = 20,
    tolerance: float = 1e-4,
    seed: int = SEED,
) -> KMeansModel:
    """Fit `k` clusters until no centre moves more than `tolerance` or `max_iter` is reached."""
    kmeans = KMeans(
        featuresCol=ML_VECTOR, k=k, maxIter=max_iter, tol=tolerance, seed=seed
    )
    with train.ml_rows() as rows:
        return KMeansModel(train.features, np.array(kmeans.fit(rows).clusterCenters()))
