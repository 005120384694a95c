"""Fit several models concurrently and write their predictions for a shared test set."""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from traitmill.models.training import TrainingSet
from traitmill.runtime import run_concurrently
from traitmill.sources.tables import write_table


class Predictor(Protocol):
    """Interface for a fitted model."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column."""


class LowParallelismFit:
    """A long-running fit using a training set's `n_summing_tasks`, which may not occupy all cores.

    A concurrent fit with higher parallelism would delay each pass of this one, finish first, and
    then leave the spare cores idle. Limiting it to `tasks_beside` tasks avoids this contention.
    """

    def __init__(
        self, fit_fn: Callable[[TrainingSet], Predictor], training_set: TrainingSet
    ):
        self._fit = fit_fn
        self._train = training_set
        self._has_ended = False

    def __call__(self) -> Predictor:
        try:
            return self._fit(self._train)
        finally:
            self._has_ended = True

    def tasks_beside(self) -> int:
        """Return the number of tasks a concurrent fit should use.

        Until this fit ends, this is the number of spare cores, provided they number at least two
        and at least a quarter of the total. Otherwise it is the training set's `n_shards`.
        """
        total_cores = self._train.rows.sparkSession.sparkContext.defaultParallelism
        spare_cores = total_cores - self._train.n_summing_tasks
        return (
            self._train.n_shards
            if self._has_ended or spare_cores < max(2, total_cores / 4)
            else spare_cores
        )


def fit_and_predict(
    fit_fns: Mapping[str, Callable[[], Predictor]],
    test_df: DataFrame,
    key: str,
    label_col: str,
    path: str,
) -> tuple[dict[str, Predictor], DataFrame]:
    """Return the fitted models and the (`key`, `label`, `prediction`, `model`) table saved at `path`."""

    def run_model(name: str) -> tuple[Predictor, DataFrame]:
        model = fit_fns[name]()
        predictions = model.transform(test_df).select(
            key, col(label_col).alias("label"), "prediction"
        )
        stored_df = write_table(predictions, f"{path}/model={name}")
        return model, stored_df.withColumn("model", lit(name))

    models, prediction_dfs = zip(
        *run_concurrently(
            test_df.sparkSession, *(partial(run_model, name) for name in fit_fns)
        )
    )
    return dict(zip(fit_fns, models)), reduce(DataFrame.unionByName, prediction_dfs)
