"""Tests that concurrently trained regressors do not slow each other down."""

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql.functions import expr

from tests.brute_force import X
from tests.helpers import to_spark_df
from traitmill.catalog import SCORES
from traitmill.kernels import convnet
from traitmill.models import network
from traitmill.models.linear import fit_linear
from traitmill.models.training import TrainingSet
from traitmill.plans.comparison import LowParallelismFit


def make_random_scores(spark):
    return to_spark_df(
        spark, pd.DataFrame(np.random.default_rng(0).random((800, 11)), columns=SCORES)
    )


def test_adam_avoids_subnormals_for_dead_units_without_affecting_weights(monkeypatch):
    rows = np.random.default_rng(0).random((1000, 11))
    weights = convnet.glorot_weights(10, 0)
    convnet.unflatten_weights(weights, 10)["hidden"][0, ::2] = -100
    initial_state = np.stack(
        [weights, np.where(weights, 1e-270, 0), np.zeros_like(weights)]
    )
    state = convnet.run_adam_epoch(initial_state, 0, rows, 1, 0.001)
    assert np.abs(state[state != 0]).min() >= np.finfo(float).smallest_normal
    monkeypatch.setattr(convnet, "_NEGLIGIBLE", 0)
    np.testing.assert_array_equal(
        state[0], convnet.run_adam_epoch(initial_state, 0, rows, 1, 0.001)[0]
    )


def test_network_fit_is_independent_of_task_count(spark):
    train = TrainingSet(make_random_scores(spark), 800, "id", X, "pc11")
    is_validation = expr("id % 5 = 0")
    default_model = network.fit_network(train, is_validation, epochs=1)
    capped_model = network.fit_network(
        train, is_validation, epochs=1, most_tasks=lambda: 3
    )
    np.testing.assert_array_equal(capped_model.weights, default_model.weights)
    assert capped_model.history == default_model.history


def test_completed_fit_releases_cores(spark, monkeypatch):
    fit = LowParallelismFit(
        fit_linear, TrainingSet(make_random_scores(spark), 800, "id", X, "pc11")
    )
    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)
    assert fit.tasks_beside() == 4
    fit()
    assert fit.tasks_beside() == 8
