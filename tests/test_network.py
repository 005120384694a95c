"""Tests for the convolutional neural network."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when
from tests.brute_force import mse
from tests.helpers import to_indexed_pandas, to_spark_df
from traitmill.kernels import convnet
from traitmill.models.network import Network, fit_network
from traitmill.models.training import TrainingSet


def test_parameter_count_and_minimum_input_size():
    assert len(convnet.zero_weights(10)) == 8449
    with pytest.raises(ValueError, match="at least 4 inputs"):
        convnet.zero_weights(3)


@pytest.mark.parametrize("n_inputs", [4, 7, 10])
def test_gradient_matches_finite_differences(n_inputs):
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.2, len(convnet.zero_weights(n_inputs)))
    inputs = rng.normal(size=(9, n_inputs))
    labels = rng.normal(size=9)
    gradient = convnet.gradient(weights, inputs, labels)
    for i in [*range(200), *rng.integers(len(weights), size=100), *range(-65, 0)]:
        delta = np.zeros_like(weights)
        delta[i] = 1e-6
        loss_plus, loss_minus = (
            mse(labels, convnet.predict(weights + d, inputs)) for d in (delta, -delta)
        )
        assert gradient[i] == pytest.approx((loss_plus - loss_minus) / 2e-6, abs=1e-6)


def test_first_adam_step_size_equals_learning_rate():
    rows = np.random.default_rng(0).normal(size=(32, 11))
    weights = convnet.glorot_weights(10, 1)
    gradient = convnet.gradient(weights, rows[:, :-1], rows[:, -1])
    updated = convnet.run_adam_epoch(
        np.stack([weights, 0 * gradient, 0 * gradient]), 0, rows, 32, 0.001
    )[0]
    is_large = abs(gradient) > 1e-3
    np.testing.assert_allclose(
        (weights - updated)[is_large], 0.001 * np.sign(gradient[is_large]), rtol=0.01
    )


def test_predictions_are_independent_of_batch_size_and_row_position():
    weights = convnet.glorot_weights(10, 1)
    row = np.linspace(-1, 1, 10)
    outputs = [
        convnet.predict(weights, np.tile(row, (n_rows, 1)))
        for n_rows in (0, 1, 7, 256, 1001)
    ]
    assert len(set(np.concatenate(outputs))) == 1


def test_sharded_training_reports_correct_losses_and_ignores_validation_labels(
    spark, tight_limits
):
    features = list("abcd")
    pdf = pd.DataFrame(
        np.random.default_rng(4).normal(size=(2800, 4)), columns=features
    )
    df = to_spark_df(spark, pdf.assign(y=pdf.a - pdf.c))
    is_validation = col("id") < 300

    def fit(input_df):
        return fit_network(
            TrainingSet(input_df, 2800, "id", features, "y"), is_validation, epochs=1
        )

    network = fit(df)
    restored = Network.from_table(network.weight_table(spark), features)
    scored = to_indexed_pandas(restored.transform(df), "id")
    losses = [
        mse(subset.y, subset.prediction)
        for subset in (scored.iloc[300:], scored.iloc[:300])
    ]
    assert network.history[1] == pytest.approx((1, 2500, 300, *losses))
    assert network.history[1].train_loss < network.history[0].train_loss
    relabeled_df = df.withColumn("y", when(is_validation, 99.0).otherwise(col("y")))
    np.testing.assert_array_equal(fit(relabeled_df).weights, network.weights)
