"""Tests for least-squares linear regression."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import X, solve_least_squares, mse
from tests.helpers import to_indexed_pandas, to_spark_df
from traitmill.models.linear import fit_linear
from traitmill.models.training import TrainingSet
from traitmill.queries import streams


@pytest.fixture(scope="module")
def sides(any_dir):
    return brute_force.split_train_test(brute_force.load_regression_rows(any_dir))


def test_streaming_fit_uses_all_rows(spark, any_dir):
    pdf = brute_force.load_regression_rows(any_dir)
    actual = to_indexed_pandas(streams.stream_linear_refit(spark, any_dir), "term").loc[
        [*X, "intercept"]
    ]
    np.testing.assert_allclose(
        actual.coefficient, solve_least_squares(pdf[X], pdf.pc11), 1e-9
    )
    assert set(actual.n_rows) == {len(pdf)}


def test_fit_handles_constant_collinear_and_large_offset_features(spark):
    x = np.arange(7.0)
    df = to_spark_df(
        spark, pd.DataFrame({"a": x + 1e9, "b": 3 * x, "c": 0.1, "y": 2 * x + 1})
    )
    predictions = to_indexed_pandas(
        fit_linear(TrainingSet(df, 7, "id", ["a", "b", "c"], "y")).transform(df)
    )
    np.testing.assert_allclose(predictions.prediction, predictions.y, atol=1e-5)
