"""Tests that fitted models are independent of Spark cluster size."""

from contextlib import contextmanager

import pandas as pd
import pytest

from tests.helpers import to_indexed_pandas
from traitmill.queries import clustering


@contextmanager
def override_parallelism(spark, n_cores):
    """Temporarily set default parallelism and shuffle partitions to simulate `n_cores` cores."""
    jvm_conf = spark.sparkContext._jsc.sc().conf()
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    jvm_conf.set("spark.default.parallelism", str(n_cores))
    spark.conf.set("spark.sql.shuffle.partitions", n_cores)
    try:
        assert spark.sparkContext.defaultParallelism == n_cores
        yield
    finally:
        jvm_conf.remove("spark.default.parallelism")
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.parametrize(
    "query",
    [
        clustering.kmeans_centres,
    ],
)
def test_result_is_independent_of_parallelism(spark, data_dir, query):
    results = []
    for n_cores in (1, 16):
        with override_parallelism(spark, n_cores):
            df = query(spark, data_dir)
            results.append(to_indexed_pandas(df, df.columns[0]))
    pd.testing.assert_frame_equal(*results, rtol=1e-12, atol=1e-12)
