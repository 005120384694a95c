"""Helpers for collecting Spark results and comparing them with DuckDB."""

import math
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def to_indexed_pandas(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    """Convert to pandas, indexed and sorted by any `index_cols`, which must form a unique key."""
    result = df.toArrow().to_pandas()
    return (
        result.set_index(list(index_cols), verify_integrity=True).sort_index()
        if index_cols
        else result
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, list))
        ]
        return (
            exact_values,
            [f"{value + 0:.6g}" for value in row if isinstance(value, float)],
            repr(row),
        )

    return sorted((tuple(row.values()) for row in table.to_pylist()), key=sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or found == pytest.approx(expected, rel=1e-9, abs=1e-12)
    return found == expected


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB query result, ignoring row order."""
    found = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert found.column_names == expected.column_names
    for found_field, expected_field in zip(found.schema, expected.schema):
        assert found_field.type.id == expected_field.type.id, (
            found_field,
            expected_field,
        )
    assert found.num_rows == expected.num_rows
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert found_row == expected_row or all(
            map(_values_match, found_row, expected_row)
        ), (found_row, expected_row)


def assert_close(found: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert that the indexes are equal and the expected columns match within 1e-9."""
    assert list(found.index) == list(expected.index)
    np.testing.assert_allclose(found[expected.columns], expected, rtol=0, atol=1e-9)


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def to_spark_df(spark, pandas_df: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to Spark, with its index as the `id` column."""
    return spark.createDataFrame(
        pa.Table.from_pandas(pandas_df.rename_axis("id").reset_index())
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark, action: Callable) -> tuple:
    """Run `action` and return its result and the size in bytes of the shuffle files it writes."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in disk_manager.localDirsString()
            for path in Path(local_dir).rglob("*.data")
        }

    existing_files = list_shuffle_files()
    result = action()
    return result, sum(
        path.stat().st_size for path in list_shuffle_files() - existing_files
    )


@contextmanager
def temporary_conf(spark, values: dict):
    """Override session config within a `with` block and restore it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
