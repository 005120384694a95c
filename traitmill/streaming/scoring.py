"""Streaming inference and incremental model refitting on dimensionality-reduced rows."""

import numpy as np
from pyspark.sql import DataFrame

from traitmill.catalog import FEATURES, SCORES, TARGET
from traitmill.models.linear import solve_least_squares
from traitmill.models.network import Network
from traitmill.operators.cleaning import unusable_rows, usable_rows
from traitmill.operators.moments import Moments, column_moments
from traitmill.runtime import create_local_table
from traitmill.sources.keyed_table import KeyedTable
from traitmill.streaming.job import AppendTable, StreamJob

_PREDICTIONS_SCHEMA = "row_id bigint, label double, prediction double"
_MOMENTS_SCHEMA = "n_rows bigint, mean array<double>, scatter array<array<double>>"
_COEFFICIENTS_SCHEMA = "term string, coefficient double, n_rows bigint"


def score_with_network(
    rows: DataFrame, network: Network, output_path: str
) -> StreamJob:
    """Append the network's output to `predictions` and rows with invalid features to `set_aside`."""
    predictions_table = AppendTable(rows.sparkSession, f"{output_path}/predictions")
    quarantine_table = AppendTable(rows.sparkSession, f"{output_path}/set_aside")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = network.transform(usable_rows(batch_df, network.features))
        predictions_df = scored_df.selectExpr(
            "row_id", f"{TARGET} AS label", "prediction"
        )
        predictions_table.append(predictions_df, batch_id)
        quarantine_table.append(unusable_rows(batch_df, network.features), batch_id)

    return StreamJob(
        rows,
        output_path,
        write_batch,
        lambda: predictions_table.read(_PREDICTIONS_SCHEMA),
    )


def refit_linear(rows: DataFrame, output_path: str) -> StreamJob:
    """Incrementally update the least-squares `coefficients` over all rows processed so far.

    Each batch's moments are merged with the stored `moments` to avoid rereading earlier rows.
    """
    spark = rows.sparkSession
    moments_table = KeyedTable(spark, f"{output_path}/moments", _MOMENTS_SCHEMA, [])
    coefficients_table = KeyedTable(
        spark, f"{output_path}/coefficients", _COEFFICIENTS_SCHEMA, ["term"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        moments = column_moments(batch_df, SCORES)
        for n_rows, mean, scatter in moments_table.read(before=batch_id).take(1):
            moments += Moments(n_rows, np.array(mean), np.array(scatter))
        moments_row = (moments.n_rows, moments.mean.tolist(), moments.scatter.tolist())
        moments_table.replace(
            create_local_table(spark, [moments_row], _MOMENTS_SCHEMA), batch_id
        )
        coefficients_df = solve_least_squares(moments, FEATURES).coefficients(spark)
        coefficients_table.replace(
            coefficients_df.selectExpr("*", f"{moments.n_rows}L AS n_rows"), batch_id
        )

    return StreamJob(
        usable_rows(rows, SCORES), output_path, write_batch, coefficients_table.read
    )
