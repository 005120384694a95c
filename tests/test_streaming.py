"""Tests that streaming matches batch results regardless of batching, arrival order or restarts."""

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.awkward_tables import HEADER
from tests.brute_force import X
from tests.helpers import assert_matches_sql, to_indexed_pandas, to_sorted_tuples
from traitmill.queries import streams_sql
from traitmill.queries.inputs import load_network
from traitmill.sources.tables import SCHEMAS
from traitmill.streaming import feed, monitoring, scoring
from traitmill.streaming.ingest import ingest_lines, ingest_new_files
from traitmill.streaming.job import parquet_stream


@pytest.fixture
def run_roughly(spark, awkward_dir, tmp_path):
    """Run a job on three random micro-batches, crashing and restarting after the second write."""

    def run(table_name, make_job):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        row_indices = np.array_split(
            np.random.default_rng(0).permutation(table.num_rows), 3
        )
        (tmp_path / "in").mkdir()

        def stage_files_and_build_job(*file_ids):
            for file_id in file_ids:
                pq.write_table(
                    table.take(row_indices[file_id]), tmp_path / f"in/{file_id}.parquet"
                )
            schema = SCHEMAS[table_name]
            stream_df = parquet_stream(
                spark, f"{tmp_path}/in", schema, maxFilesPerTrigger=1
            )
            return make_job(stream_df, f"{tmp_path}/out")

        job = stage_files_and_build_job(0, 1)

        def write_then_crash(batch_df, batch_id):
            job.write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("planned crash")

        with pytest.raises(StreamingQueryException, match="planned crash"):
            replace(job, write_batch=write_then_crash).catch_up()
        return stage_files_and_build_job(2).catch_up()

    return run


JOBS = {
    ingest_lines: ("catalog_lines", streams_sql.STREAM_CSV_INGEST),
    feed.clean_feed: ("association_feed", streams_sql.STREAM_CLEAN_DISTINCT),
    feed.track_trait_shares: ("association_feed", streams_sql.STREAM_TRAIT_SHARES),
    feed.track_missing_by_week: (
        "association_feed",
        streams_sql.STREAM_MISSING_BY_WEEK,
    ),
    monitoring.track_regression_errors: (
        "regression_predictions",
        streams_sql.STREAM_REGRESSION_METRICS,
    ),
    monitoring.track_classification_scores: (
        "trait_predictions",
        streams_sql.STREAM_CLASSIFICATION_METRICS,
    ),
}


@pytest.mark.parametrize("make_job", JOBS)
def test_job_recovers_from_crash(run_roughly, awkward_dir, make_job):
    table_name, expected_sql = JOBS[make_job]
    assert_matches_sql(run_roughly(table_name, make_job), expected_sql, awkward_dir)


@pytest.mark.parametrize("make_job", JOBS)
def test_empty_source_returns_empty_result(spark, tmp_path, make_job):
    (tmp_path / "in").mkdir()
    original_conf = spark.conf.getAll
    stream_df = parquet_stream(spark, f"{tmp_path}/in", SCHEMAS[JOBS[make_job][0]])
    assert make_job(stream_df, f"{tmp_path}/out").catch_up().isEmpty()
    assert spark.conf.getAll == original_conf


def test_network_scoring_recovers_from_crash(spark, run_roughly, awkward_dir, tmp_path):
    network = load_network(spark, awkward_dir)
    scored_df = run_roughly(
        "reduced_features",
        lambda df, output_path: scoring.score_with_network(df, network, output_path),
    )
    assert_matches_sql(scored_df, streams_sql.STREAM_CNN_SCORING, awkward_dir)
    n_rows = len(brute_force.table(awkward_dir, "reduced_features"))
    assert (
        spark.read.parquet(f"{tmp_path}/out/set_aside").count()
        == n_rows - scored_df.count()
    )


def test_linear_refit_recovers_from_crash(run_roughly, awkward_dir):
    pdf = brute_force.load_regression_rows(awkward_dir)
    actual = to_indexed_pandas(
        run_roughly("reduced_features", scoring.refit_linear), "term"
    )
    expected = brute_force.solve_least_squares(pdf[X], pdf.pc11)
    np.testing.assert_allclose(actual.coefficient[[*X, "intercept"]], expected, 1e-9)
    assert set(actual.n_rows) == {len(pdf)}


def test_new_csv_files_are_ingested_exactly_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # A synthetic record with empty fields, a truncated line and a blank line.
    content = f"{HEADER}\n{',' * 16}\n2020-01-01,cut\n\n"
    for name in ("a.csv", "b.csv"):
        (tmp_path / "in" / name).write_text(content)
        counts_df = ingest_new_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    file_uris = [f"file:{tmp_path}/in/{name}" for name in ("a.csv", "b.csv")]
    assert to_sorted_tuples(counts_df) == [(uri, 3, 1, 1, 1, 0) for uri in file_uris]
    assert spark.read.parquet(f"{tmp_path}/out/accepted").count() == 2
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "file_name", "line"
    )
    assert to_sorted_tuples(quarantine_df) == [
        (uri, "2020-01-01,cut") for uri in file_uris
    ]
