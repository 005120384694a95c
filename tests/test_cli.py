"""Tests for the command-line interface."""

import pytest

from tests import brute_force
from tests.helpers import assert_matches_sql
from traitmill import cli
from traitmill.queries.streams_sql import STREAM_CLEAN_DISTINCT, STREAM_CNN_SCORING


def test_every_command_prints_help(capsys):
    for command in ([], *([name] for name in cli.COMMANDS)):
        with pytest.raises(SystemExit, match="0"):
            cli.main([*command, "--help"])
        assert "usage: traitmill" in capsys.readouterr().out


def test_prints_result_to_stdout(spark, awkward_dir, capsys):
    cli.main(["trait-shares", f"{awkward_dir}/panel_lines.parquet"])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|disease_trait|n_rows|percentage|" in stdout
    assert "|big|" in stdout


def test_streaming_command_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        cli.main(
            ["clean-feed", f"{awkward_dir}/association_feed.parquet", str(tmp_path)]
        )
    output_df = spark.read.parquet(f"{tmp_path}/associations").drop("batch")
    assert_matches_sql(output_df, STREAM_CLEAN_DISTINCT, awkward_dir)


def test_rows_are_scored_with_stored_weights(spark, awkward_dir, tmp_path):
    input_paths = [
        f"{awkward_dir}/{name}.parquet"
        for name in ("reduced_features", "network_weights")
    ]
    cli.main(["score-rows", *input_paths, str(tmp_path)])
    predictions_df = spark.read.parquet(f"{tmp_path}/predictions").drop("batch")
    assert_matches_sql(predictions_df, STREAM_CNN_SCORING, awkward_dir)


def test_saved_reduction_model_scores_or_quarantines_every_feed_record(
    spark, awkward_dir, tmp_path
):
    model_dir = f"{tmp_path}/model"
    output_dir = f"{tmp_path}/out"
    cli.main(["save-reduction", f"{awkward_dir}/associations.parquet", model_dir])
    cli.main(
        [
            "reduce-feed",
            f"{awkward_dir}/association_feed.parquet",
            model_dir,
            output_dir,
        ]
    )
    counts = [
        spark.read.parquet(f"{output_dir}/{name}").count()
        for name in ("scores", "set_aside")
    ]
    assert (
        sum(counts)
        == brute_force.table(awkward_dir, "association_feed").index.nunique()
    )


def test_cli_options_are_passed_to_models(spark, awkward_dir, tmp_path):
    panel_path = f"{awkward_dir}/panel_lines.parquet"
    cli.main(["cluster", panel_path, f"{tmp_path}/a", "--clusters", "5", "--seed", "1"])
    assert (
        spark.read.parquet(f"{tmp_path}/a/clusters")
        .select("cluster")
        .distinct()
        .count()
        == 5
    )
    cli.main(
        [
            "classify",
            panel_path,
            f"{tmp_path}/b",
            "--max-depth=0",
            "--test-share=0.5",
            "--c=10",
        ]
    )
    scores = spark.read.parquet(f"{tmp_path}/b/scores").first()
    assert scores.test_rows - scores.train_rows in (0, 1)
    leaves_df = spark.read.parquet(f"{tmp_path}/b/tree_nodes").filter("feature IS NULL")
    assert {leaf.gini for leaf in leaves_df.collect()} == {0}
