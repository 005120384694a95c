"""Command-line interface: run `python -m traitmill <command> ...` or `spark-submit` this file."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from traitmill.catalog import FEATURES
from traitmill.models.network import Network
from traitmill.plans import (
    balancing,
    classification,
    ingest,
    merge,
    preparation,
    regression,
)
from traitmill.plans.options import ModelOptions
from traitmill.session import session_builder
from traitmill.sources.tables import SCHEMAS
from traitmill.streaming import feed, monitoring, scoring
from traitmill.streaming.ingest import ingest_new_files
from traitmill.streaming.job import StreamJob, parquet_stream


def _make_incremental_command(
    make_job: Callable[[DataFrame, str], StreamJob], table_name: str
) -> Callable:
    """Wrap a streaming job as a command that processes Parquet files added since its last run."""

    def command(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
        return make_job(
            parquet_stream(spark, input_path, SCHEMAS[table_name]), output_path
        ).catch_up()

    command.__doc__ = make_job.__doc__
    return command


def _reduce_feed(
    spark: SparkSession, input_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Apply a saved PCA pipeline to new feed records and append the results to `scores`."""
    stream_df = parquet_stream(spark, input_path, SCHEMAS["association_feed"])
    return feed.reduce_feed(stream_df, model_path, output_path).catch_up()


def _score_rows(
    spark: SparkSession, input_path: str, weights_path: str, output_path: str
) -> DataFrame:
    """Score new PCA-reduced rows with a saved network and append the results to `predictions`."""
    stream_df = parquet_stream(spark, input_path, SCHEMAS["reduced_features"])
    network = Network.from_table(spark.read.parquet(weights_path), FEATURES)
    return scoring.score_with_network(stream_df, network, output_path).catch_up()


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "layouts": ingest.catalog_layouts,
    "ingest": ingest.ingest_catalog,
    "ingest-new": ingest_new_files,
    "trait-shares": preparation.trait_shares,
    "cleaning-report": preparation.cleaning_report,
    "store-catalog": merge.store_catalog_at,
    "merge-feed": merge.merge_feed_at,
    "reduce": preparation.export_reduced_table,
    "compare-regressors": regression.compare_regressors,
    "regress": regression.regress_catalog,
    "regress-full-depth": regression.regress_full_depth,
    "balance": balancing.balance_panel,
    "cluster": balancing.cluster_panel,
    "classify": classification.classify_panel,
    "classify-leak-free": classification.classify_panel_leak_free,
    "classify-all": classification.classify_catalog,
    "classify-all-svm": classification.classify_catalog_linearly,
    "clean-feed": _make_incremental_command(feed.clean_feed, "association_feed"),
    "save-reduction": preparation.save_reduction,
    "reduce-feed": _reduce_feed,
    "score-rows": _score_rows,
    "refit-linear": _make_incremental_command(scoring.refit_linear, "reduced_features"),
    "track-shares": _make_incremental_command(
        feed.track_trait_shares, "association_feed"
    ),
    "track-missing": _make_incremental_command(
        feed.track_missing_by_week, "association_feed"
    ),
    "track-errors": _make_incremental_command(
        monitoring.track_regression_errors, "regression_predictions"
    ),
    "track-accuracy": _make_incremental_command(
        monitoring.track_classification_scores, "trait_predictions"
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    """Build subcommands from job signatures: required paths are positional, the rest are flags."""
    parser = argparse.ArgumentParser(prog="traitmill")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is str and parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.annotation is str:
                subparser.add_argument(
                    _to_flag(parameter.name), default=parameter.default
                )
            elif parameter.annotation is ModelOptions:
                for field in dataclasses.fields(ModelOptions):
                    spec = {
                        "type": field.type,
                        "default": field.default,
                        **field.metadata,
                    }
                    subparser.add_argument(_to_flag(field.name), **spec)
    return parser


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    if "options" in inspect.signature(COMMANDS[command]).parameters:
        option_names = [field.name for field in dataclasses.fields(ModelOptions)]
        arguments["options"] = ModelOptions(*map(arguments.pop, option_names))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("traitmill").setLevel(logging.INFO)
    spark = session_builder(f"traitmill {command}").getOrCreate()
    COMMANDS[command](spark, **arguments).show(truncate=40)


if __name__ == "__main__":
    main()
