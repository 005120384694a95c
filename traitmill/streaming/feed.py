"""Streaming cleaning, monitoring and dimensionality reduction of newly released records."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from traitmill.catalog import ANALYSIS_COLUMNS, NUMBER_COLUMNS, REQUIRED_COLUMNS, TRAIT
from traitmill.functions.dates import utc_week_start
from traitmill.functions.missing import is_missing
from traitmill.operators.classes import class_counts, with_percentage
from traitmill.operators.cleaning import drop_incomplete, unusable_rows, usable_rows
from traitmill.operators.reduction import Reduction
from traitmill.runtime import cached
from traitmill.sources.keyed_table import KeyedTable
from traitmill.streaming.job import AppendTable, StreamJob

_FEED_KEY = "feed_id"


def _deduplicate_by_key(df: DataFrame, key_column: str) -> DataFrame:
    """Deduplicate a stream on a non-null key, keeping the first row to arrive.

    Streaming `dropDuplicates` shuffles all rows with the same key to one task. Deduplicating within
    each Arrow batch first reduces shuffle volume and skew from heavily duplicated keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key_column].dictionary_encode().indices, return_index=True
            )
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key_column])


def _deduplicate_associations(feed: DataFrame) -> DataFrame:
    """Drop incomplete associations and deduplicate the rest, keeping the first to arrive.

    The state store holds a 32-byte digest per association instead of its full text. Adding 0 to
    numeric columns normalizes -0.0 to 0.0, so they compare by value as they do in batch jobs.
    """
    hash_inputs = [
        f"{name} + 0" if name in NUMBER_COLUMNS else name for name in ANALYSIS_COLUMNS
    ]
    digest_expr = (
        f"unhex(sha2(to_json(struct({', '.join(hash_inputs)})), 256)) AS digest"
    )
    complete_df = drop_incomplete(feed, REQUIRED_COLUMNS).selectExpr(
        *ANALYSIS_COLUMNS, digest_expr
    )
    return _deduplicate_by_key(complete_df, "digest").drop("digest")


def clean_feed(feed: DataFrame, output_path: str) -> StreamJob:
    """Append each complete, distinct association to `associations` exactly once."""
    cleaned_df = _deduplicate_associations(feed)
    table = AppendTable(feed.sparkSession, f"{output_path}/associations")
    return StreamJob(
        cleaned_df, output_path, table.append, lambda: table.read(cleaned_df.schema)
    )


def track_trait_shares(feed: DataFrame, output_path: str) -> StreamJob:
    """Upsert running per-trait counts of the cleaned feed into `trait_counts`.

    Percentages are computed on read, since a single new row changes every trait's percentage.
    """
    counts_df = class_counts(_deduplicate_associations(feed), TRAIT)
    table = KeyedTable(
        feed.sparkSession, f"{output_path}/trait_counts", counts_df.schema, [TRAIT]
    )
    return StreamJob(
        counts_df, output_path, table.upsert, lambda: with_percentage(table.read())
    )


def track_missing_by_week(feed: DataFrame, output_path: str) -> StreamJob:
    """Upsert row and missing value counts per column and `added_at` week into `missing_by_week`."""
    missing_flags_df = feed.select(
        _FEED_KEY,
        utc_week_start("added_at").alias("week_start"),
        *(is_missing(feed.schema[name]).alias(name) for name in ANALYSIS_COLUMNS),
    )
    key_columns = ["week_start", "column_name"]
    missing_counts = [count_if(name).alias(name) for name in ANALYSIS_COLUMNS]
    weekly_counts_df = (
        _deduplicate_by_key(missing_flags_df, _FEED_KEY)
        .groupBy("week_start")
        .agg(count("*").alias("n_rows"), *missing_counts)
        .unpivot(["week_start", "n_rows"], None, "column_name", "n_missing")
        .select(*key_columns, "n_rows", "n_missing")
    )
    table = KeyedTable(
        feed.sparkSession,
        f"{output_path}/missing_by_week",
        weekly_counts_df.schema,
        key_columns,
    )
    return StreamJob(weekly_counts_df, output_path, table.upsert, table.read)


def reduce_feed(feed: DataFrame, model_path: str, output_path: str) -> StreamJob:
    """Apply a saved `Reduction` and append the component scores to `scores`, once per `feed_id`.

    Records with missing or non-finite numeric values are quarantined in `set_aside`.
    """
    spark = feed.sparkSession
    model = Reduction.load(spark, model_path)
    scores_table = AppendTable(spark, f"{output_path}/scores")
    quarantine_table = AppendTable(spark, f"{output_path}/set_aside")
    component_fields = [f"pc{i} double" for i in range(1, len(model.features) + 1)]
    schema = ", ".join([f"{_FEED_KEY} bigint", f"{TRAIT} string", *component_fields])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_df = usable_rows(batch_df, NUMBER_COLUMNS)
            quarantine_table.append(unusable_rows(batch_df, NUMBER_COLUMNS), batch_id)
            scores_table.append(
                model.transform(valid_df, keep=[_FEED_KEY, TRAIT]), batch_id
            )

    deduplicated_df = _deduplicate_by_key(feed, _FEED_KEY)
    return StreamJob(
        deduplicated_df, output_path, write_batch, lambda: scores_table.read(schema)
    )
