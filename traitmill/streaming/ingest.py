"""Incrementally ingest catalogue CSV files, parsing each according to its own header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, struct

from traitmill.catalog import ANALYSIS_FIELDS, CATALOG_HEADER
from traitmill.plans.ingest import (
    accepted_rows,
    check_lines,
    file_line_counts,
    quarantined_lines,
)
from traitmill.runtime import cached
from traitmill.sources.csv_layouts import Layouts, first_lines, with_layout
from traitmill.sources.keyed_table import KeyedTable
from traitmill.streaming.job import AppendTable, StreamJob, line_stream

_COUNT_COLUMNS = ("n_lines", "n_blank", "n_rejected", "n_accepted", "n_complete")
_FIRST_LINE_COLUMNS = ("file_name", "first_line_id", "first_line")
_FILE_COUNTS_SCHEMA = (
    "file_name string, first_line_id long, first_line string, "
    + ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
)


def ingest_lines(lines: DataFrame, output_path: str) -> StreamJob:
    """Append to `accepted` and `quarantine`, and upsert per-file line counts into `file_tallies`.

    The counts are the job's result. A file in a line table may span several micro-batches, so its
    header is stored with its counts. Lines that arrive before their header are parsed with the
    standard layout, and the job fails if the header later conflicts with that layout.
    """
    spark = lines.sparkSession
    accepted_table = AppendTable(spark, f"{output_path}/accepted")
    quarantine_table = AppendTable(spark, f"{output_path}/quarantine")
    counts_table = KeyedTable(
        spark, f"{output_path}/file_tallies", _FILE_COUNTS_SCHEMA, ["file_name"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        known_files_df = counts_table.read(before=batch_id)
        layouts = _resolve_layouts(batch_df, known_files_df)
        with cached(check_lines(batch_df, layouts)) as validated_df:
            accepted_table.append(accepted_rows(validated_df), batch_id)
            quarantine_table.append(
                quarantined_lines(validated_df).filter("reason != 'blank'"), batch_id
            )
            counts_df = file_line_counts(validated_df).unionByName(
                known_files_df.select("file_name", *_COUNT_COLUMNS)
            )
            grouped_by_file = (
                layouts.files.table.select(*_FIRST_LINE_COLUMNS)
                .join(counts_df, "file_name")
                .groupBy(*_FIRST_LINE_COLUMNS)
            )
            counts_table.upsert(
                grouped_by_file.agg(
                    *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
                ),
                batch_id,
            )

    return StreamJob(
        lines,
        output_path,
        write_batch,
        lambda: counts_table.read().select("file_name", *_COUNT_COLUMNS),
    )


def _resolve_layouts(batch_df: DataFrame, known_files_df: DataFrame) -> Layouts:
    """Resolve the layout of each file in a micro-batch from its earliest line received so far."""
    if "split_start" in batch_df.columns:
        indexed_df = batch_df.withColumn("place", monotonically_increasing_id())
        files_df = first_lines(indexed_df, struct("split_start", "place"))
        files_df = with_layout(
            files_df, ANALYSIS_FIELDS, CATALOG_HEADER, assume_standard=False
        )
        return Layouts.of(files_df, ANALYSIS_FIELDS)
    batch_files_df = first_lines(batch_df).withColumn("is_new", lit(True))
    combined_df = batch_files_df.unionByName(
        known_files_df.selectExpr(*_FIRST_LINE_COLUMNS, "false AS is_new")
    )
    files_df = with_layout(
        combined_df, ANALYSIS_FIELDS, CATALOG_HEADER, assume_standard=True
    )
    files_df = files_df.groupBy("file_name").agg(
        expr("min_by(struct(*), first_line_id) AS first"),
        expr("bool_or(is_new) AS is_in_batch"),
        expr("min(positions) <> max(positions) AS differs"),
    )
    error_message = (
        "concat(file_name, ': lines arrived before their non-standard header')"
    )
    layout_assertion = (
        f"assert_true(NOT (first.is_new AND differs), {error_message}) IS NULL"
    )
    files_df = files_df.filter(f"is_in_batch AND {layout_assertion}")
    return Layouts.of(files_df.select("first.*"), ANALYSIS_FIELDS)


def ingest_new_files(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Ingest files added since the last run and return the line counts for all files."""
    return ingest_lines(line_stream(spark, input_path), output_path).catch_up()
