"""Ingest raw catalogue CSV into a typed table, quarantining malformed lines.

Each file is parsed using its own header, so files may have reordered or extra columns.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from traitmill.catalog import (
    ANALYSIS_COLUMNS,
    ANALYSIS_FIELDS,
    CATALOG_HEADER,
    REQUIRED_COLUMNS,
)
from traitmill.functions.missing import all_not_null
from traitmill.functions.names import quote_identifier
from traitmill.runtime import run_concurrently
from traitmill.sources.csv_layouts import CsvField, Layouts
from traitmill.sources.csv_lines import (
    describe_layouts,
    read_lines_with_layouts,
    validate_lines,
)
from traitmill.sources.tables import write_table

_log = logging.getLogger(__name__)


def check_lines(lines: DataFrame, layouts: Layouts, key: str = "") -> DataFrame:
    """Return each line's validation `status`, with typed columns if `ok` and raw text otherwise."""
    validated_df = validate_lines(lines, layouts, key)
    return validated_df.withColumn("line", expr("if(status = 'ok', NULL, line)"))


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return validated_df.filter("status = 'ok'").select(
        "line_id", "file_name", *ANALYSIS_COLUMNS
    )


def quarantined_lines(validated_df: DataFrame) -> DataFrame:
    """Return rejected data lines with their file, raw text, `reason` and any `absent_headings`."""
    rejected_df = validated_df.filter("status NOT IN ('header', 'ok')").withColumn(
        "reason", validated_df.status
    )
    return rejected_df.select(
        "line_id", "file_name", "line", "reason", "absent_headings"
    )


def file_line_counts(validated_df: DataFrame) -> DataFrame:
    """Count data lines (total, blank, rejected and accepted) and complete records per file."""
    return validated_df.groupBy("file_name").agg(
        expr("count_if(status != 'header') AS n_lines"),
        expr("count_if(status = 'blank') AS n_blank"),
        expr("count_if(status NOT IN ('header', 'blank', 'ok')) AS n_rejected"),
        expr("count_if(status = 'ok') AS n_accepted"),
        count_if(all_not_null(REQUIRED_COLUMNS)).alias("n_complete"),
    )


def ingest_catalog(
    spark: SparkSession, input_path: str, output_path: str, key: str = ""
) -> DataFrame:
    """Ingest raw catalogue files and return the stored status and values of each data line.

    A single pass writes typed rows to `lines/outcome=accepted` and rejected lines, with their file,
    raw text, status and any missing column names, to `lines/outcome=quarantine`. `header_problems`
    lists the files missing a required column. `key` names an integer CSV column that identifies
    records; it is also retained for quarantined lines.
    """
    key_fields = [CsvField(key, key, "bigint")] if key else []
    lines, layouts = read_lines_with_layouts(
        spark, input_path, [*key_fields, *ANALYSIS_FIELDS], CATALOG_HEADER
    )
    data_lines = check_lines(lines, layouts, key).filter("status != 'header'")
    data_lines = data_lines.withColumn(
        "outcome", expr("if(status = 'ok', 'accepted', 'quarantine')")
    )
    stored_df, _ = run_concurrently(
        spark,
        lambda: write_table(data_lines, f"{output_path}/lines", "outcome"),
        lambda: write_table(layouts.problems(), f"{output_path}/header_problems"),
    )
    if layouts.n_lacking:
        _log.warning(
            "%d files lack a needed heading: see header_problems", layouts.n_lacking
        )
    return stored_df.select(
        "line_id",
        "status",
        *(quote_identifier(field.column) for field in layouts.fields),
    )


def catalog_layouts(spark: SparkSession, input_path: str) -> DataFrame:
    """Return the row count, fields and inferred types of each CSV layout in the raw files."""
    return describe_layouts(
        *read_lines_with_layouts(spark, input_path, ANALYSIS_FIELDS, CATALOG_HEADER)
    )
