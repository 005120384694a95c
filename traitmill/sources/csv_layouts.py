"""Resolve the positions of required fields from each CSV file's header."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_position,
    btrim,
    concat,
    count_if,
    lit,
    lower,
    ltrim,
    min_by,
    regexp_extract_all,
    size,
    struct,
    to_json,
    transform,
    when,
)

from traitmill.operators.joins import Measured, materialize_with_stats

# A quoted field ends at its closing quote, or at the end of the line if it is unterminated.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+[^,]*+'
LAYOUT_COLUMNS = ("header", "marker", "width", "positions", "absent_headings")


class CsvField(NamedTuple):
    """A mapping from a case-insensitive CSV header name to an output column name and type."""

    heading: str
    column: str
    data_type: str


@dataclass(frozen=True)
class Layouts:
    """The required fields and the per-file layouts produced by `with_layout`."""

    fields: Sequence[CsvField]
    files: Measured

    @classmethod
    def of(cls, files_df: DataFrame, fields: Sequence[CsvField]) -> "Layouts":
        """Materialize the output of `with_layout` and collect its statistics."""
        invalid_file_count = count_if(size("absent_headings") > 0)
        layout_json = to_json(struct(*LAYOUT_COLUMNS), {"ignoreNullFields": "false"})
        bounds = {"least": F.min(layout_json), "greatest": F.max(layout_json)}
        return cls(
            fields,
            materialize_with_stats(
                files_df, width=F.max("width"), n_lacking=invalid_file_count, **bounds
            ),
        )

    @property
    def shared(self) -> dict | None:
        """The layout common to all files, or None if layouts differ or lack required fields.

        A common layout lets callers avoid a join.
        """
        min_layout = self.files.facts["least"]
        max_layout = self.files.facts["greatest"]
        return (
            json.loads(min_layout)
            if min_layout and min_layout == max_layout and not self.n_lacking
            else None
        )

    @property
    def width(self) -> int:
        """The number of fields in the widest header."""
        return self.files.facts["width"] or 1

    @property
    def n_lacking(self) -> int:
        """The number of files whose header is missing a required field."""
        return self.files.facts["n_lacking"]

    def problems(self) -> DataFrame:
        """Return the files that are missing required fields, with their `absent_headings`."""
        files_df = self.files.table.select("file_name", "absent_headings")
        return files_df.filter(size("absent_headings") > 0)


def first_lines(lines_df: DataFrame, order_by: Column | str = "line_id") -> DataFrame:
    """Return the `first_line` and `first_line_id` of each file."""
    aggregates = F.min("line_id").alias("first_line_id"), min_by(
        "line", order_by
    ).alias("first_line")
    return lines_df.groupBy("file_name").agg(*aggregates)


def split_header(header: Column | str) -> Column:
    """Split a header line into an array of unquoted field names."""
    raw_names = regexp_extract_all(concat(lit(","), header), lit(f",({FIELD_PATTERN})"))
    return transform(raw_names, lambda name: btrim(name, lit('"')))


def with_layout(
    files_df: DataFrame,
    fields: Sequence[CsvField],
    standard_header: Sequence[str],
    assume_standard: bool,
) -> DataFrame:
    """Add layout columns derived from each file's `first_line`.

    These are the lowercase `header`, its field count (`width`), the 1-based `positions` of the
    required fields and the names of any missing ones (`absent_headings`).

    If a file's first field name matches that of `standard_header`, it becomes the file's `marker`:
    any line with that first field is treated as a header. With `assume_standard`, a file whose
    first line has neither the marker nor at least half of the required field names is treated as
    headerless and read with the standard layout.
    """
    required_names = lit([field.heading.lower() for field in fields])
    marker = standard_header[0].lower()
    header = lower(ltrim("first_line", lit("\ufeff")))
    if assume_standard:
        candidate_names = split_header(header)
        is_header = (candidate_names[0] == marker) | (
            2 * size(array_intersect(candidate_names, required_names)) >= len(fields)
        )
        header = when(is_header, header).otherwise(",".join(standard_header).lower())
    header_names = split_header("header")
    return files_df.withColumn("header", header).withColumns(
        {
            "marker": when(header_names[0] == marker, marker),
            "width": size(header_names),
            "positions": transform(
                required_names, lambda name: array_position(header_names, name)
            ),
            "absent_headings": array_except(required_names, header_names),
        }
    )
