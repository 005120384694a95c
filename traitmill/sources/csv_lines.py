"""Raw, possibly damaged CSV, kept as a table of lines.

Keeping `(line_id, file_name, line)` lets every record be traced to its line, and lets a damaged
line be quarantined as it was written. The same expressions serve batches and streams.
"""

import csv
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    from_csv,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    when,
)

from traitmill.functions.text_types import fitting_types, narrowest_type, parse_as
from traitmill.operators.joins import lookup_join, materialize_with_stats
from traitmill.runtime import pin_partitions, create_local_table
from traitmill.sources.csv_files import CSV_DIALECT
from traitmill.sources.csv_layouts import (
    FIELD_PATTERN,
    LAYOUT_COLUMNS,
    CsvField,
    Layouts,
    first_lines,
    split_header,
    with_layout,
)

LINES_SCHEMA = "line_id bigint, file_name string, line string"
TEXT_LINES = (
    "_metadata.file_path AS file_name",
    "_metadata.file_block_start AS split_start",
    "value AS line",
)

_PARSER_MAX_FIELDS = 20_480


def is_line_table(path: str) -> bool:
    """Whether the path names a Parquet table of lines rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of lines, or make one from a CSV file, folder or glob.

    The `file_name` of a CSV file is its full path.
    """
    return _lines_and_first_lines(spark, path)[0]


def read_lines_with_layouts(
    spark: SparkSession,
    path: str,
    fields: Sequence[CsvField],
    standard_header: Sequence[str],
) -> tuple[DataFrame, Layouts]:
    """Read raw lines as in `read_lines` and resolve each file's layout.

    Headerless files are only allowed in a line table, which may contain partial files.
    """
    lines_df, files_df = _lines_and_first_lines(spark, path)
    return lines_df, Layouts.of(
        with_layout(files_df, fields, standard_header, is_line_table(path)), fields
    )


def _lines_and_first_lines(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return all lines and the first line of each file.

    Text lines get sequential IDs from 1 across files in name order, regardless of input splits.
    The text is neither copied nor shuffled: one pass counts the rows in each split, and later
    passes apply the cumulative counts as offsets.
    """
    if is_line_table(path):
        lines_df = spark.read.schema(LINES_SCHEMA).parquet(path)
        return lines_df, first_lines(lines_df)
    text_df = spark.read.text(path, recursiveFileLookup=True).selectExpr(*TEXT_LINES)
    lines_df = pin_partitions(text_df).withColumn(
        "place", monotonically_increasing_id()
    )
    split_keys = ["file_name", "split_start"]
    splits = lines_df.groupBy(*split_keys).agg(
        count("*").alias("size"),
        F.min("place").alias("place"),
        expr("min_by(if(split_start = 0, line, NULL), place) AS first_line"),
    )
    first_line_id = F.sum("size").over(Window.orderBy(*split_keys)) - col("size") + 1
    splits = materialize_with_stats(splits.withColumn("first_line_id", first_line_id))
    offsets = splits.select(*split_keys, expr("first_line_id - place AS shift"))
    return (
        lookup_join(lines_df, offsets, split_keys).selectExpr(
            "place + shift AS line_id", "file_name", "line"
        ),
        splits.table.filter("split_start = 0").select(
            "file_name", "first_line_id", "first_line"
        ),
    )


def _split_line(line: str) -> tuple[str, ...]:
    return tuple(next(csv.reader([line]), ()))


def _is_header(first_field_name: str) -> Column:
    escaped_name = re.escape(first_field_name)
    return col("line").rlike(
        rf'(?iu)\A(?:{escaped_name}|"{escaped_name}(?:"|\z))(?:,|\z)'
    )


def _is_blank() -> Column:
    return expr("trim(line) = ''")


def _field_count() -> Column:
    return regexp_count(concat(lit(","), "line"), lit("," + FIELD_PATTERN))


def _split_fields(lines_df: DataFrame, width: int) -> DataFrame:
    """Add each line's first `width` fields as string columns `field_0`, `field_1`, etc.

    Spark's CSV parser fails on lines with too many fields, and returns a literal quote for a line
    truncated right after an opening quote. Only those lines are trimmed before parsing. `inline`
    prevents the optimizer from duplicating the parse expression in every downstream filter.
    """
    line, pattern = col("line"), FIELD_PATTERN
    leading_fields = regexp_extract(
        line, rf"\A{pattern}(?:,{pattern}){{0,{width}}}+", 0
    )
    line = when(octet_length(line) >= _PARSER_MAX_FIELDS, leading_fields).otherwise(
        line
    )
    without_dangling_quote = regexp_replace(line, rf'\A((?:{pattern},)*+)"\z', "$1")
    line = when(line.endswith(',"') | (line == '"'), without_dangling_quote).otherwise(
        line
    )
    schema = ", ".join(f"field_{position} string" for position in range(width))
    return lines_df.select("*", inline(array(from_csv(line, schema, CSV_DIALECT))))


def _split_by_layout(lines_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Add the layout columns, the fields from `_split_fields` and an `is_header` flag."""
    if layouts.shared:
        lines_df = lines_df.withColumns(
            {name: lit(value) for name, value in layouts.shared.items()}
        )
        lines_df = lines_df.withColumn("absent_headings", array().cast("array<string>"))
    else:
        lines_df = lookup_join(
            lines_df, layouts.files.select("file_name", *LAYOUT_COLUMNS), ["file_name"]
        )
    matches_header = "octet_length(line) - octet_length(header) BETWEEN 0 AND 3"
    matches_header += " AND lower(ltrim('\ufeff', line)) = header"
    is_header = expr(f"(lower(field_0) = marker OR {matches_header}) IS TRUE")
    return _split_fields(lines_df, layouts.width).withColumn("is_header", is_header)


def _extract_field_texts(lines_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Add the required fields as strings `text_0`, `text_1`, etc., using each file's layout."""
    fields_df = _split_by_layout(lines_df, layouts)
    passthrough_columns = [*lines_df.columns, "width", "absent_headings"]
    if layouts.shared:
        indexed_positions = enumerate(layouts.shared["positions"])
        aliased_fields = [
            f"field_{position - 1} AS text_{i}" for i, position in indexed_positions
        ]
        return fields_df.selectExpr(*passthrough_columns, "is_header", *aliased_fields)
    all_fields = ", ".join(f"field_{position}" for position in range(layouts.width))
    text_exprs = ", ".join(
        f"elt(int(nullif(positions[{i}], 0)), {all_fields}) AS text_{i}"
        for i in range(len(layouts.fields))
    )
    return fields_df.selectExpr(
        *passthrough_columns, f"inline(array(struct(is_header, {text_exprs})))"
    )


def parse_lines(lines_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Parse data lines permissively, returning `line_id` and the typed fields.

    Empty, missing and unparsable fields become null, and extra fields are ignored. Raises
    `ValueError` if any file's header is missing a required field.
    """
    if layouts.n_lacking:
        file_name, missing_fields = layouts.problems().first()
        raise ValueError(
            f"The header of {file_name} lacks {missing_fields} ({layouts.n_lacking} such files)"
        )
    typed_columns = [
        parse_as(f"text_{i}", field.data_type).alias(field.column)
        for i, field in enumerate(layouts.fields)
    ]
    data_df = _extract_field_texts(lines_df.filter(~_is_blank()), layouts).filter(
        "NOT is_header"
    )
    return data_df.select("line_id", *typed_columns)


def validate_lines(
    lines_df: DataFrame, layouts: Layouts, key_column: str = ""
) -> DataFrame:
    """Add a validation `status`, the file's `absent_headings` and the typed fields to each line.

    The status is one of `ok`, `header`, `blank`, `missing_field` (incomplete file header),
    `too_few` or `too_many` (wrong field count), or `bad_number`. Typed fields are null unless the
    status is `ok`, except for `key_column`, which is always parsed.
    """
    n_fields = col("n_fields")
    width = col("width")
    typed_columns = []
    status = when(col("is_header"), "header").when(_is_blank(), "blank")
    status = status.when(size("absent_headings") > 0, "missing_field")
    status = status.when(n_fields < width, "too_few").when(n_fields > width, "too_many")
    for i, field in enumerate(layouts.fields):
        value = parse_as(f"text_{i}", field.data_type)
        if field.data_type != "string":
            status = status.when(isnotnull(f"text_{i}") & isnull(value), "bad_number")
        value = (
            value if field.column == key_column else when(col("status") == "ok", value)
        )
        typed_columns.append(value.alias(field.column))
    fields_df = _extract_field_texts(
        lines_df.withColumn("n_fields", _field_count()), layouts
    )
    validated_df = fields_df.withColumn(
        "status", explode(array(status.otherwise("ok")))
    )
    return validated_df.select(
        *lines_df.columns, "status", "absent_headings", *typed_columns
    )


def describe_layouts(lines_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Profile the fields of each distinct `header`.

    Returns one row per header and field, with the header's data row count and the field's
    position, name, narrowest compatible type and non-null count.
    """
    is_data = ~col("is_header") & ~_is_blank()
    fields = F.slice(
        array(*(f"field_{i}" for i in range(layouts.width))), 1, col("width")
    )
    values_df = _split_by_layout(lines_df, layouts).select(
        "header", is_data.alias("is_data"), fields
    )
    values_df = values_df.select(
        "header", "is_data", posexplode(values_df[2]).alias("position", "text")
    )
    values_df = values_df.withColumn("value", expr("if(is_data, text, NULL)"))
    summary_df = values_df.groupBy("header", "position").agg(
        count_if("is_data").alias("n_rows"), *_type_inference_aggregates()
    )
    return summary_df.select(
        "header", "n_rows", *_type_report_columns(split_header("header"))
    )


def _type_inference_aggregates() -> list[Column]:
    return [
        bit_and(fitting_types("value")).alias("fitting"),
        count("value").alias("n_values"),
    ]


def _type_report_columns(header_names: Column) -> list[Column]:
    return [
        (col("position") + 1).alias("field_position"),
        header_names[col("position")].alias("field_name"),
        narrowest_type(col("fitting")).alias("inferred_type"),
        col("n_values"),
    ]


def infer_types(lines_df: DataFrame, first_field_name: str) -> DataFrame:
    """Infer the narrowest type that fits all values of each field in the first header line.

    A line is a header if its first field matches `first_field_name`, ignoring case.
    """
    is_header = _is_header(first_field_name)
    header_row = lines_df.filter(is_header).orderBy("line_id").first()
    if header_row is None:
        schema = "field_position int, field_name string, inferred_type string, n_values bigint"
        return create_local_table(lines_df.sparkSession, [], schema)
    header_names = _split_line(header_row.line)
    # Keep header and blank lines as nulls so that fields with no values still appear in the output.
    data_df = lines_df.select(
        when(is_header | _is_blank(), ",").otherwise(col("line")).alias("line")
    )
    fields_df = _split_fields(data_df, len(header_names)).drop("line")
    values_df = fields_df.select(
        posexplode(array(*fields_df.columns)).alias("position", "value")
    )
    return (
        values_df.groupBy("position")
        .agg(*_type_inference_aggregates())
        .select(_type_report_columns(lit(list(header_names))))
    )
