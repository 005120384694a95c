"""Tests for reading and writing CSV files. All records, valid and malformed, are synthetic."""

import csv
from pathlib import Path

import pytest

from tests import brute_force
from tests.awkward_tables import HEADER
from tests.helpers import (
    assert_matches_sql,
    to_indexed_pandas,
    get_physical_plan,
    to_sorted_tuples,
)
from traitmill.catalog import ANALYSIS_FIELDS
from traitmill.operators.columns import select_fields
from traitmill.operators.indexing import fit_dictionaries
from traitmill.plans.ingest import catalog_layouts, ingest_catalog
from traitmill.plans.preparation import (
    read_distinct_records,
    read_records,
    trait_shares,
)
from traitmill.queries.loading_sql import CATALOG_TO_TRAIT_SHARES
from traitmill.runtime import shared_checkpoint_dir, create_local_table
from traitmill.sources.csv_files import (
    export_scores,
    read_csv,
    read_score_table,
    write_csv,
)
from traitmill.sources.csv_lines import LINES_SCHEMA, infer_types, read_lines
from traitmill.streaming.ingest import ingest_new_files

VALID_LINE = '2020-01-01,1,"Trait, one",10 cases,1,5,G,rs1,1,intron,0,0.5,1E-400,8,1.5,[1-2],true'
EXPECTED_RECORD = (
    "10 cases",
    "rs1",
    0.0,
    8.0,
    1.5,
    "[1-2]",
    "0.5",
    "intron",
    0,
    "1",
    "Trait, one",
)


def write_files(directory: Path, **files: list[str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / f"{name}.csv").write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    return str(directory)


def test_csv_files_and_lines_table_yield_same_trait_shares(
    spark, awkward_dir, tmp_path
):
    files = (
        brute_force.table(awkward_dir, "catalog_lines")
        .groupby("file_name")
        .line.agg(list)
    )
    shares_df = trait_shares(spark, write_files(tmp_path, **files))
    assert_matches_sql(shares_df, CATALOG_TO_TRAIT_SHARES, awkward_dir)


def test_line_numbers_are_independent_of_file_splits(spark, tmp_path, any_limits):
    lines = [f"line {number}" for number in range(1, 401)]
    input_dir = write_files(tmp_path, a=lines[:30], b=lines[30:])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        numbered_lines = to_indexed_pandas(read_lines(spark, input_dir), "line_id")
        assert numbered_lines.line.to_dict() == dict(enumerate(lines, 1))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def make_reordered_lines_with_extra_columns() -> list[str]:
    lines = [
        next(csv.reader([line]))[::-1]
        for line in (f"{HEADER.title()},Extra", f"{VALID_LINE},x")
    ]
    return ['"' + '","'.join(fields) + '"' for fields in lines]


@pytest.fixture(params=["files", "table of lines"])
def two_layouts(request, spark, tmp_path) -> str:
    """Return a source with the same record in two files that share a name but differ in layout."""
    files = {
        "d1": [HEADER, VALID_LINE],
        "d2": make_reordered_lines_with_extra_columns(),
    }
    if request.param == "files":
        for subdir, lines in files.items():
            write_files(tmp_path / "in" / subdir, part=lines)
        return f"{tmp_path}/in"
    lines = [(f"{subdir}/part.csv", line) for subdir in files for line in files[subdir]]
    numbered_lines = [(line_id, *line) for line_id, line in enumerate(lines, 1)]
    create_local_table(spark, numbered_lines, LINES_SCHEMA).write.parquet(
        f"{tmp_path}/in.parquet"
    )
    return f"{tmp_path}/in.parquet"


def test_each_file_is_parsed_with_its_own_header(spark, two_layouts, tmp_path):
    assert to_sorted_tuples(read_records(spark, two_layouts)) == [
        (2, *EXPECTED_RECORD),
        (4, *EXPECTED_RECORD),
    ]
    ingested_df = ingest_catalog(spark, two_layouts, f"{tmp_path}/batch")
    assert to_sorted_tuples(ingested_df) == [
        (2, "ok", *EXPECTED_RECORD),
        (4, "ok", *EXPECTED_RECORD),
    ]
    file_stats = to_sorted_tuples(
        ingest_new_files(spark, two_layouts, f"{tmp_path}/stream")
    )
    assert [(name[-11:], n_accepted) for name, *_, n_accepted, _ in file_stats] == [
        ("d1/part.csv", 1),
        ("d2/part.csv", 1),
    ]
    accepted_df = spark.read.parquet(f"{tmp_path}/stream/accepted")
    assert (
        to_sorted_tuples(accepted_df.drop("line_id", "file_name", "batch"))
        == [EXPECTED_RECORD] * 2
    )


def test_schema_is_inferred_separately_for_each_layout(spark, two_layouts):
    layouts = to_indexed_pandas(catalog_layouts(spark, two_layouts))
    assert sorted(layouts.groupby("header").size()) == [17, 18] and set(
        layouts.n_rows
    ) == {1}
    p_value_fields = layouts[layouts.field_name == "p-value"]
    assert dict(zip(p_value_fields.field_position, p_value_fields.inferred_type)) == {
        6: "double",
        13: "double",
    }


def test_stream_persists_headers_across_runs_and_rejects_late_header(spark, tmp_path):
    header, line = make_reordered_lines_with_extra_columns()

    def append_and_ingest(*lines):
        create_local_table(spark, lines, LINES_SCHEMA).write.parquet(
            f"{tmp_path}/in.parquet", "append"
        )
        return to_sorted_tuples(
            ingest_new_files(spark, f"{tmp_path}/in.parquet", f"{tmp_path}/out")
        )

    append_and_ingest((1, "a", header))
    assert append_and_ingest((2, "a", line), (9, "b", line)) == [
        ("a", 1, 0, 0, 1, 1),
        ("b", 1, 0, 1, 0, 0),
    ]
    with pytest.raises(Exception, match="b: lines arrived before"):
        append_and_ingest((8, "b", header))


def test_header_missing_required_field_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="b.csv lacks"):
        read_records(spark, write_files(tmp_path, a=[HEADER], b=["ADDED,SNPS"]))


def test_checkpoints_omit_raw_text_and_support_column_and_partition_pruning(
    spark, tmp_path
):
    sentinel = "text-that-no-analysis-column-holds"
    input_dir = write_files(
        tmp_path / "in", a=[HEADER, VALID_LINE.replace(",G,", f",{sentinel},")]
    )
    checkpoint_dir = Path(shared_checkpoint_dir(spark).removeprefix("file:"))
    existing_dirs = set(checkpoint_dir.iterdir())
    distinct_df = read_distinct_records(spark, input_dir)
    ingest_catalog(spark, input_dir, f"{tmp_path}/out")
    part_files = [
        path
        for subdir in set(checkpoint_dir.iterdir()) - existing_dirs
        for path in subdir.rglob("part-*")
    ]
    assert part_files and not any(
        sentinel.encode() in path.read_bytes() for path in part_files
    )

    assert "ReadSchema: struct<p_value:double>" in get_physical_plan(
        distinct_df.agg({"p_value": "min"})
    )
    dictionary_df = fit_dictionaries(distinct_df, ["snps", "context"]).table.filter(
        "column_name = 'snps'"
    )
    assert "PartitionFilters: [isnotnull(column_name" in get_physical_plan(
        dictionary_df
    )


def test_line_is_parsed_once_when_filtering_multiple_fields(spark, awkward_dir):
    records_df = read_records(spark, f"{awkward_dir}/catalog_lines.parquet").dropna()
    assert get_physical_plan(records_df).count("from_csv") == 1


def test_ingest_quarantines_malformed_lines_and_overwrites_on_rerun(spark, tmp_path):
    malformed_lines = {
        "blank": " ",
        "too_few": VALID_LINE[:20],
        "too_many": f"{VALID_LINE},x",
    }
    malformed_lines["bad_number"] = VALID_LINE.replace("1.5", ">10")
    invalid_header = HEADER.replace("P-VALUE", "P")
    input_dir = write_files(
        tmp_path / "in",
        a=[HEADER, VALID_LINE, *malformed_lines.values()],
        b=[invalid_header, VALID_LINE],
    )
    for _ in range(2):
        ingest_catalog(spark, input_dir, f"{tmp_path}/out")

    def read_output(name, *columns):
        df = spark.read.parquet(f"{tmp_path}/out/{name}")
        return to_sorted_tuples(df.selectExpr("right(file_name, 5)", *columns))

    assert read_output("lines/outcome=accepted", "or_or_beta") == [("a.csv", 1.5)]
    assert read_output(
        "lines/outcome=quarantine", "status", "line", "absent_headings"
    ) == [
        *sorted(
            ("a.csv", *status_and_line, [])
            for status_and_line in malformed_lines.items()
        ),
        ("b.csv", "missing_field", VALID_LINE, ["p-value"]),
    ]
    assert read_output("header_problems", "absent_headings") == [("b.csv", ["p-value"])]


def test_single_incompatible_value_widens_inferred_type(spark):
    cases = [
        ("+1", "-2147483648", "int"),
        ("1", "2147483648", "bigint"),
        ("1", "9223372036854775808", "double"),
        ("NaN", "-Infinity", "double"),
        ("2020-02-29", "", "date"),
        ("2020-02-29", "2021-02-29", "string"),
        ("TRUE", "false", "boolean"),
        ("true", "1", "string"),
        ("1", " 1", "string"),
        ("", "", "string"),
    ]
    *values, expected = zip(*cases)
    lines = [",".join(fields) for fields in (["name"] * len(cases), *values)]
    lines_df = create_local_table(
        spark,
        [(line_id, "a.csv", line) for line_id, line in enumerate(lines)],
        LINES_SCHEMA,
    )
    assert (
        tuple(
            to_indexed_pandas(
                infer_types(lines_df, "NAME"), "field_position"
            ).inferred_type
        )
        == expected
    )
    assert infer_types(lines_df, "absent").isEmpty()


def test_well_formed_files_are_read_with_inferred_types(spark, tmp_path):
    input_dir = write_files(
        tmp_path, a=["N,P-Value,95% CI (t.x)", '3000000000,1E-400,"a ""q"", b"']
    )
    df = select_fields(
        read_csv(spark, input_dir), {"95% ci (t.x)": "ci", "n": "n", "p-value": "p"}
    )
    assert df.dtypes == [("ci", "string"), ("n", "bigint"), ("p", "double")]
    assert to_sorted_tuples(df) == [('a "q", b', 3_000_000_000, 0.0)]
    with pytest.raises(ValueError, match="lacks"):
        select_fields(df, [field.heading for field in ANALYSIS_FIELDS])


def test_text_round_trips_through_csv(spark, tmp_path):
    df = create_local_table(
        spark, [(1, ' a, "b" '), (2, "two\nlines"), (3, None)], "n int, s string"
    )
    write_csv(df, str(tmp_path))
    assert to_sorted_tuples(
        read_csv(spark, str(tmp_path), df.schema, multiline=True)
    ) == to_sorted_tuples(df)


def test_export_is_lossless_and_overwrites_previous_output(spark, tmp_path):
    values = [
        0.1 + 0.2,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        float("nan"),
        -float("inf"),
        None,
    ]
    df = create_local_table(spark, list(enumerate(values)), "id bigint, x double")
    export_scores(df.repartition(3), str(tmp_path), "id", ["x"])
    assert repr(
        to_sorted_tuples(export_scores(df, str(tmp_path), "id", ["x"]))
    ) == repr(to_sorted_tuples(df))
    with pytest.raises(Exception, match="header does not conform"):
        read_score_table(spark, str(tmp_path), "id", ["y"]).collect()
