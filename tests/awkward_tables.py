"""Small edge-case tables. All values, including malformed lines, are synthetic test data.

Each table is skewed: about a third of its rows are duplicates of one row or share one key.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from traitmill.catalog import ANALYSIS_FIELDS, CATALOG_HEADER, SCORES

PLAIN_TEXT = [
    "a",
    "B",
    "b",
    "10",
    "9",
    "x, y",
    'say "hi"',
    "NR",
    "ｂ",
    "\U0001d6fd",
    "#1",
]
EDGE_CASE_TEXT = [
    "",
    " ",
    "a ",
    "N/A",
    "n/a",
    "1 Unknown x",
    " nAn ",
    "é",
    "é",
    "\t\\",
    None,
]
PLAIN_NUMBERS = [0.0, -0.0, 1.5, -2.25, 1e-300, 7.0, 400.0, 0.1]
EDGE_CASE_NUMBERS = [nan, inf, -inf, None]
TIMESTAMPS = [
    datetime(2025, 3, 2, 13, tzinfo=UTC) + timedelta(hours=11 * n) for n in range(30)
]
TIMESTAMPS += [datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC), None]
HEADER = ",".join(CATALOG_HEADER)


def write_edge_case_tables(output_dir: Path) -> None:
    draw = random.Random(7)
    records = _random_records(draw, 450)
    tables = {
        "associations": [
            _make_association(draw, n, record) for n, record in enumerate(records, -20)
        ],
        "association_feed": _make_feed_rows(
            draw, records[::9] + _random_records(draw, 150)
        ),
        "catalog_lines": _lines(draw, _random_records(draw, 450)),
        "panel_lines": _lines(
            draw,
            [_with_panel_trait(draw, record) for record in _random_records(draw, 300)],
        ),
        "reduced_features": _make_reduced_rows(draw, 400),
        "regression_predictions": _make_prediction_log(
            draw, _random_regression_outcome
        ),
        "trait_predictions": _make_prediction_log(draw, _random_classification_outcome),
        "network_weights": _make_weight_rows(draw),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        int32_columns = ("intergenic", "from_unit", "to_unit")
        type_overrides = {
            **dict.fromkeys(int32_columns, pa.int32()),
            "mapped_gene": pa.string(),
        }
        schema = pa.schema(
            (f.name, type_overrides.get(f.name, f.type)) for f in table.schema
        )
        pq.write_table(table.cast(schema), output_dir / f"{name}.parquet")


def _random_value(draw, data_type):
    plain_values, edge_cases = {
        "string": (PLAIN_TEXT, EDGE_CASE_TEXT),
        "double": (PLAIN_NUMBERS, EDGE_CASE_NUMBERS + PLAIN_NUMBERS),
        "int": ([0, 1], [None, -3, 0, 1]),
    }[data_type]
    return draw.choice(edge_cases if draw.random() < 0.25 else plain_values)


def _random_records(draw, count):
    fields = ANALYSIS_FIELDS
    records = [
        {f.column: _random_value(draw, f.data_type) for f in fields}
        for _ in range(count // 2)
    ]
    hot_row = {
        f.column: {"string": "a", "double": 0.0, "int": 1}[f.data_type] for f in fields
    }
    records += records[: count // 6] + [hot_row, {**hot_row, "or_or_beta": -0.0}] * (
        count // 6
    )
    draw.shuffle(records)
    return records


def _with_panel_trait(draw, record):
    traits = ["big"] * 60 + ["mid"] * 30 + [" "] * 15 + ["few", "few", "Big"]
    return {**record, "disease_trait": draw.choice(traits)}


def _make_association(draw, record_id, record):
    return {
        "record_id": record_id,
        **record,
        "study_id": 2**40 + record_id % 3,
        "added_at": draw.choice(TIMESTAMPS),
        "chr_id": draw.choice(["1", "X", None]),
        "chr_pos": draw.choice([5, None]),
        "mapped_gene": None,
        "replicated": draw.choice([True, False, None]),
    }


def _make_feed_rows(draw, records):
    rows = [
        {
            "feed_id": feed_id,
            **record,
            "added_at": draw.choice(TIMESTAMPS),
            "released_at": draw.choice(TIMESTAMPS[:-1]),
        }
        for feed_id, record in enumerate(records)
    ]
    for row in rows[::7]:
        row["snps"] = "not in the catalogue"
    return rows + rows[::5] + rows[:1] * 60


def format_csv_line(record, quoting=csv.QUOTE_MINIMAL, **overrides) -> str:
    """Format a standard catalog CSV line; `overrides` sets the raw text of analysis fields."""
    special_floats = {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}
    fields = {
        "added": "2020-02-29",
        "study": "+7",
        "chr_pos": "3000000000",
        "replicated": "TRUE",
    }
    for field in ANALYSIS_FIELDS:
        value = overrides.get(field.column, record[field.column])
        fields[field.heading] = special_floats.get(repr(value), value)
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(
        fields.get(name.lower()) for name in CATALOG_HEADER
    )
    return buffer.getvalue().removesuffix("\r\n")


def _lines(draw, records):
    lines = [
        format_csv_line(r, draw.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        for r in records
    ]
    raw_doubles = [">10", "1.2.7", "1d", " 1", "0x1p3", "1E-400", "+.5e1", "5.", "nan"]
    lines += [
        format_csv_line(draw.choice(records), or_or_beta=text) for text in raw_doubles
    ]
    raw_integers = ["1.0", "2147483648", "+1"]
    lines += [
        format_csv_line(draw.choice(records), intergenic=text) for text in raw_integers
    ]
    full_line = format_csv_line(
        records[0], disease_trait='a ",b', initial_sample_size="x,", ci_text='"'
    )
    lines += [full_line[:end] for end in range(13, 30)] + [
        full_line + ",",
        full_line + "," * 30_000,
    ]
    lines += [full_line.removesuffix('""",TRUE'), "", "   ", ",,"]
    draw.shuffle(lines)
    files = {
        "a.csv": [HEADER.lower(), *lines[:100]],
        "b.csv": [HEADER, *lines[100:], HEADER],
        "header_only.csv": [HEADER],
    }
    indexed_lines = enumerate(
        (name, line) for name, content in files.items() for line in content
    )
    return [
        {"line_id": 3 * n, "file_name": name, "line": line}
        for n, (name, line) in indexed_lines
    ]


def _make_reduced_rows(draw, count):
    traits = (
        ["big"] * 45
        + ["mid"] * 12
        + [""] * 8
        + ["\U0001d6fd"] * 5
        + ["ｂ"] * 5
        + [None]
    )
    rows = []
    for trait in [*draw.choices(traits, k=count), "lone", "few", "few", "few"]:
        scores = [draw.gauss(len(trait or "") * (axis == 0), 0.5) for axis in range(10)]
        scores.append(abs(scores[0]) - scores[1] + draw.gauss(0, 0.1))
        if trait in traits and draw.random() < 0.1:
            scores[draw.randrange(11)] = draw.choice(EDGE_CASE_NUMBERS)
        rows.append({**dict(zip(SCORES, scores)), "disease_trait": trait})
    hot_row = {**dict.fromkeys(SCORES, 0.25), "disease_trait": "mid"}
    rows += (
        rows[:20]
        + [hot_row] * (count * 2 // 5)
        + [{**hot_row, "pc11": 1.0, "disease_trait": "big"}]
    )
    draw.shuffle(rows)
    return [{"row_id": 5 * i, **row} for i, row in enumerate(rows, -9)]


def _random_regression_outcome(draw, run):
    label = {1: 0.1, 2: 2e6 + draw.random() / 4, 3: nan}.get(run, draw.gauss(0, 1))
    error = draw.gauss(0, 1) * (run != 1)
    return label, draw.choice([label, label + error, *EDGE_CASE_NUMBERS[: run % 5]])


def _random_classification_outcome(draw, run):
    label = draw.choice((PLAIN_TEXT + EDGE_CASE_TEXT)[run : 3 * run + 1])
    return label, draw.choice([label, label, _random_value(draw, "string")])


def _make_prediction_log(draw, outcome_fn):
    runs = [*draw.choices([0, 1, 2, 3, 4, 5, 9, 9, 9], k=600), 11]
    return [
        {
            "prediction_id": prediction_id,
            "run_id": run,
            "model": draw.choice(["tree", "tree", "Tree", "svm", None]),
            **dict(zip(("label", "prediction"), outcome_fn(draw, run))),
            "scored_at": draw.choice(TIMESTAMPS),
        }
        for prediction_id, run in enumerate(runs)
    ]


def _make_weight_rows(draw):
    shapes = {"conv": (3, 32), "hidden": (128, 64), "output": (64, 1)}
    return [
        {
            "layer": layer,
            "from_unit": from_unit,
            "to_unit": to_unit,
            "weight": draw.gauss(0, 0.2),
        }
        for layer, (n_inputs, n_outputs) in shapes.items()
        for from_unit in range(-1, n_inputs)
        for to_unit in range(n_outputs)
        if draw.random() < 0.8
    ]
