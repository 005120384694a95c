"""Single-machine reference implementations of computations that SQL cannot express."""

import csv
import hashlib
import re
from collections import Counter

import numpy as np
import pandas as pd

from traitmill.catalog import (
    ANALYSIS_COLUMNS,
    ANALYSIS_FIELDS,
    CATALOG_HEADER,
    FEATURES,
    NUMBER_COLUMNS,
    SCORES,
    TRAIT,
)

X = list(FEATURES)
NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def table(data_dir: str, name: str) -> pd.DataFrame:
    rows = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return rows.set_index(rows.columns[0]).sort_index()


def drop_invalid_rows(rows: pd.DataFrame, columns) -> pd.DataFrame:
    values = rows[list(columns)]
    return rows[(values.notna() & ~values.isin([np.inf, -np.inf])).all(axis=1)]


def get_encodable_rows(rows: pd.DataFrame) -> pd.DataFrame:
    return drop_invalid_rows(
        rows[list(ANALYSIS_COLUMNS)], ANALYSIS_COLUMNS
    ).drop_duplicates()


def load_encodable_lines(data_dir: str, name: str) -> pd.DataFrame:
    def parse_value(text, data_type):
        if data_type == "string":
            return text or None
        if data_type == "int":
            return int(text) if re.fullmatch(r"[+-]?\d{1,9}", text) else None
        return float(text) if NUMBER_PATTERN.fullmatch(text) else None

    def parse_line(line):
        raw_values = dict(
            zip(map(str.lower, CATALOG_HEADER), next(csv.reader([line]), []))
        )
        return {
            f.column: parse_value(raw_values.get(f.heading, ""), f.data_type)
            for f in ANALYSIS_FIELDS
        }

    lines = table(data_dir, name).line
    return get_encodable_rows(pd.DataFrame(map(parse_line, lines), lines.index))


def sort_by_hash(rows: pd.DataFrame) -> pd.DataFrame:
    keys = sorted(
        rows.index, key=lambda key: hashlib.md5(f"42:split:{key}".encode()).digest()
    )
    return rows.loc[keys]


def split_train_test(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    shuffled = sort_by_hash(rows)
    n_test = -(-len(rows) // 5)
    return shuffled.iloc[n_test:].sort_index(), shuffled.iloc[:n_test].sort_index()


def load_regression_rows(data_dir: str) -> pd.DataFrame:
    return drop_invalid_rows(table(data_dir, "reduced_features"), SCORES)


def load_classification_rows(data_dir: str) -> pd.DataFrame:
    return drop_invalid_rows(table(data_dir, "reduced_features"), [*FEATURES, TRAIT])


class Reduction:
    def __init__(self, rows: pd.DataFrame, columns):
        self.columns = sorted(columns, key=lambda name: name not in NUMBER_COLUMNS)
        self.ranks = {}
        for name in set(columns) - set(NUMBER_COLUMNS):
            ranked = sorted(
                (-count, text.encode()) for text, count in Counter(rows[name]).items()
            )
            self.ranks[name] = {
                text.decode(): rank for rank, (_, text) in enumerate(ranked)
            }
        encoded = self.encoded(rows)
        self.low = encoded.min(axis=0)
        self.range = np.ptp(encoded, axis=0)
        scaled = self.scaled(rows)
        _, singular_values, axes = np.linalg.svd(
            scaled - scaled.mean(axis=0), full_matrices=False
        )
        self.axes = np.array([axis * np.sign(max(axis, key=abs)) for axis in axes])
        self.shares = singular_values**2 / (singular_values**2).sum()

    def encoded(self, rows):
        indexes = {
            name: rows[name].map(r).fillna(len(r)) for name, r in self.ranks.items()
        }
        return rows.assign(**indexes)[self.columns].to_numpy(float)

    def scaled(self, rows):
        return (self.encoded(rows) - self.low) / self.range

    def scores(self, rows) -> pd.DataFrame:
        return pd.DataFrame(
            self.scaled(rows) @ self.axes.T, rows.index, SCORES[: len(self.axes)]
        )


def neighbours(points: pd.DataFrame, k: int = 5) -> dict[int, list[tuple[float, int]]]:
    """Return each point's k nearest neighbours, excluding itself, as (distance, id) pairs."""
    matrix = points.to_numpy()
    ids = points.index.to_numpy()
    neighbours_by_id = {}
    for point_id, point in zip(ids, matrix):
        distances = np.sqrt(sum((matrix - point).T ** 2))
        nearest = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != point_id
        ][:k]
        neighbours_by_id[point_id] = list(zip(distances[nearest], ids[nearest]))
    return neighbours_by_id


def add_intercept_column(features: pd.DataFrame) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def solve_least_squares(features: pd.DataFrame, labels: pd.Series) -> np.ndarray:
    """Return the least-squares coefficients, with the intercept last."""
    return np.linalg.lstsq(add_intercept_column(features), labels)[0]


def mse(labels, predictions) -> float:
    return float(np.mean((labels - predictions) ** 2))


def linear_test_mse(train: pd.DataFrame, test: pd.DataFrame) -> float:
    return mse(
        test.pc11,
        add_intercept_column(test[X]) @ solve_least_squares(train[X], train.pc11),
    )
