"""Deterministic splits and samples, independent of row order. Rows need a unique, non-null key."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, lit, struct, substring, when

from traitmill import settings
from traitmill.functions.draws import seeded_md5, seeded_uniform
from traitmill.functions.names import column
from traitmill.operators.columns import unpivot_categories
from traitmill.operators.ordering import with_position
from traitmill.operators.profiling import for_every_column
from traitmill.runtime import materialize
from traitmill.settings import SEED

TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.2

_BUCKET_DIGITS = 2


def _exact_fraction_of(fraction: float, n_rows: int) -> Fraction:
    """Return `fraction * n_rows` without floating-point error, e.g. 0.1 of 30 is exactly 3."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share lies between 0 and 1, not at {fraction}")
    return Fraction(str(fraction)) * n_rows


class HashOrder:
    """An ordering of rows by seeded hash, with ties broken by smallest key.

    A histogram of hash prefixes locates the bucket containing a given position. Only that bucket is
    sorted, after narrowing it until it is small. Selecting the first N rows is then a plain filter.
    """

    def __init__(self, rows: DataFrame, key: str, salt: str, seed: int = SEED):
        digest = seeded_md5(seed, salt, column(key))
        self._draw = (digest.alias("digest"), column(key).alias("key"))
        self._draws = rows.select(*self._draw)
        self._buckets = self._histogram(self._draws, _BUCKET_DIGITS)
        self.n_rows = sum(size for _, size in self._buckets)

    def among_first(self, count: int) -> Column:
        """Return a predicate that matches exactly the first `count` rows."""
        if not 0 < count < self.n_rows:
            return lit(count > 0)
        cutoff = struct(*map(lit, self._draw_at(count - 1)))
        return struct(*self._draw) <= cutoff.cast(self._draws.schema.toNullable())

    def _draw_at(self, position: int) -> Row:
        hashed_df, buckets = self._draws, self._buckets
        fetch_limit = settings.rows_per_task(hashed_df.sparkSession) // 10
        while True:
            for prefix, size in buckets:
                if position < size:
                    break
                position -= size
            hashed_df = hashed_df.filter(col("digest").startswith(prefix))
            if size <= fetch_limit or len(prefix) == 32:
                return hashed_df.orderBy("digest", "key").offset(position).first()
            n_tasks = settings.task_count(
                hashed_df.sparkSession, size, least_rows=fetch_limit + 1
            )
            hashed_df = materialize(hashed_df.repartition(n_tasks, "digest"))
            buckets = self._histogram(hashed_df, len(prefix) + _BUCKET_DIGITS)

    @staticmethod
    def _histogram(hashed_df: DataFrame, prefix_length: int) -> list[Row]:
        return sorted(
            hashed_df.groupBy(substring("digest", 1, prefix_length)).count().collect()
        )


@dataclass(frozen=True)
class Split:
    """A train/test split, represented as `rows` with an `is_test` flag."""

    rows: DataFrame
    key: str
    n_test: int
    order: HashOrder

    @property
    def n_train(self) -> int:
        """The number of training rows."""
        return self.order.n_rows - self.n_test

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter("NOT is_test")

    @property
    def test(self) -> DataFrame:
        """The held-out rows."""
        return self.rows.filter("is_test")

    def is_validation(self, fraction: float = VALIDATION_FRACTION) -> Column:
        """Return a predicate that matches the last `fraction` of the training rows, rounded up."""
        return ~self.order.among_first(
            self.order.n_rows - math.ceil(_exact_fraction_of(fraction, self.n_train))
        )


def exact_split(
    rows: DataFrame, key: str, fraction: float = TEST_FRACTION, seed: int = SEED
) -> Split:
    """Hold out exactly `fraction` of the rows, rounded up, without shuffling them."""
    order = HashOrder(rows, key, "split", seed)
    n_test = math.ceil(_exact_fraction_of(fraction, order.n_rows))
    return Split(
        rows.withColumn("is_test", order.among_first(n_test)), key, n_test, order
    )


def stable_split(
    rows: DataFrame, key: str, fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Flag about `fraction` of the rows as `is_test`. Flags are stable as the table changes."""
    return rows.withColumn(
        "is_test", seeded_uniform(seed, "split", column(key)) < fraction
    )


def three_way_split(
    rows: DataFrame,
    key: str,
    test_fraction: float = TEST_FRACTION,
    validation_fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add each row's `subset` (test, train or validation) and one-based `subset_position`.

    The subsets match those of `exact_split` and `Split.is_validation`.
    """
    hashed_df = rows.withColumn("_digest", seeded_md5(seed, "split", column(key)))
    indexed_df = with_position(hashed_df, ["_digest", column(key)], "_position")
    n_rows = indexed_df.count()
    n_test = math.ceil(_exact_fraction_of(test_fraction, n_rows))
    train_end = n_rows - math.ceil(
        _exact_fraction_of(validation_fraction, n_rows - n_test)
    )
    position = col("_position")
    is_test = position < n_test
    is_train = position < train_end
    subset = when(is_test, "test").when(is_train, "train").otherwise("validation")
    subset_start = when(is_test, 0).when(is_train, n_test).otherwise(train_end)
    assigned_df = indexed_df.withColumns(
        {"subset": subset, "subset_position": position - subset_start + 1}
    )
    return assigned_df.drop("_digest", "_position")


def subsample(
    rows: DataFrame, key: str, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Sample exactly `fraction` of the rows, rounded down."""
    order = HashOrder(rows, key, "sample", seed)
    return rows.filter(
        order.among_first(math.floor(_exact_fraction_of(fraction, order.n_rows)))
    )


def class_coverage(split: Split, label_col: str) -> DataFrame:
    """Count train and test rows per class and report whether the class appears in both sets."""
    counts = split.rows.groupBy(label_col).agg(
        expr("count_if(NOT is_test) AS train_rows"),
        expr("count_if(is_test) AS test_rows"),
    )
    coverage = when(col("test_rows") == 0, "train_only")
    coverage = coverage.when(col("train_rows") == 0, "test_only")
    return counts.withColumn("coverage", coverage.otherwise("both"))


def unseen_categories(split: Split, columns: Sequence[str]) -> DataFrame:
    """Count, per column, the categories absent from the training set and the test rows affected."""
    category_counts = (
        unpivot_categories(split.rows, columns, keep=["is_test"])
        .groupBy("column_name", "category")
        .agg(bool_and("is_test").alias("unseen"), F.count("*").alias("n_rows"))
    )
    summary = category_counts.groupBy("column_name").agg(
        expr("count_if(NOT unseen) AS dictionary_size"),
        expr("sum(if(unseen, n_rows, 0)) AS unseen_rows"),
        expr("count_if(unseen) AS unseen_values"),
    )
    return for_every_column(summary, columns).selectExpr(
        "column_name",
        "dictionary_size",
        f"{split.n_test}L AS test_rows",
        "unseen_rows",
        "unseen_values",
        f"try_divide(unseen_rows, {split.n_test}L) AS unseen_share",
    )
