"""Encoding of categorical values as frequency-ranked indices.

Variant names are nearly unique, so their dictionary grows with the table. Dictionaries are
therefore stored as DataFrames, whereas `StringIndexer` would hold every label in one process.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    map_from_arrays,
    raise_error,
)

from traitmill.functions.names import column, quote_identifier
from traitmill.operators.columns import unpivot_categories
from traitmill.operators.joins import (
    KeyCounts,
    Measured,
    lookup_join,
    estimate_row_bytes,
)
from traitmill.operators.ordering import with_position
from traitmill.runtime import create_local_table, materialize_as_parquet

_SCHEMA = "column_name string, category string, category_index bigint, n_rows bigint"


def index_name(name: str) -> str:
    """Return the index column name for a categorical column."""
    return f"{name}_index"


class _DictionaryStats(NamedTuple):
    """A dictionary's entry count, size in bytes, source row count and top category frequency."""

    size: int = 0
    n_bytes: int = 0
    n_rows: int = 0
    largest: int = 0


@dataclass(frozen=True)
class Dictionaries:
    """A `(column_name, category, category_index, n_rows)` lookup table with per-column statistics."""

    table: DataFrame
    extents: Mapping[str, _DictionaryStats]

    @property
    def sizes(self) -> dict[str, int]:
        """The number of categories in each column."""
        return {name: stats.size for name, stats in self.extents.items()}

    def transform(
        self, df: DataFrame, unseen: str = "keep", fitted: bool = False
    ) -> DataFrame:
        """Add a `<column>_index` column of type double for each categorical column.

        `unseen` controls how null and unknown values are handled: `keep` uses the dictionary size
        as their index, `skip` drops their rows, and `error` fails the job. Set `fitted` if `df` is
        the data used for fitting and has no nulls; skewed keys are then detected from the
        dictionary counts instead of being recounted.
        """
        if unseen not in ("keep", "skip", "error"):
            raise ValueError(f"unseen must be keep, skip or error, not {unseen!r}")
        join_keys = {name: f"_category_{i}" for i, name in enumerate(self.sizes)}
        key_exprs = [
            f"string({quote_identifier(name)}) AS {key}"
            for name, key in join_keys.items()
        ]
        indexed_df = keyed_df = df.selectExpr("*", *key_exprs)
        how = "inner" if unseen == "skip" else "left"
        for name in sorted(join_keys, key=lambda name: self.extents[name].n_bytes):
            lookup = self._entries(name, join_keys[name])
            key_source = (
                self._counts(name, join_keys[name])
                if fitted and not lookup.fits_broadcast
                else keyed_df
            )
            indexed_df = lookup_join(
                indexed_df, lookup, [join_keys[name]], how, key_source=key_source
            )
        index_cols = [
            self._index(name, unseen).alias(index_name(name)) for name in join_keys
        ]
        return indexed_df.select(*map(quote_identifier, df.columns), *index_cols)

    def count_unseen(self) -> Column:
        """Count the values in each transformed row that were null or unknown."""
        unseen_flags = [
            f"int({quote_identifier(index_name(name))} = {size})"
            for name, size in self.sizes.items()
        ]
        return expr(" + ".join(unseen_flags))

    def save(self, path: str) -> None:
        """Write the dictionaries as a Parquet table, overwriting any existing data."""
        self.table.write.partitionBy("column_name").parquet(path, mode="overwrite")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, columns: Sequence[str]
    ) -> "Dictionaries":
        """Load the saved dictionaries for the given columns."""
        entries_df = spark.read.schema(_SCHEMA).parquet(path)
        return cls(entries_df, _collect_dictionary_stats(entries_df, columns))

    def _entries(self, name: str, join_key: str) -> Measured:
        entries_df = self.table.filter(col("column_name") == name).selectExpr(
            f"category AS {join_key}",
            f"double(category_index) AS {quote_identifier(index_name(name))}",
        )
        return Measured(entries_df, self.extents[name].size, self.extents[name].n_bytes)

    def _counts(self, name: str, join_key: str) -> KeyCounts:
        entries_df = self.table.filter(col("column_name") == name).withColumnRenamed(
            "category", join_key
        )
        stats = self.extents[name]
        return KeyCounts.known(entries_df, [join_key], stats.n_rows, stats.largest)

    def _index(self, name: str, unseen: str) -> Column:
        if unseen == "error":
            fallback = raise_error(f"Column {name} holds a null or an unseen category")
        else:
            fallback = lit(float(self.sizes[name]))
        return coalesce(column(index_name(name)), fallback)


def fit_dictionaries(df: DataFrame, columns: Sequence[str]) -> Dictionaries:
    """Index each column's non-null values from 0 by descending frequency, then UTF-8 byte order."""
    if not columns:
        return Dictionaries(create_local_table(df.sparkSession, [], _SCHEMA), {})
    long_df = unpivot_categories(df, columns)
    counts_df = long_df.groupBy("column_name", "category").agg(
        count("*").alias("n_rows")
    )
    # Rank all columns in one global sort, then subtract each column's starting offset.
    sort_order = ["column_name", desc("n_rows"), "category"]
    ranked_df = with_position(
        counts_df,
        sort_order,
        "position",
        lambda df: materialize_as_parquet(df, "column_name"),
    )
    stats = _collect_dictionary_stats(ranked_df, columns)
    sorted_cols = sorted(columns)
    offsets = list(
        accumulate((stats[name].size for name in sorted_cols[:-1]), initial=0)
    )
    offset = map_from_arrays(lit(sorted_cols), lit(offsets))[col("column_name")]
    index_col = (col("position") - offset).alias("category_index")
    return Dictionaries(
        ranked_df.select("column_name", "category", index_col, "n_rows"), stats
    )


def _collect_dictionary_stats(
    entries_df: DataFrame, columns: Sequence[str]
) -> dict[str, _DictionaryStats]:
    entry_bytes = estimate_row_bytes(entries_df.select("category", "n_rows"))
    stats_df = entries_df.groupBy("column_name").agg(
        count("*"), F.sum(entry_bytes), F.sum("n_rows"), F.max("n_rows")
    )
    stats = {name: _DictionaryStats(*values) for name, *values in stats_df.collect()}
    return {name: stats.get(name, _DictionaryStats()) for name in columns}
