"""Joins and cogroups that handle skewed keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from traitmill import settings
from traitmill.functions.names import quote_identifier
from traitmill.runtime import materialize_with_metrics

_SALT = "_salt"
_ROW_OVERHEAD_BYTES = 32
_MIN_ROWS_PER_SALT = 50_000
# Limits how many skewed keys are broadcast. Any key beyond the limit is joined unsalted, and
# accounts for less than a millionth of the rows.
_MAX_SKEWED_KEYS = 1_000_000


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its size measured from the data, and extra metrics in `facts`."""

    table: DataFrame
    n_rows: int
    n_bytes: int
    facts: Mapping[str, Any] | None = None

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the broadcast size threshold."""
        return self.n_bytes <= settings.broadcast_bytes(self.table.sparkSession)

    def select(self, *columns: Column | str) -> "Measured":
        """Select and optionally rename columns, keeping the measured size as an upper bound."""
        return replace(self, table=self.table.select(*columns))


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the bytes per row in a join hash table, for scalars, strings and numeric arrays."""
    size_exprs = [str(_ROW_OVERHEAD_BYTES + 8 * len(table.columns))]
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(
                f"coalesce(octet_length({quote_identifier(field.name)}), 0)"
            )
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(
                f"8 * coalesce(array_size({quote_identifier(field.name)}), 0)"
            )
    return expr(" + ".join(size_exprs))


def materialize_with_stats(table: DataFrame, **extra_aggs: Column) -> Measured:
    """Materialize a table, computing its size and the named aggregates in the same pass."""
    size_aggs = {"n_rows": count("*"), "n_bytes": F.sum(estimate_row_bytes(table))}
    materialized_df, metrics = materialize_with_metrics(
        table, **size_aggs, **extra_aggs
    )
    return Measured(
        materialized_df, metrics.pop("n_rows"), metrics.pop("n_bytes") or 0, metrics
    )


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Build a null-safe equi-join condition on `keys`."""
    return [left[key].eqNullSafe(right[key]) for key in map(quote_identifier, keys)]


def lookup_join(
    rows: DataFrame,
    lookup: Measured,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    key_source: "DataFrame | KeyCounts | None" = None,
) -> DataFrame:
    """Join `rows` to a lookup table that has few rows per key, using null-safe equality.

    `how` is `inner` or `left`, and `where` is an additional join condition. The lookup table is
    broadcast if its measured size allows. Otherwise both sides are shuffled, and rows with skewed
    keys are salted by a hash of all their columns, so `rows` should include an identifier.
    `key_source` is used for skew detection: either a DataFrame with the same keys as `rows` that is
    cheaper to scan, or precomputed key counts.
    """
    if lookup.fits_broadcast:
        return _join(rows, broadcast(lookup.table), keys, how, where)
    if isinstance(key_source, KeyCounts):
        return _join(*key_source.salt(rows, lookup.table), [*keys, _SALT], how, where)
    key_counts = KeyCensus(rows if key_source is None else key_source, keys)
    return _join(
        *key_counts.salt(rows, key_counts.screen(lookup.table)),
        [*keys, _SALT],
        how,
        where,
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `lookup_join`, but never broadcast, for lookups as large as the source of `rows`."""
    return _join(
        *KeyCensus(rows, keys).salt(rows, lookup_df), [*keys, _SALT], how, None
    )


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    condition = expr(
        " AND ".join(
            f"{quote_identifier(key)} <=> {alias}" for key, alias in key_aliases.items()
        )
    )
    if where is not None:
        condition &= where
    joined_df = rows.join(table.withColumnsRenamed(key_aliases), condition, how)
    return joined_df.drop(_SALT, *key_aliases.values())


def apply_by_key(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    n_tasks: int,
    max_rows_per_key: int | None = None,
) -> DataFrame:
    """Cogroup `rows` and `lookup_df` by key and apply `func`, salting skewed keys across calls.

    Every call receives all lookup rows for its key, so the caller must keep those groups small.
    The skew detection pass is skipped if `max_rows_per_key` is low enough to rule out skew.
    """
    keys, skew_threshold = [key], min(
        _MIN_ROWS_PER_SALT, settings.rows_per_task(rows.sparkSession)
    )
    if max_rows_per_key is None or max_rows_per_key > skew_threshold:
        rows, lookup_df = KeyCensus(rows, keys).salt(rows, lookup_df)
        keys = [key, _SALT]
    left, right = (
        table.repartition(n_tasks, *keys).groupBy(*keys) for table in (rows, lookup_df)
    )
    return left.cogroup(right).applyInArrow(func, schema)


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*map(quote_identifier, keys))


class KeyCounts:
    """Row counts per key hash. Hash collisions and inaccurate counts only affect performance."""

    def __init__(
        self, keys: Sequence[str], hash_counts_df: DataFrame, total: int, largest: int
    ):
        self._key_hash = _key_hash(keys)
        self._hashes = hash_counts_df
        self._total, self._largest = total, largest

    @staticmethod
    def known(
        counts_df: DataFrame, keys: Sequence[str], total: int, largest: int
    ) -> "KeyCounts":
        """Build from a materialized table of per-key `n_rows`, given their sum and maximum."""
        hash_counts_df = counts_df.select(
            _key_hash(keys).alias("_hash"), col("n_rows").alias("_rows")
        )
        return KeyCounts(keys, hash_counts_df, total, largest)

    def salt(
        self, rows: DataFrame, lookup_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Assign each row a salt, and replicate the lookup rows for every salt of their key."""
        rows_per_salt = settings.target_partition_rows(
            rows.sparkSession, self._total, _MIN_ROWS_PER_SALT
        )
        if self._largest <= rows_per_salt:
            return rows.withColumn(_SALT, lit(0)), lookup_df.withColumn(_SALT, lit(0))
        skewed_keys_df = self._hashes.filter(col("_rows") > rows_per_salt)
        skewed_keys_df = skewed_keys_df.orderBy(desc("_rows"), "_hash").limit(
            _MAX_SKEWED_KEYS
        )
        n_salts = expr(f"coalesce(ceil(_rows / {rows_per_salt}), 1)")

        def with_salt(table: DataFrame, salt: Column) -> DataFrame:
            return (
                self._join(table, skewed_keys_df, "left")
                .withColumn(_SALT, salt)
                .drop(*skewed_keys_df.columns)
            )

        hashable_cols = [
            quote_identifier(name) for name, dtype in rows.dtypes if "map<" not in dtype
        ]
        return (
            with_salt(rows, pmod(xxhash64(*hashable_cols), n_salts)),
            with_salt(lookup_df, explode(sequence(lit(0), n_salts - 1))),
        )

    def _join(self, table: DataFrame, hash_counts_df: DataFrame, how: str) -> DataFrame:
        return table.join(
            broadcast(hash_counts_df), self._key_hash == col("_hash"), how
        )


class KeyCensus(KeyCounts):
    """Row counts for every key in a table, computed with a full scan."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        counts = rows.groupBy(_key_hash(keys).alias("_hash")).agg(
            count("*").alias("_rows")
        )
        counts = materialize_with_stats(
            counts, total=F.sum("_rows"), largest=F.max("_rows")
        )
        total, largest = (counts.facts[name] or 0 for name in ("total", "largest"))
        super().__init__(keys, counts.table, total, largest)
        self._fits_broadcast = counts.fits_broadcast

    def screen(self, lookup_df: DataFrame) -> DataFrame:
        """Prefilter `lookup_df` with a semi-join if the key hashes are small enough to broadcast.

        This lets a small batch scan a very large lookup table without shuffling all of it.
        """
        return (
            self._join(lookup_df, self._hashes, "left_semi")
            if self._fits_broadcast
            else lookup_df
        )
