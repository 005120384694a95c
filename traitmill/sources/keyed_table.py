"""A Parquet table that supports upserts, for incremental merges and streaming sinks."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    raise_error,
    row_number,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from traitmill import settings
from traitmill.functions.names import column, quote_identifier
from traitmill.runtime import materialize_with_metrics, create_local_table
from traitmill.sources.files import is_file, matching_paths

_REVISION_DIR_PATTERN = re.compile(r".*/(?P<kind>snapshot|changes)-(?P<number>\d+)")
_DIGEST_COLUMNS = ["_key_high", "_key_low"]
_DIGEST_ROW_BYTES = 48


class _Revision(NamedTuple):
    number: int
    is_snapshot: bool
    folder: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent changes.

    Each revision has its own directory, and an upsert writes only the changed rows. A revision is
    committed once Spark writes its `_SUCCESS` marker, so an interrupted write leaves the table
    unchanged and is safe to retry. After `compact_after` change revisions, the next revision is
    compacted into a new snapshot. Older directories are no longer read and may be archived.
    Concurrent writers are not supported.

    Rows are matched on a stored 128-bit digest of their key. Regardless of key width, the snapshot
    is not shuffled as long as the digests on the other side of the join can be broadcast.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    compact_after: int = 32

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given revision."""
        return self._digested_rows(before).drop(*_DIGEST_COLUMNS)

    def with_stored(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Left join the table's `columns` onto `rows`, which must have unique keys.

        The added columns are null for new keys. Only the key digests and the requested columns are
        read from the table.
        """
        rows, metrics = materialize_with_metrics(
            self._with_digest(rows), n_rows=count("*")
        )
        stored_df = self._digested_rows(None).select(
            *_DIGEST_COLUMNS, *map(quote_identifier, columns)
        )
        if self._digests_fit_broadcast(metrics["n_rows"]):
            stored_df = stored_df.join(
                broadcast(rows.select(_DIGEST_COLUMNS)), _DIGEST_COLUMNS, "left_semi"
            )
        return rows.join(stored_df, _DIGEST_COLUMNS, "left").drop(*_DIGEST_COLUMNS)

    def replace(self, rows: DataFrame, revision: int | None = None) -> None:
        """Overwrite the table with a new snapshot. `revision` defaults to the next number."""
        self._write(
            rows, "snapshot", self._next_number() if revision is None else revision
        )

    def upsert(self, changes_df: DataFrame, revision: int | None = None) -> None:
        """Upsert rows, which must have unique keys. `revision` defaults to the next number."""
        revision = self._next_number() if revision is None else revision
        n_prior_revisions = len(self._live_revisions(revision))
        self._write(
            changes_df, "changes" if n_prior_revisions else "snapshot", revision
        )
        if (
            n_prior_revisions > self.compact_after
            and not self._live_revisions(None)[-1].is_snapshot
        ):
            self._write(self.read(), "snapshot", revision)

    def _write(self, rows: DataFrame, kind: str, revision: int) -> None:
        self._with_digest(rows).write.parquet(
            f"{self.path}/{kind}-{revision:012d}", "overwrite"
        )

    def _with_digest(self, rows: DataFrame) -> DataFrame:
        hash_inputs = [
            expr for key in map(column, self.keys) for expr in (key, key.isNull())
        ]
        digest_columns = {
            name: xxhash64(lit(salt), *hash_inputs)
            for salt, name in enumerate(_DIGEST_COLUMNS)
        }
        return rows.withColumns(digest_columns)

    def _digests_fit_broadcast(self, n_rows: int) -> bool:
        return n_rows * _DIGEST_ROW_BYTES <= settings.broadcast_bytes(self.spark)

    def _digested_rows(self, before: int | None) -> DataFrame:
        live_revisions = self._live_revisions(before)
        if not live_revisions:
            return self._with_digest(create_local_table(self.spark, [], self.schema))
        snapshot_df = self._scan(live_revisions[:1])
        if len(live_revisions) == 1:
            return snapshot_df
        changes_df = self._scan(live_revisions[1:])
        changed_keys_df = changes_df.select(_DIGEST_COLUMNS)
        changed_keys_df = (
            broadcast(changed_keys_df)
            if self._digests_fit_broadcast(changes_df.count())
            else changed_keys_df
        )
        unchanged_df = snapshot_df.join(changed_keys_df, _DIGEST_COLUMNS, "left_anti")
        return unchanged_df.unionByName(
            changes_df if len(live_revisions) == 2 else self._newest(changes_df)
        )

    def _scan(self, revisions: Sequence[_Revision]) -> DataFrame:
        """Read the given revisions.

        A null key digest would never match in a join, so evaluating one raises an error.
        """
        fields = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        schema = StructType(
            [*fields, *(StructField(name, LongType()) for name in _DIGEST_COLUMNS)]
        )
        df = self.spark.read.schema(schema).parquet(
            *(revision.folder for revision in revisions)
        )
        error = raise_error(f"{self.path} lacks key digests and must be built anew")
        return df.withColumns({name: coalesce(name, error) for name in _DIGEST_COLUMNS})

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*_DIGEST_COLUMNS).orderBy(desc("_file"))
        ranked_df = changes_df.withColumn("_file", col("_metadata.file_path"))
        ranked_df = ranked_df.withColumn("_age", row_number().over(window))
        return ranked_df.filter("_age = 1").drop("_file", "_age")

    def _next_number(self) -> int:
        return (
            max(
                (revision.number for revision in self._live_revisions(None)), default=-1
            )
            + 1
        )

    def _live_revisions(self, before: int | None) -> list[_Revision]:
        """List committed revisions from the latest snapshot onward, without opening older ones."""
        matches = filter(
            None,
            map(
                _REVISION_DIR_PATTERN.fullmatch,
                matching_paths(self.spark, f"{self.path}/*"),
            ),
        )
        revisions = (
            _Revision(int(match["number"]), match["kind"] == "snapshot", match[0])
            for match in matches
        )
        live_revisions = []
        for revision in sorted(revisions, reverse=True):
            is_earlier = before is None or revision.number < before
            if is_earlier and is_file(self.spark, f"{revision.folder}/_SUCCESS"):
                live_revisions.insert(0, revision)
                if revision.is_snapshot:
                    break
        return live_revisions
