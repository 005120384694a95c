"""Training data, partitioned and cached for iterative model fitting."""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, expr, from_json, get, lit

from traitmill import settings
from traitmill.functions.draws import seeded_hash
from traitmill.functions.names import column, quote_identifier
from traitmill.kernels.arrays import to_matrix
from traitmill.operators.columns import feature_vector
from traitmill.operators.joins import Measured, lookup_join
from traitmill.operators.splitting import Split
from traitmill.runtime import cached, materialize_with_metrics, create_local_table
from traitmill.settings import SEED

ML_VECTOR = "_vector"

_TREE_FAN_IN = 8


@dataclass(frozen=True)
class TrainingSet:
    """`n_rows` training rows with a unique key, finite features and, if supervised, a valid label."""

    rows: DataFrame
    n_rows: int
    key: str
    features: Sequence[str]
    label: str | None = None
    is_dealt: bool = False

    @classmethod
    def of(cls, split: Split, features: Sequence[str], label: str) -> "TrainingSet":
        """Create a training set from a split's training rows."""
        return cls(split.train, split.n_train, split.key, features, label)

    @classmethod
    def stored(
        cls, df: DataFrame, key: str, features: Sequence[str], label: str | None = None
    ) -> "TrainingSet":
        """Materialize and count an expensive DataFrame in one pass to create a training set."""
        df, metrics = materialize_with_metrics(df, n_rows=count("*"))
        return cls(df, metrics["n_rows"], key, features, label)

    def require_rows(self) -> None:
        """Raise if the training set is empty, for models that are undefined without data."""
        if not self.n_rows:
            raise ValueError("There are no usable rows to train on")

    @property
    def n_shards(self) -> int:
        """The shard count, based only on row count and settings. Each fits in memory as a matrix."""
        spark = self.rows.sparkSession
        required_shards = math.ceil(self.n_rows / settings.rows_per_task(spark))
        return max(settings.training_shards(spark), required_shards)

    @property
    def n_summing_tasks(self) -> int:
        """The aggregation task count, kept low because each task shuffles large partial sums."""
        min_tasks = settings.training_shards(self.rows.sparkSession)
        return max(min_tasks, self.n_shards // _TREE_FAN_IN)

    @contextmanager
    def dealt(self) -> Iterator["TrainingSet"]:
        """Shard and cache the training set for reuse across fits within a `with` block.

        Rows are partitioned and sorted by a hash of the key, so each shard has the same rows in the
        same order when rerun on any cluster or recomputed after executor loss.
        """
        self.require_rows()
        if self.is_dealt:
            yield self
            return
        required_cols = dict.fromkeys(
            filter(None, [self.key, *self.features, self.label])
        )
        with cached(
            _shuffle_into_shards(
                self.rows.select(*map(quote_identifier, required_cols)),
                self.key,
                self.n_shards,
            )
        ) as df:
            yield replace(self, rows=df, is_dealt=True)

    @contextmanager
    def matrix_shards(self, *extra_cols: Column) -> Iterator[DataFrame]:
        """Yield shards for `map_shards`: the features, then `extra_cols`, all cast to double.

        `extra_cols` may reference the key and label.
        """
        indexed_cols = enumerate([*map(column, self.features), *extra_cols])
        with self.dealt() as train:
            yield train.rows.select(
                [col.cast("double").alias(f"_{i}") for i, col in indexed_cols]
            )

    @contextmanager
    def ml_rows(self, *extra_cols: Column) -> Iterator[DataFrame]:
        """Yield MLlib input: the feature vector from `to_ml_vector`, then `extra_cols`.

        `extra_cols` may reference the key and label.
        """
        with self.dealt() as train:
            df, n_tasks = train.rows, self.n_summing_tasks
            df = (
                df
                if n_tasks == self.n_shards
                else _shuffle_into_shards(df, self.key, n_tasks)
            )
            yield df.select(to_ml_vector(self.features), *extra_cols)


def _shuffle_into_shards(df: DataFrame, key: str, n_partitions: int) -> DataFrame:
    hashed_df = df.withColumn("_draw", seeded_hash(SEED, "shard", column(key)))
    return (
        hashed_df.repartition(n_partitions, "_draw")
        .sortWithinPartitions("_draw")
        .drop("_draw")
    )


def map_shards(
    shards_df: DataFrame,
    func: Callable[[np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call `func` once per non-empty shard, passing its rows as a matrix."""

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if matrices := [to_matrix(batch) for batch in batches]:
            shard = np.vstack(matrices)
            matrices.clear()
            yield from func(shard)

    return shards_df.mapInArrow(process_shard, schema)


def apply_feature_udf(
    func: Callable[[np.ndarray], pa.Array], features: Sequence[str], return_type: str
) -> Column:
    """Apply `func` to batches of feature rows using an Arrow UDF."""
    n_features = len(features)

    @arrow_udf(return_type)
    def process_batch(vectors: pa.Array) -> pa.Array:
        return func(
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)
        )

    return process_batch(feature_vector(features))


def to_ml_vector(features: Sequence[str]) -> Column:
    """Assemble the features into an MLlib vector column aliased as `ML_VECTOR`."""
    return array_to_vector(feature_vector(features)).alias(ML_VECTOR)


@dataclass(frozen=True)
class ClassList:
    """Class metadata for models with per-class parameters, sorted by name in UTF-8 byte order."""

    names: list[str]
    sizes: np.ndarray
    centres: np.ndarray

    @classmethod
    def of(cls, train: TrainingSet) -> "ClassList":
        """Collect the name, row count and centroid of each training class."""
        means_sql = ", ".join(
            f"avg(double({quote_identifier(name)}))" for name in train.features
        )
        by_class = train.rows.groupBy(column(train.label).cast("string"))
        class_stats = sorted(
            by_class.agg(count("*"), expr(f"array({means_sql})")).collect()
        )
        names, sizes, centroids = ([row[i] for row in class_stats] for i in range(3))
        return cls(names, np.array(sizes, np.int64), np.array(centroids))

    def encode(self, train: TrainingSet, **extra_cols: Sequence[int]) -> TrainingSet:
        """Encode labels as class indices and add the per-class values in `extra_cols`."""
        class_cols = {"_class_number": range(len(self.names)), **extra_cols}
        schema = ", ".join(
            ["_class_name string", *(f"{name} long" for name in class_cols)]
        )
        classes_df = create_local_table(
            train.rows.sparkSession, [*zip(self.names, *class_cols.values())], schema
        )
        lookup = Measured(
            classes_df,
            len(self.names),
            sum(len(name.encode()) + 64 for name in self.names),
        )
        keyed_df = train.rows.withColumn(
            "_class_name", column(train.label).cast("string")
        )
        encoded_df = lookup_join(keyed_df, lookup, ["_class_name"])
        is_sharded = train.is_dealt and lookup.fits_broadcast
        return replace(
            train, rows=encoded_df, label="_class_number", is_dealt=is_sharded
        )

    def name_of(self, class_index: Column) -> Column:
        """Return the class name for an index, or null if the index is out of range."""
        names = from_json(lit(json.dumps(self.names)), "array<string>")
        return get(names, class_index.cast("int"))

    def size_of(self, class_index: Column) -> Column:
        """Return the training row count for a class index."""
        sizes = from_json(lit(json.dumps(self.sizes.tolist())), "array<long>")
        return get(sizes, class_index.cast("int"))
