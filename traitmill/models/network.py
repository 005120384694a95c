"""A small convolutional network for regression, with data-parallel training.

In each epoch every shard runs mini-batch Adam over its own rows from the same weights, and the
results are averaged, weighted by row count (McMahan et al., 2017). With a single shard this is
equivalent to standard Adam.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, when

from traitmill.functions.names import column
from traitmill.functions.numeric import all_finite
from traitmill.kernels import convnet
from traitmill.models.training import TrainingSet, map_shards, apply_feature_udf
from traitmill.runtime import create_local_table
from traitmill.settings import SEED

_log = logging.getLogger(__name__)

_WEIGHTS_SCHEMA = "layer string, from_unit int, to_unit int, weight double"
_LOSSES_SCHEMA = (
    "epoch int, train_rows bigint, validation_rows bigint, "
    "train_loss double, validation_loss double"
)
_PART_SCHEMA = "part bigint, vector binary"
_MERGE_FAN_IN = 64


@dataclass(frozen=True)
class Network:
    """A convolutional network that treats the features as a single-channel sequence."""

    features: Sequence[str]
    weights: np.ndarray

    @classmethod
    def from_table(cls, weights_df: DataFrame, features: Sequence[str]) -> "Network":
        """Load from `weight_table` output. Missing weights are 0 and unknown ones are ignored."""
        weights = convnet.zero_weights(len(features))
        layers = convnet.unflatten_weights(weights, len(features))
        is_known_weight = " OR ".join(
            f"layer = '{name}' AND from_unit BETWEEN -1 AND {layer.shape[0] - 2}"
            f" AND to_unit BETWEEN 0 AND {layer.shape[1] - 1}"
            for name, layer in layers.items()
        )
        valid_df = (
            weights_df.filter(is_known_weight)
            .groupBy("layer", "from_unit", "to_unit")
            .max("weight")
        )
        for name, from_unit, to_unit, weight in valid_df.collect():
            layers[name][from_unit + 1, to_unit] = weight
        return cls(features, weights)

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per weight. Units are zero-indexed, and `from_unit` -1 marks a bias."""
        weight_rows = [
            (name, row - 1, unit, float(weight))
            for name, layer in convnet.unflatten_weights(
                self.weights, len(self.features)
            ).items()
            for (row, unit), weight in np.ndenumerate(layer)
        ]
        return create_local_table(spark, weight_rows, _WEIGHTS_SCHEMA)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column, which is null unless every feature is finite."""
        features, weights = self.features, self.weights
        prediction = apply_feature_udf(
            lambda x: pa.array(convnet.predict(weights, x)), features, "double"
        )
        return df.withColumn("prediction", when(all_finite(features), prediction))


class EpochLoss(NamedTuple):
    """Training and validation MSE at the end of an epoch. Epoch 0 uses the initial weights."""

    epoch: int
    train_rows: int
    validation_rows: int
    train_loss: float | None
    validation_loss: float | None


@dataclass(frozen=True)
class TrainedNetwork(Network):
    """A fitted network and its loss history."""

    history: Sequence[EpochLoss]

    def loss_table(self, spark: SparkSession) -> DataFrame:
        """Return the loss history with one row per epoch."""
        return create_local_table(spark, self.history, _LOSSES_SCHEMA)


def fit_network(
    train: TrainingSet,
    is_validation: Column,
    initial_network: Network | None = None,
    epochs: int = 10,
    batch_size: int = 32,
    learning_rate: float = 0.001,
    seed: int = SEED,
    most_tasks: Callable[[], int] | None = None,
) -> TrainedNetwork:
    """Minimise squared error on the non-validation rows, running one Spark job per epoch.

    Each job also computes the previous epoch's losses. `most_tasks` is called before each job to
    get the maximum number of tasks, which limits parallelism without changing the result.
    """
    weights = (
        convnet.glorot_weights(len(train.features), seed)
        if initial_network is None
        else initial_network.weights
    )
    state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
    history, n_shards = [], train.n_shards
    with train.matrix_shards(
        column(train.label), is_validation, spark_partition_id()
    ) as shards_df:
        for epoch in range(epochs + 1):
            plan = _EpochPlan(
                state, epoch, epoch < epochs, batch_size, learning_rate, seed
            )
            partials_df = map_shards(shards_df, plan.run, _PART_SCHEMA)
            if most_tasks and (n_tasks := most_tasks()) < n_shards:
                partials_df = partials_df.coalesce(n_tasks)
            totals = _tree_sum(partials_df, n_shards)
            counts, squared_errors, weighted_state = np.split(totals, [2, 4])
            losses = [
                float(sse / n) if n else None for sse, n in zip(squared_errors, counts)
            ]
            history.append(EpochLoss(epoch, *map(int, counts), *losses))
            _log.info("%s", history[-1])
            if plan.learns and counts[0]:
                state = weighted_state.reshape(state.shape) / counts[0]
    return TrainedNetwork(train.features, state[0], history)


@dataclass(frozen=True)
class _EpochPlan:
    """The optimiser state and hyperparameters sent to each shard after `epochs_done` epochs."""

    state: np.ndarray
    epochs_done: int
    learns: bool
    batch_size: int
    rate: float
    seed: int

    def run(self, shard: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield a shard's training and validation row counts and sums of squared errors.

        If `learns` is set, also train one epoch and append the new state, weighted by the number
        of training rows.
        """
        partition_id = int(shard[0, -1])
        splits = [shard[shard[:, -2] == is_validation, :-2] for is_validation in (0, 1)]
        errors = [
            convnet.predict(self.state[0], rows[:, :-1]) - rows[:, -1]
            for rows in splits
        ]
        partial_sums = [
            [len(rows) for rows in splits],
            [error @ error for error in errors],
        ]
        if self.learns:
            rows = np.random.default_rng(
                [self.seed, self.epochs_done, partition_id]
            ).permutation(splits[0])
            steps_done = self.epochs_done * math.ceil(len(rows) / self.batch_size)
            state = convnet.run_adam_epoch(
                self.state, steps_done, rows, self.batch_size, self.rate
            )
            partial_sums.append(len(rows) * state.ravel())
        yield pa.record_batch(
            {"part": [partition_id], "vector": [np.concatenate(partial_sums).tobytes()]}
        )


def _tree_sum(partials_df: DataFrame, n_partials: int) -> np.ndarray:
    """Sum per-shard vectors by tree aggregation, limiting how many any one process receives."""

    def sum_vectors(group: pa.Table) -> pa.Table:
        vectors = group.sort_by("part")["vector"].to_pylist()
        total = sum(np.frombuffer(vector) for vector in vectors)
        return pa.table({"part": group["parent"][:1], "vector": [total.tobytes()]})

    while n_partials > _MERGE_FAN_IN:
        children_df = partials_df.selectExpr("*", f"part div {_MERGE_FAN_IN} AS parent")
        partials_df = children_df.groupBy("parent").applyInArrow(
            sum_vectors, _PART_SCHEMA
        )
        n_partials = math.ceil(n_partials / _MERGE_FAN_IN)
    return sum(np.frombuffer(vector) for _, vector in sorted(partials_df.collect()))
