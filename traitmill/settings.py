"""Session settings.

Results are independent of the number of cores. `BROADCAST_BYTES` only affects query plans.
`ROWS_PER_TASK` and `TRAINING_SHARDS` also determine how training data is sharded, so changing them
can produce different, equally valid neural network, depth-limited tree and k-means models. Exact
computations are unaffected.
"""

import math

from pyspark.sql import SparkSession

SEED = 42

BROADCAST_BYTES = "spark.traitmill.broadcastBytes"
ROWS_PER_TASK = "spark.traitmill.rowsPerTask"
TRAINING_SHARDS = "spark.traitmill.trainingShards"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a table's measured size, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum row count for a key or group before it is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))


def training_shards(spark: SparkSession) -> int:
    """Return the minimum number of training shards. More are used if the data does not fit."""
    return int(spark.conf.get(TRAINING_SHARDS, "8"))


def target_partition_rows(spark: SparkSession, n_rows: int, least_rows: int) -> int:
    """Return the rows per core, with a minimum of `least_rows`, capped at `rows_per_task`."""
    rows_per_core = math.ceil(n_rows / spark.sparkContext.defaultParallelism)
    return min(rows_per_task(spark), max(least_rows, rows_per_core))


def task_count(spark: SparkSession, n_rows: int, least_rows: int) -> int:
    """Return the number of tasks to use for a numeric workload.

    Uses up to one task per core, provided each gets at least `least_rows` rows. If the data needs
    more tasks than cores, rounds up to a multiple of the core count to avoid idle cores in the
    last wave.
    """
    n_cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(n_rows / rows_per_task(spark))
    if min_tasks > n_cores:
        return math.ceil(min_tasks / n_cores) * n_cores
    return max(1, min_tasks, min(n_cores, n_rows // least_rows))
