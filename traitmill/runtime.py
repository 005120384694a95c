"""Checkpointing, caching and concurrency utilities for multi-step jobs.

Intermediate results that a returned DataFrame depends on are checkpointed to shared storage, so
they survive executor loss. Caching is only used to speed up loops: cached DataFrames keep their
lineage and are unpersisted when the loop ends.
"""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from traitmill.functions.names import quote_identifier

_log = logging.getLogger(__name__)


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
    return sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="traitmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory for output with no explicit destination."""
    path = f"{shared_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    _log.info("Writing %s output to %s", prefix, path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared checkpoint directory."""
    shared_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and evaluate the named aggregates in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *metric_columns))
    return materialized_df, observation.get


def materialize_as_parquet(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write the DataFrame to the shared checkpoint directory as Parquet and read it back.

    Unlike a checkpoint, Parquet supports column and partition pruning, which benefits wide tables
    that are read several times. The files remain until the checkpoint directory is cleared.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.partitionBy(*partition_by).parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized_df.select(*map(quote_identifier, rows.columns))


def pin_partitions(rows: DataFrame) -> DataFrame:
    """Plan a scan's partitions once so that every action uses the same file splits.

    Otherwise, Spark recomputes split sizes for each job based on the cores currently available.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads to improve cluster utilization."""
    shared_checkpoint_dir(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a local relation from small, model-sized data so the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
