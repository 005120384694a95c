"""Sources, sinks and lifecycle management shared by all streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from traitmill.runtime import create_local_table
from traitmill.sources.csv_lines import LINES_SCHEMA, TEXT_LINES, is_line_table
from traitmill.sources.files import is_file, matching_paths

_MAX_BATCH_BYTES = 256 * 2**30

# State is never evicted and would outgrow the heap, so use RocksDB unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def parquet_stream(
    spark: SparkSession, path: str, schema: str, **options: str | int
) -> DataFrame:
    """Read Parquet files as a stream. `options` are passed to Spark's file source."""
    return (
        _create_stream_reader(spark, options)
        .schema(schema)
        .parquet(_to_stream_source_path(spark, path))
    )


def line_stream(spark: SparkSession, path: str, **options: str | int) -> DataFrame:
    """Lines as they arrive in a Parquet table of lines, or in whole CSV files.

    The latter have no `line_id`, but the `split_start` of their part of the file.
    """
    if is_line_table(path):
        return parquet_stream(spark, path, LINES_SCHEMA, **options)
    text_df = _create_stream_reader(spark, options).text(
        _to_stream_source_path(spark, path), recursiveFileLookup=True
    )
    return text_df.selectExpr("bigint(NULL) AS line_id", *TEXT_LINES)


def _create_stream_reader(
    spark: SparkSession, options: dict[str, str | int]
) -> DataStreamReader:
    """Create a reader that caps micro-batch size to limit reprocessing after an interruption."""
    rate_limit = (
        {}
        if "maxFilesPerTrigger" in options
        else {"maxBytesPerTrigger": _MAX_BATCH_BYTES}
    )
    return spark.readStream.options(**(rate_limit | options))


def _to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, as the file source only takes directories and globs."""
    parent_dir, separator, name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{name}}}" if is_file(spark, path) else path


@dataclass(frozen=True)
class AppendTable:
    """A Parquet table partitioned by batch ID, so replaying a micro-batch is idempotent."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own partition, overwriting any previous attempt."""
        df.write.parquet(f"{self.path}/batch={batch_id}", mode="overwrite")

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all rows written so far."""
        if not matching_paths(self.spark, self.path):
            return create_local_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path).drop("batch")


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch writer and a `result` callback to read its output.

    Progress is checkpointed under the output path. Batch writes are idempotent, so restarting
    after a stop or crash neither loses nor duplicates data.
    """

    stream: DataFrame
    output_path: str
    write_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background.

        `trigger` is passed to `DataStreamWriter.trigger`, e.g. `processingTime="1 minute"`.
        """
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self.write_batch
        )
        writer = writer.option("checkpointLocation", f"{self.output_path}/progress")
        with _state_defaults(self.stream.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for any keys the session has not set.

    A query copies the session config at startup, so the config can be restored right afterward.
    """
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
