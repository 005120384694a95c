"""Shared input helpers for the corpus operators."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 256


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it matches no existing column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def text_bytes(text: Column | str = "text") -> Column:
    """Return the text length in UTF-8 bytes, or 0 for null."""
    return coalesce(octet_length(text), lit(0)).cast("long")


def repartition_for_compute(
    df: DataFrame, *keys: Column | str, spread: int = 1
) -> DataFrame:
    """Repartition into `spread` times the session's number of shuffle partitions.

    The explicit count stops Spark from coalescing small but compute-heavy partitions.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(spread * n_partitions, *keys)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
