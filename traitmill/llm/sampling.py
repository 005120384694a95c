"""Bounded stratified sampling of labelled rows for training classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, row_number

from traitmill.functions.draws import seeded_uniform
from traitmill.llm.documents import repartition_for_compute, select_id_and_text
from traitmill.operators.joins import lookup_join, materialize_with_stats


def sample_per_class(
    df: DataFrame, label_col: str, keys: Sequence[str], max_rows: int, seed: int
) -> DataFrame:
    """Sample at most `max_rows` distinct rows, with an equal quota per class.

    Rows are selected by a hash of `keys`, so the sample does not depend on partitioning. Adds
    `rank`, the row's 1-based rank within its class, and `class_rows`, the class size in the input.
    Each class is pre-filtered to about twice its quota before the rows are shuffled.
    """
    counts = materialize_with_stats(
        df.groupBy(label_col).agg(count("*").alias("class_rows"))
    )
    quota = max(1, max_rows // max(1, counts.n_rows))
    joined = lookup_join(
        df.withColumn("draw", seeded_uniform(seed, "sample", *keys)),
        counts,
        [label_col],
    )
    candidates = joined.filter(
        col("draw") * col("class_rows") < 2 * quota + 50
    ).distinct()
    rank = row_number().over(Window.partitionBy(label_col).orderBy("draw", *df.columns))
    ranked = candidates.withColumn("rank", rank).filter(col("rank") <= quota)
    return ranked.orderBy("rank", label_col).limit(max_rows).drop("draw")


def get_sample_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return one `(doc_id, text)` row for each sampled id found in `docs`.

    `sample` must be small enough to broadcast. Duplicate ids resolve to their minimum non-null
    text, or to an empty string if there is none.
    """
    matched = select_id_and_text(docs).join(
        broadcast(sample.select("doc_id")), "doc_id", "left_semi"
    )
    text = coalesce(F.min("text"), lit("")).alias("text")
    return repartition_for_compute(matched, "doc_id").groupBy("doc_id").agg(text)
