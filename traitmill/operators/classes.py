"""Class counts and imbalance statistics. Null labels are treated as a separate class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from traitmill.functions.missing import all_not_null
from traitmill.functions.names import column, quote_identifier
from traitmill.functions.numeric import percentage
from traitmill.runtime import materialize_with_metrics


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Count the rows in each class as `n_rows`."""
    return df.groupBy(quote_identifier(label)).agg(count("*").alias("n_rows"))


def with_percentage(counts_df: DataFrame) -> DataFrame:
    """Add each class's `percentage` of all rows to the class counts."""
    total = counts_df.agg(F.sum("n_rows")).scalar()
    return counts_df.withColumn("percentage", percentage(col("n_rows"), total))


def class_shares(df: DataFrame, label: str) -> DataFrame:
    """Return the class distribution: `n_rows` and `percentage` of all rows for each class."""
    return with_percentage(class_counts(df, label))


def imbalance_summary(df: DataFrame, label: str, n_neighbours: int = 5) -> DataFrame:
    """Summarise class imbalance in a single row.

    A class is considered small if it has too few rows for each to have `n_neighbours` neighbours.
    """
    return class_counts(df, label).agg(
        expr("coalesce(sum(n_rows), 0) AS n_rows"),
        count("*").alias("n_classes"),
        F.max("n_rows").alias("largest_rows"),
        F.min("n_rows").alias("smallest_rows"),
        percentage(F.max("n_rows"), F.sum("n_rows")).alias("largest_percentage"),
        count_if(col("n_rows") == 1).alias("single_row_classes"),
        count_if(col("n_rows") <= n_neighbours).alias("small_classes"),
    )


def cleaning_loss(
    df: DataFrame, label: str, columns: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Count rows per class in the raw data, after dropping incomplete rows, then after deduplication.

    Also report each class's percentage of the raw and fully cleaned rows.
    """
    is_complete = all_not_null(required_cols)
    # Incomplete rows are only counted, so null their values to combine them before the shuffle.
    masked_cols = [when(is_complete, column(name)) for name in columns if name != label]
    distinct_df = df.groupBy(
        quote_identifier(label), is_complete.alias("complete"), *masked_cols
    ).count()
    counts_df = distinct_df.groupBy(quote_identifier(label)).agg(
        F.sum("count").alias("raw_rows"),
        expr("sum(if(complete, count, 0)) AS complete_rows"),
        count_if("complete").alias("clean_rows"),
    )
    counts_df, totals = materialize_with_metrics(
        counts_df, raw=F.sum("raw_rows"), clean=F.sum("clean_rows")
    )
    return counts_df.withColumns(
        {
            f"{stage}_percentage": percentage(
                col(f"{stage}_rows"), lit(totals[stage] or 0)
            )
            for stage in ("raw", "clean")
        }
    )
