"""Operators for removing incomplete, invalid and duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, count, when

from traitmill.functions.missing import all_not_null
from traitmill.functions.names import quote_identifier
from traitmill.functions.numeric import all_finite


def drop_incomplete(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in a required column. Unlike `dropna`, this keeps NaN."""
    return df.filter(all_not_null(required_cols))


def deduplicate_rows(
    df: DataFrame, columns: Sequence[str], key: str | None = None
) -> DataFrame:
    """Deduplicate on `columns`, keeping each group's minimum `key` and its row count as `n_copies`.

    Partial aggregation combines duplicates before the shuffle, so frequent rows do not cause skew.
    """
    keys = [] if key is None else [key]
    quoted_cols = [quote_identifier(name) for name in columns]
    deduplicated_df = df.groupBy(*quoted_cols).agg(
        *(F.min(name).alias(name) for name in keys), count("*").alias("n_copies")
    )
    return deduplicated_df.selectExpr(*keys, *quoted_cols, "n_copies")


def is_usable(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate for valid model input: `columns` are non-null and, if numeric, finite."""
    dtypes = dict(df.dtypes)
    float_cols = [name for name in columns if dtypes[name] in ("double", "float")]
    return all_finite(float_cols) & all_not_null(
        [name for name in columns if name not in float_cols]
    )


def usable_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows that are valid model input."""
    return df.filter(is_usable(df, columns))


def unusable_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows rejected by `usable_rows`, listing invalid columns in `unusable_columns`."""
    invalid_cols = array(*(when(~is_usable(df, [name]), name) for name in columns))
    rejected_df = df.filter(~is_usable(df, columns))
    return rejected_df.withColumn("unusable_columns", array_compact(invalid_cols))
