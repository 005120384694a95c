"""Column selection and conversion between wide, array and long formats."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, transform
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType, StringType

from traitmill.functions.names import column, quote_identifier


def select_fields(
    df: DataFrame, fields: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Select the given columns in order, case-insensitively. A mapping also renames them."""
    aliases = fields if isinstance(fields, Mapping) else {name: name for name in fields}
    available_cols = {name.lower(): name for name in df.columns}
    missing_cols = [name for name in aliases if name.lower() not in available_cols]
    if missing_cols:
        raise ValueError(f"The table lacks {missing_cols}")
    return df.select(
        [
            column(available_cols[name.lower()]).alias(alias)
            for name, alias in aliases.items()
        ]
    )


def feature_role(data_type: DataType) -> str:
    """Classify a data type as `numeric`, `categorical` or `other` (not used as a feature)."""
    if isinstance(data_type, NumericType):
        return "numeric"
    return (
        "categorical" if isinstance(data_type, (StringType, BooleanType)) else "other"
    )


def _columns_with_role(
    df: DataFrame, role: str, subset: Sequence[str] | None
) -> list[str]:
    columns = df.columns if subset is None else subset
    return [name for name in columns if feature_role(df.schema[name].dataType) == role]


def numeric_columns(df: DataFrame, subset: Sequence[str] | None = None) -> list[str]:
    """Return the names of the numeric columns."""
    return _columns_with_role(df, "numeric", subset)


def categorical_columns(
    df: DataFrame, subset: Sequence[str] | None = None
) -> list[str]:
    """Return the names of the string and boolean columns."""
    return _columns_with_role(df, "categorical", subset)


def feature_vector(columns: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles."""
    return expr(
        "array("
        + ", ".join(f"double({quote_identifier(name)})" for name in columns)
        + ")"
    )


def features_and_label(
    df: DataFrame, label: str, keep: Sequence[str] = (), label_type: str | None = None
) -> DataFrame:
    """Select the `keep` columns, a `features` array of all other non-label columns, and `label`."""
    features = [name for name in df.columns if name != label and name not in keep]
    label_col = column(label) if label_type is None else column(label).cast(label_type)
    return df.select(
        *keep, feature_vector(features).alias("features"), label_col.alias("label")
    )


def as_sequence(vector_col: str) -> Column:
    """Reshape a feature array into a sequence with one channel per step."""
    return transform(vector_col, lambda value: array(value))


def vector_to_columns(
    df: DataFrame, vector_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Replace an array or ML vector column with its leading elements, named by `output_cols`."""
    values = column(vector_col)
    if not isinstance(df.schema[vector_col].dataType, ArrayType):
        values = vector_to_array(values)
    other_cols = [column(name) for name in df.columns if name != vector_col]
    return df.select(
        *other_cols, *(values[i].alias(name) for i, name in enumerate(output_cols))
    )


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `keep`, `column_name` and string `category`, skipping nulls."""
    string_df = df.selectExpr(
        *keep, *(f"string({name}) AS {name}" for name in map(quote_identifier, columns))
    )
    long_df = string_df.unpivot(list(keep), None, "column_name", "category")
    return long_df.filter("category IS NOT NULL")


def unpivot_structs(
    summary_df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot struct columns into rows of `keep`, `column_name` and the struct's fields."""
    long_df = summary_df.unpivot(
        list(keep),
        [quote_identifier(name) for name in columns],
        "column_name",
        "_facts",
    )
    return long_df.select(*keep, "column_name", "_facts.*")
