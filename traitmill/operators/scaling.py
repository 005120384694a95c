"""Min-max scaling of numeric and categorical features to [0, 1]."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from traitmill.functions.names import quote_identifier
from traitmill.functions.numeric import min_max_scale
from traitmill.operators.columns import categorical_columns, numeric_columns
from traitmill.operators.indexing import Dictionaries, fit_dictionaries, index_name
from traitmill.runtime import run_concurrently

Bounds = Mapping[str, tuple[float, float]]


def column_bounds(df: DataFrame, columns: Sequence[str]) -> Bounds:
    """Return the min and max of each finite numeric column, or zeros if it has no values."""
    if not columns:
        return {}
    bound_exprs = [
        f"array(double(min({name})), double(max({name})))"
        for name in map(quote_identifier, columns)
    ]
    bounds_row = df.selectExpr(*bound_exprs).first()
    return {
        name: (low or 0.0, high or 0.0)
        for name, (low, high) in zip(columns, bounds_row)
    }


@dataclass(frozen=True)
class FeatureScaler:
    """Fitted category dictionaries and feature `bounds` (numeric columns, then category indexes)."""

    dictionaries: Dictionaries
    bounds: Bounds

    @property
    def outputs(self) -> list[str]:
        """The names of the scaled columns."""
        return [f"{name}_scaled" for name in self.bounds]

    def transform(
        self, df: DataFrame, keep: Sequence[str] = (), fitted: bool = False
    ) -> DataFrame:
        """Return the `keep` columns and a `<column>_scaled` column for each feature.

        Output is not clipped, so values and categories unseen in fitting may fall outside [0, 1].
        Set `fitted` when `df` is the data the scaler was fitted on to skip counting its categories.
        """
        scaled_cols = [
            min_max_scale(
                index_name(name) if name in self.dictionaries.sizes else name, low, high
            )
            for name, (low, high) in self.bounds.items()
        ]
        output_cols = [col.alias(name) for col, name in zip(scaled_cols, self.outputs)]
        return self.dictionaries.transform(df, fitted=fitted).select(
            *map(quote_identifier, keep), *output_cols
        )


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> FeatureScaler:
    """Fit a scaler on valid rows, treating columns as numeric or categorical by data type.

    Category index bounds follow from the dictionary sizes, so they need no extra scan.
    """
    numeric_cols = numeric_columns(df, columns)
    categorical_cols = categorical_columns(df, columns)
    unsupported_cols = [
        name for name in columns if name not in numeric_cols + categorical_cols
    ]
    if unsupported_cols:
        raise ValueError(f"Neither numeric nor categorical: {unsupported_cols}")
    dictionaries, numeric_bounds = run_concurrently(
        df.sparkSession,
        lambda: fit_dictionaries(df, categorical_cols),
        lambda: column_bounds(df, numeric_cols),
    )
    index_bounds = {
        name: (0.0, max(size - 1.0, 0.0)) for name, size in dictionaries.sizes.items()
    }
    return FeatureScaler(dictionaries, {**numeric_bounds, **index_bounds})
