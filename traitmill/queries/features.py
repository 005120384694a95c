"""Feature engineering queries: category indexing, vector assembly, scaling and PCA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from traitmill.catalog import (
    ANALYSIS_COLUMNS,
    NUMBER_COLUMNS,
    PREDICTOR_COLUMNS,
    SCORES,
    TARGET,
    TEXT_COLUMNS,
    TRAIT,
)
from traitmill.operators.cleaning import deduplicate_rows, unusable_rows
from traitmill.operators.columns import (
    as_sequence,
    feature_vector,
    features_and_label,
    vector_to_columns,
)
from traitmill.operators.indexing import fit_dictionaries, index_name
from traitmill.operators.reduction import fit_and_reduce, fit_reduction
from traitmill.operators.scaling import fit_scaler
from traitmill.operators.splitting import exact_split
from traitmill.queries.inputs import (
    RECORD_KEY,
    ROW_KEY,
    classification_rows,
    encodable_catalog,
    regression_rows,
)
from traitmill.runtime import new_scratch_path, materialize_as_parquet, run_concurrently
from traitmill.sources.tables import read_table, write_table

_INDEXES = tuple(map(index_name, TEXT_COLUMNS))
_ENCODED = (*NUMBER_COLUMNS, *_INDEXES)


def _stored_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_as_parquet(encodable_catalog(spark, data_dir))


def _indexed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog_df = _stored_catalog(spark, data_dir)
    return fit_dictionaries(catalog_df, TEXT_COLUMNS).transform(catalog_df, fitted=True)


def category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text column's distinct values with their counts and frequency-ranked indexes."""
    return fit_dictionaries(encodable_catalog(spark, data_dir), TEXT_COLUMNS).table


def index_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the text columns by frequency and quarantine records that cannot be encoded."""
    invalid_df = unusable_rows(
        read_table(spark, data_dir, "associations"), ANALYSIS_COLUMNS
    )
    indexed_df, _ = run_concurrently(
        spark,
        lambda: _indexed_catalog(spark, data_dir),
        lambda: write_table(invalid_df, output or new_scratch_path(spark, "set_aside")),
    )
    return indexed_df.select(RECORD_KEY, *_INDEXES)


def index_feed_with_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the feed with the catalogue's dictionaries and count unseen categories per record."""
    dictionaries = fit_dictionaries(encodable_catalog(spark, data_dir), TEXT_COLUMNS)
    feed_df = read_table(spark, data_dir, "association_feed")
    deduplicated_df = deduplicate_rows(feed_df, ["feed_id", *TEXT_COLUMNS])
    n_unseen = dictionaries.count_unseen().alias("n_unseen")
    return dictionaries.transform(deduplicated_df).select(
        "feed_id", *_INDEXES, n_unseen
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each record's numeric columns, followed by its category indexes, into a vector."""
    features = feature_vector(_ENCODED).alias("features")
    return _indexed_catalog(spark, data_dir).select(RECORD_KEY, features)


def feature_vectors_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand feature vectors into named double columns for tools that require flat tables."""
    return vector_to_columns(
        assemble_feature_vectors(spark, data_dir), "features", _ENCODED
    )


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the eleven encoded features to the range [0, 1]."""
    df = _stored_catalog(spark, data_dir)
    return fit_scaler(df, ANALYSIS_COLUMNS).transform(
        df, keep=[RECORD_KEY], fitted=True
    )


def pca_variance_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return explained variance ratios and the number of components needed to reach 95%."""
    return fit_reduction(
        _stored_catalog(spark, data_dir), ANALYSIS_COLUMNS
    ).axes.spectrum(spark)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loading of each feature on each principal component."""
    model = fit_reduction(_stored_catalog(spark, data_dir), ANALYSIS_COLUMNS)
    return model.axes.loading_table(spark, model.features)


def pca_scores_for_95_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long-format PCA scores for the fewest components that explain 95% of the variance."""
    catalog_df = _stored_catalog(spark, data_dir)
    model, scores_df = fit_and_reduce(catalog_df, ANALYSIS_COLUMNS, keep=[RECORD_KEY])
    retained_scores = feature_vector(SCORES[: model.axes.count_for(0.95)]).cast(
        "array<double>"
    )
    long_df = scores_df.select(
        RECORD_KEY, posexplode(retained_scores).alias("position", "score")
    )
    return long_df.selectExpr(RECORD_KEY, "position + 1 AS component", "score")


def fit_on_train_reduce_all(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit PCA on the training split, excluding the trait, save it and transform all records."""
    split = exact_split(_stored_catalog(spark, data_dir), RECORD_KEY)
    keep_cols = [RECORD_KEY, "is_test", TRAIT]
    model, scores_df = fit_and_reduce(
        split.rows, PREDICTOR_COLUMNS, keep_cols, ~col("is_test")
    )
    model.save(output or new_scratch_path(spark, "reduction"))
    return scores_df


def features_and_trait_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build classifier inputs: a feature vector and a trait label for each reduced row."""
    return features_and_label(
        classification_rows(spark, data_dir), TRAIT, [ROW_KEY], "string"
    )


def network_input_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build CNN inputs: ten-step, single-channel sequences labelled with the last PCA score."""
    examples_df = features_and_label(
        regression_rows(spark, data_dir), TARGET, [ROW_KEY]
    )
    return examples_df.select(
        ROW_KEY, as_sequence("features").alias("feature_steps"), "label"
    )
