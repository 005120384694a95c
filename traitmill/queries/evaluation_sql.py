"""DuckDB SQL equivalents of the `evaluation` queries."""

from traitmill.catalog import FEATURES
from traitmill.queries.inputs_sql import CLASSIFICATION_ROWS

SCORED_VALUES = """(
    SELECT *, label - prediction AS miss FROM regression_predictions
    WHERE isfinite(label) AND isfinite(prediction))"""

SCORED_TRAITS = (
    "(FROM trait_predictions WHERE label IS NOT NULL AND prediction IS NOT NULL)"
)


def per_trait_scores(relation: str, group_by: str) -> str:
    """Build SQL for per-trait counts, precision, recall and F1 within each group."""
    return f"""
        SELECT {group_by}, disease_trait, count(*) FILTER (label = disease_trait) AS n_labelled,
               count(*) FILTER (prediction = disease_trait) AS n_predicted,
               count(*) FILTER (label = prediction) AS n_correct,
               if(n_predicted = 0, 1, n_correct / n_predicted) AS class_precision,
               if(n_labelled = 0, 1, n_correct / n_labelled) AS class_recall,
               2 * n_correct / (n_labelled + n_predicted) AS class_f1
        FROM (SELECT *, unnest(list_distinct([label, prediction])) AS disease_trait FROM {relation})
        GROUP BY {group_by}, disease_trait"""


def weighted_scores(relation: str, group_by: str) -> str:
    """Build SQL for each group's accuracy and support-weighted precision, recall and F1."""
    return f"""
        SELECT {group_by}, sum(n_labelled)::BIGINT AS n_scored, sum(n_correct) / n_scored AS accuracy,
               sum(n_labelled * class_precision) / n_scored AS weighted_precision,
               sum(n_labelled * class_recall) / n_scored AS weighted_recall,
               sum(n_labelled * class_f1) / n_scored AS weighted_f1
        FROM ({per_trait_scores(relation, group_by)}) GROUP BY {group_by}"""


def _bin(column: str, n_bins: int) -> str:
    return f"""
        CASE WHEN {column} < low THEN -1 WHEN {column} > high THEN {n_bins} WHEN low = high THEN 0
             WHEN {column} = high THEN {n_bins - 1}
             ELSE floor({n_bins} * ({column} - low) / (high - low)) END::INTEGER"""


REGRESSION_METRICS = """
    WITH marked AS (
        SELECT run_id, model, if(isfinite(label) AND isfinite(prediction), label, NULL) AS actual,
               actual - prediction AS miss
        FROM regression_predictions),
    shifted AS (
        SELECT *, actual - min(actual) OVER (PARTITION BY run_id, model) AS rise FROM marked)
    SELECT run_id, model, count(miss) AS n_scored, count(*) - count(miss) AS n_skipped,
           avg(miss * miss) AS mse, sqrt(mse) AS rmse, avg(abs(miss)) AS mae,
           if(max(rise) = 0, (mse = 0)::DOUBLE, 1 - mse / var_pop(rise)) AS r2
    FROM shifted GROUP BY run_id, model"""

REGRESSOR_RANKING = f"""
    SELECT model, count(*) AS n_runs, count(*) FILTER (place = 1) AS n_wins, avg(place) AS mean_rank
    FROM (
        SELECT model, rank() OVER (PARTITION BY run_id ORDER BY avg(miss * miss)) AS place
        FROM {SCORED_VALUES} WHERE model IS NOT NULL GROUP BY run_id, model)
    GROUP BY model"""

CLASSIFICATION_METRICS = weighted_scores(SCORED_TRAITS, "run_id, model")

PER_TRAIT_METRICS = per_trait_scores(SCORED_TRAITS, "run_id, model")

CONFUSION_COUNTS = f"""
    SELECT run_id, model, label, prediction, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY run_id, model, label) AS label_share
    FROM {SCORED_TRAITS} GROUP BY run_id, model, label, prediction"""

ACTUAL_VS_PREDICTED_GRID = f"""
    SELECT run_id, model, {_bin("label", 20)} AS label_bin,
           {_bin("prediction", 20)} AS prediction_bin,
           count(*) AS n_rows, low AS label_min, high AS label_max
    FROM (
        SELECT *, min(label) OVER same AS low, max(label) OVER same AS high FROM {SCORED_VALUES}
        WINDOW same AS (PARTITION BY run_id, model))
    GROUP BY ALL"""

PAIR_DENSITY_BY_TRAIT = f"""
    WITH cells AS (
        SELECT row_id, disease_trait, unnest([{", ".join(FEATURES)}]) AS x,
               unnest(range(1, {len(FEATURES) + 1}))::INTEGER AS feature
        FROM {CLASSIFICATION_ROWS}),
    binned AS (
        SELECT *, min(x) OVER same AS low, max(x) OVER same AS high, {_bin("x", 10)} AS bin
        FROM cells WINDOW same AS (PARTITION BY feature))
    SELECT a.disease_trait, a.feature AS feature_x, b.feature AS feature_y,
           a.bin AS bin_x, b.bin AS bin_y, count(*) AS n_rows
    FROM binned a JOIN binned b ON a.row_id = b.row_id AND a.feature <= b.feature GROUP BY ALL"""
