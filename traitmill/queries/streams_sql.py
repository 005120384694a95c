"""DuckDB SQL for the expected results of the `streams` queries after all input is processed."""

from traitmill.queries.evaluation_sql import (
    SCORED_TRAITS,
    SCORED_VALUES,
    weighted_scores,
)
from traitmill.queries.inputs_sql import (
    ANALYSIS_SELECT_LIST,
    HAS_FEATURES,
    IS_COMPLETE,
    IS_MISSING,
    unpivot_as_text,
    trait_shares,
)
from traitmill.queries.loading_sql import CHECKED_LINES
from traitmill.queries.regression_sql import CNN_BATCH_SCORING

_SCORED_ON = "make_timestamp(epoch_us(scored_at))::DATE AS scored_on"
_DATED_TRAITS = f"(SELECT *, {_SCORED_ON} FROM {SCORED_TRAITS})"

STREAM_CSV_INGEST = f"""
    SELECT file_name, count(line_id) AS n_lines, count(*) FILTER (is_blank) AS n_blank,
           count(*) FILTER (status <> 'ok' AND NOT is_blank) AS n_rejected,
           count(*) FILTER (status = 'ok') AS n_accepted,
           count(*) FILTER (status = 'ok' AND {IS_COMPLETE}) AS n_complete
    FROM (SELECT DISTINCT file_name FROM catalog_lines) LEFT JOIN {CHECKED_LINES} USING (file_name)
    GROUP BY file_name"""

STREAM_CLEAN_DISTINCT = (
    f"SELECT DISTINCT {ANALYSIS_SELECT_LIST} FROM association_feed WHERE {IS_COMPLETE}"
)

STREAM_TRAIT_SHARES = trait_shares("association_feed")

STREAM_MISSING_BY_WEEK = f"""
    WITH records AS (
        SELECT DISTINCT ON (feed_id) *,
               date_trunc('week', make_timestamp(epoch_us(added_at)))::DATE AS week_start
        FROM association_feed)
    SELECT week_start, column_name, count(*) AS n_rows,
           count(*) FILTER ({IS_MISSING.format("cell")}) AS n_missing
    FROM {unpivot_as_text("records", "week_start")} GROUP BY ALL"""

STREAM_CNN_SCORING = f"""
    SELECT row_id, pc11 AS label, prediction
    FROM reduced_features JOIN ({CNN_BATCH_SCORING}) USING (row_id) WHERE {HAS_FEATURES}"""

STREAM_REGRESSION_METRICS = f"""
    SELECT {_SCORED_ON}, model, count(*) AS n_scored, avg(miss * miss) AS mse, sqrt(mse) AS rmse,
           avg(abs(miss)) AS mae
    FROM {SCORED_VALUES} GROUP BY scored_on, model"""

STREAM_CLASSIFICATION_METRICS = f"""
    SELECT * EXCLUDE (weighted_recall)
    FROM ({weighted_scores(_DATED_TRAITS, "scored_on, model")})"""
