"""DuckDB SQL equivalents of the `cleaning` queries."""

from traitmill.queries.inputs_sql import ANALYSIS_SELECT_LIST, CLEANED, IS_COMPLETE

DROP_INCOMPLETE_ROWS = (
    f"SELECT record_id, {ANALYSIS_SELECT_LIST} FROM associations WHERE {IS_COMPLETE}"
)

CLEAN_DISTINCT_ASSOCIATIONS = f"SELECT * FROM {CLEANED}"

PREVIEW_STRONGEST_ASSOCIATIONS = f"""
    SELECT (row_number() OVER strongest)::INTEGER AS preview_rank, record_id, {ANALYSIS_SELECT_LIST}
    FROM {CLEANED}
    WINDOW strongest AS (ORDER BY nullif(pvalue_mlog, 'NaN') DESC NULLS LAST, record_id)
    QUALIFY preview_rank <= 20"""

TRAIT_IMBALANCE_SUMMARY = f"""
    SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_classes, max(n) AS largest_rows,
           min(n) AS smallest_rows, 100 * max(n) / sum(n) AS largest_percentage,
           count(*) FILTER (n = 1) AS single_row_classes, count(*) FILTER (n <= 5) AS small_classes
    FROM (SELECT count(*) AS n FROM {CLEANED} GROUP BY disease_trait)"""

CLEANING_LOSS_BY_TRAIT = f"""
    SELECT *, 100 * raw_rows / sum(raw_rows) OVER () AS raw_percentage,
           100 * clean_rows / nullif(sum(clean_rows) OVER (), 0) AS clean_percentage
    FROM (
        SELECT disease_trait, count(*) AS raw_rows,
               count(*) FILTER ({IS_COMPLETE}) AS complete_rows,
               count(DISTINCT ({ANALYSIS_SELECT_LIST})) FILTER ({IS_COMPLETE}) AS clean_rows
        FROM associations GROUP BY disease_trait)"""

MERGE_FEED_INTO_CLEAN_TABLE = f"""
    SELECT {ANALYSIS_SELECT_LIST}, if(count(record_id) > 0, 'catalog', 'feed') AS origin,
           make_timestamp(epoch_us(min(released_at)))::DATE AS first_release
    FROM (FROM associations UNION ALL BY NAME FROM association_feed)
    WHERE {IS_COMPLETE} GROUP BY {ANALYSIS_SELECT_LIST}"""
