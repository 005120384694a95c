"""DuckDB SQL equivalents of the `profiling` queries."""

from traitmill.catalog import ANALYSIS_COLUMNS, NUMBER_COLUMNS, TEXT_COLUMNS
from traitmill.queries.inputs_sql import (
    IS_MISSING,
    IS_NAN,
    IS_PLACEHOLDER,
    column_names,
    format_each,
    unpivot_as_text,
)

_NUMERIC = ("record_id", *NUMBER_COLUMNS, "study_id", "chr_pos")
_CATEGORICAL = (*TEXT_COLUMNS, "chr_id", "mapped_gene", "replicated")

TABLE_PROFILE = """
    SELECT name AS column_name, (cid + 1)::INTEGER AS column_position,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type = 'INTEGER' THEN 'int'
                WHEN type LIKE 'TIMESTAMP%' THEN 'timestamp'
                ELSE lower(type) END AS data_type,
           CASE WHEN data_type IN ('int', 'bigint', 'double') THEN 'numeric'
                WHEN data_type IN ('string', 'boolean') THEN 'categorical'
                ELSE 'other' END AS feature_role,
           (SELECT count(*) FROM associations) AS n_rows, (count(*) OVER ())::INTEGER AS n_columns
    FROM pragma_table_info('associations')"""

NUMERIC_COLUMN_RANGES = format_each(
    """
    SELECT '{0}' AS column_name, count(*) - count({0}) AS n_null,
           count(*) FILTER (NOT isfinite({0})) AS n_not_finite,
           count(*) FILTER (isfinite({0})) AS n_finite,
           min({0}::DOUBLE) FILTER (isfinite({0})) AS min_value,
           max({0}::DOUBLE) FILTER (isfinite({0})) AS max_value
    FROM associations""",
    _NUMERIC,
    " UNION ALL ",
)

CATEGORICAL_COLUMN_CARDINALITY = f"""
    WITH counts AS (
        SELECT column_name, cell, count(*) AS n
        FROM {unpivot_as_text("associations", "record_id", _CATEGORICAL)}
        WHERE cell IS NOT NULL GROUP BY ALL)
    SELECT column_name, count(n) AS n_distinct, count(*) FILTER (n = 1) AS n_single,
           first(cell ORDER BY n DESC, cell) AS top_value, coalesce(max(n), 0) AS top_count
    FROM {column_names(_CATEGORICAL)} LEFT JOIN counts USING (column_name) GROUP BY column_name"""

MISSING_CELL_FLAGS = f"""
    SELECT record_id, {format_each(IS_MISSING + " AS {0}_missing", ANALYSIS_COLUMNS)},
           {format_each("{0}_missing::INTEGER", ANALYSIS_COLUMNS, " + ")} AS n_missing
    FROM associations"""

MISSING_PROFILE_BY_KIND = format_each(
    f"""
    SELECT '{{0}}' AS column_name, count(*) AS n_rows, count(*) - count({{0}}) AS n_null,
           count(*) FILTER ({IS_NAN}) AS n_nan, count(*) FILTER ({{0}}::VARCHAR = '') AS n_empty,
           count(*) FILTER ({IS_PLACEHOLDER}) AS n_placeholder,
           count(*) FILTER ({IS_MISSING}) AS n_missing
    FROM associations""",
    ANALYSIS_COLUMNS,
    " UNION ALL ",
)
