"""DuckDB SQL fragments for the inputs shared by multiple queries."""

from collections.abc import Sequence

from traitmill.catalog import (
    ANALYSIS_COLUMNS,
    FEATURES,
    NUMBER_COLUMNS,
    REQUIRED_COLUMNS,
    SCORES,
    TEXT_COLUMNS,
)


def format_each(template: str, columns: Sequence[str], separator: str = ", ") -> str:
    """Substitute each column name for `{0}` in the template and join the results."""
    return separator.join(template.format(column) for column in columns)


def split(relation: str, key: str) -> str:
    """Build a split subquery that adds `place` (hash rank), `n_all` (row count) and `is_test`."""
    return f"""(
        SELECT *, row_number() OVER (ORDER BY md5('42:split:' || {key}), {key}) AS place,
               count(*) OVER () AS n_all, place <= (n_all + 4) // 5 AS is_test
        FROM {relation})"""


def unpivot_as_text(
    relation: str, keep: str, columns: Sequence[str] = ANALYSIS_COLUMNS
) -> str:
    """Build a subquery that unpivots `columns` to `column_name` and text `cell`, plus `keep`."""
    template = (
        f"SELECT {keep}, '{{0}}' AS column_name, {{0}}::VARCHAR AS cell FROM {relation}"
    )
    return f"({format_each(template, columns, ' UNION ALL ')})"


def column_names(columns: Sequence[str]) -> str:
    """Build a subquery with one `column_name` row per column."""
    return f"(SELECT unnest({list(columns)}) AS column_name)"


def trait_shares(relation: str) -> str:
    """Build SQL for each trait's count and percentage of the complete, deduplicated rows."""
    return f"""
        SELECT disease_trait, count(*) AS n_rows,
               100 * count(*) / sum(count(*)) OVER () AS percentage
        FROM (SELECT DISTINCT {ANALYSIS_SELECT_LIST} FROM {relation} WHERE {IS_COMPLETE}) GROUP BY disease_trait"""


ANALYSIS_SELECT_LIST = ", ".join(ANALYSIS_COLUMNS)
IS_COMPLETE = format_each("{0} IS NOT NULL", REQUIRED_COLUMNS, " AND ")
HAS_FEATURES = format_each("isfinite({0})", FEATURES, " AND ")

IS_NAN = "lower(trim({0}::VARCHAR, ' ')) = 'nan'"
IS_PLACEHOLDER = "regexp_matches({0}::VARCHAR, 'Unknown|N/A')"
IS_MISSING = f"({{0}} IS NULL OR {{0}}::VARCHAR = '' OR {IS_NAN} OR {IS_PLACEHOLDER})"

CLEANED = f"""(
    SELECT min(record_id) AS record_id, {ANALYSIS_SELECT_LIST}, count(*) AS n_copies
    FROM associations WHERE {IS_COMPLETE} GROUP BY {ANALYSIS_SELECT_LIST})"""

ENCODABLE = f"""(
    FROM {CLEANED}
    WHERE {format_each("isfinite({0})", NUMBER_COLUMNS, " AND ")}
      AND {format_each("{0} IS NOT NULL", TEXT_COLUMNS, " AND ")})"""

REGRESSION_ROWS = (
    f"(FROM reduced_features WHERE {format_each('isfinite({0})', SCORES, ' AND ')})"
)

CLASSIFICATION_ROWS = (
    f"(FROM reduced_features WHERE {HAS_FEATURES} AND disease_trait IS NOT NULL)"
)
