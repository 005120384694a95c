"""DuckDB SQL equivalents of the exact split queries in `splitting`."""

from traitmill.catalog import TEXT_COLUMNS
from traitmill.queries.inputs_sql import ENCODABLE, REGRESSION_ROWS, format_each, split

TRAIN_TEST_SPLIT = (
    f"SELECT record_id, is_test FROM {split('associations', 'record_id')}"
)

TRAIN_VALIDATION_TEST_SPLIT = f"""
    SELECT row_id, subset, row_number() OVER (PARTITION BY subset ORDER BY place) AS subset_position
    FROM (
        SELECT row_id, place, (n_all + 4) // 5 AS n_test,
               CASE WHEN is_test THEN 'test'
                    WHEN place - n_test <= 4 * (n_all - n_test) // 5 THEN 'train'
                    ELSE 'validation' END AS subset
        FROM {split(REGRESSION_ROWS, "row_id")})"""

SUBSAMPLE_TENTH = """
    SELECT * FROM reduced_features
    QUALIFY row_number() OVER (ORDER BY md5('42:sample:' || row_id), row_id)
            <= count(*) OVER () // 10"""

SPLIT_TRAIT_COVERAGE = f"""
    SELECT disease_trait, count(*) FILTER (NOT is_test) AS train_rows,
           count(*) FILTER (is_test) AS test_rows,
           if(test_rows = 0, 'train_only', if(train_rows = 0, 'test_only', 'both')) AS coverage
    FROM {split(ENCODABLE, "record_id")} GROUP BY disease_trait"""

SPLIT_UNSEEN_CATEGORIES = f"WITH records AS MATERIALIZED {split(ENCODABLE, 'record_id')}" + format_each(
    """
    SELECT '{0}' AS column_name, count(DISTINCT {0}) FILTER (NOT is_test) AS dictionary_size,
           count(*) FILTER (is_test) AS test_rows, count(*) FILTER (unseen) AS unseen_rows,
           count(DISTINCT {0}) FILTER (unseen) AS unseen_values,
           unseen_rows / nullif(test_rows, 0) AS unseen_share
    FROM (
        SELECT *, {0} NOT IN (SELECT {0} FROM records WHERE NOT is_test) AS unseen FROM records)""",
    TEXT_COLUMNS,
    " UNION ALL ",
)
