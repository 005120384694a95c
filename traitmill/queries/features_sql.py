"""DuckDB SQL equivalents of the `features` queries, except those that require eigenvectors."""

from traitmill.catalog import FEATURES, NUMBER_COLUMNS, TEXT_COLUMNS
from traitmill.queries.inputs_sql import (
    CLASSIFICATION_ROWS,
    ENCODABLE,
    REGRESSION_ROWS,
    format_each,
    unpivot_as_text,
)

_WITH_DICTIONARIES = f"""
    WITH records AS MATERIALIZED {ENCODABLE},
    dictionaries AS MATERIALIZED (
        SELECT column_name, cell AS category,
               row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) - 1
                   AS category_index,
               count(*) AS n_rows
        FROM {unpivot_as_text("records", "record_id", TEXT_COLUMNS)} GROUP BY column_name, cell)"""

_INDEX_LOOKUP = "(SELECT category_index FROM dictionaries WHERE column_name = '{0}' AND category = {0})"
_DICTIONARY_SIZE = "(SELECT count(*) FROM dictionaries WHERE column_name = '{0}')"
_INDEXES = format_each(
    f"coalesce({_INDEX_LOOKUP}, {_DICTIONARY_SIZE})::DOUBLE AS {{0}}_index",
    TEXT_COLUMNS,
)
_SCALED = "coalesce(({0} - min({0}) OVER ()) / nullif(max({0}) OVER () - min({0}) OVER (), 0), 0.5)"

CATEGORY_DICTIONARIES = f"{_WITH_DICTIONARIES} SELECT * FROM dictionaries"

INDEX_CATEGORIES = f"{_WITH_DICTIONARIES} SELECT record_id, {_INDEXES} FROM records"

INDEX_FEED_WITH_UNSEEN = f"""{_WITH_DICTIONARIES}
    SELECT feed_id, {_INDEXES},
           {format_each(f"({_INDEX_LOOKUP} IS NULL)::INTEGER", TEXT_COLUMNS, " + ")} AS n_unseen
    FROM (SELECT DISTINCT ON (feed_id) * FROM association_feed)"""

FEATURE_VECTORS_TO_COLUMNS = f"""{_WITH_DICTIONARIES}
    SELECT record_id, {format_each("{0}::DOUBLE AS {0}", NUMBER_COLUMNS)}, {_INDEXES} FROM records"""

ASSEMBLE_FEATURE_VECTORS = f"""
    SELECT record_id, [{", ".join(NUMBER_COLUMNS)}, {format_each("{0}_index", TEXT_COLUMNS)}] AS features
    FROM ({FEATURE_VECTORS_TO_COLUMNS})"""

MINMAX_SCALED_FEATURES = f"""
    SELECT record_id, {format_each(_SCALED + " AS {0}_scaled", NUMBER_COLUMNS)},
           {format_each(_SCALED.format("{0}_index") + " AS {0}_scaled", TEXT_COLUMNS)}
    FROM ({FEATURE_VECTORS_TO_COLUMNS})"""

FEATURES_AND_TRAIT_LABELS = f"""
    SELECT row_id, [{", ".join(FEATURES)}] AS features, disease_trait AS label
    FROM {CLASSIFICATION_ROWS}"""

NETWORK_INPUT_SEQUENCES = f"""
    SELECT row_id, [{format_each("[{0}]", FEATURES)}] AS feature_steps, pc11 AS label
    FROM {REGRESSION_ROWS}"""
