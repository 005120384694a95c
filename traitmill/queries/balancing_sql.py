"""DuckDB SQL equivalents of the `balancing` queries that do not use random sampling."""

from traitmill.catalog import FEATURES
from traitmill.queries.inputs_sql import CLASSIFICATION_ROWS, ENCODABLE, format_each

_CLASS_SIZE_EXPRS = """disease_trait, count(*) AS original_rows,
    max(count(*)) OVER () - count(*) AS synthetic_rows, max(count(*)) OVER () AS balanced_rows"""

SAME_TRAIT_NEIGHBOURS = f"""
    WITH minority AS (
        FROM (SELECT *, count(*) OVER (PARTITION BY disease_trait) AS n FROM {CLASSIFICATION_ROWS})
        QUALIFY n < max(n) OVER ()),
    pairs AS (
        SELECT a.row_id, b.row_id AS neighbour_id,
               sqrt({format_each("(a.{0} - b.{0}) * (a.{0} - b.{0})", FEATURES, " + ")}) AS distance
        FROM minority a JOIN minority b
          ON a.disease_trait = b.disease_trait AND a.row_id <> b.row_id)
    SELECT row_id, (row_number() OVER nearest)::INTEGER AS neighbour_rank, neighbour_id, distance
    FROM pairs WINDOW nearest AS (PARTITION BY row_id ORDER BY distance, neighbour_id)
    QUALIFY neighbour_rank <= 5"""

BALANCED_CLASS_COUNTS = (
    f"SELECT {_CLASS_SIZE_EXPRS} FROM {CLASSIFICATION_ROWS} GROUP BY disease_trait"
)

SMOTE_CLASS_SIZES = f"""
    SELECT {_CLASS_SIZE_EXPRS}, least(5, count(*) - 1)::INTEGER AS n_neighbours
    FROM {ENCODABLE} GROUP BY disease_trait"""
