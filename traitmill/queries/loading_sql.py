"""DuckDB SQL equivalents of the `loading` queries."""

from traitmill.catalog import ANALYSIS_COLUMNS
from traitmill.queries.inputs_sql import (
    ANALYSIS_SELECT_LIST,
    IS_COMPLETE,
    IS_MISSING,
    column_names,
    format_each,
    unpivot_as_text,
    trait_shares,
)

_INTEGER = r"'[+-]?\d+'"
_NUMBER = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity'"

_FIELDS = """(
    SELECT *, upper(f[1]) IS NOT DISTINCT FROM 'ADDED' AS is_header,
           trim(line, ' ') = '' AS is_blank
    FROM (
        SELECT *, [
            nullif(if(x LIKE '"%',
                      replace(regexp_extract(x, '^"((?:[^"]|"")*)', 1), '""', '"'), x), '')
            FOR x IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS f
        FROM catalog_lines))"""

CHECKED_LINES = f"""(
    SELECT line_id, file_name, is_blank, f[4] AS initial_sample_size, f[8] AS snps,
           if(regexp_full_match(f[13], {_NUMBER}), try_cast(f[13] AS DOUBLE), NULL) AS p_value,
           if(regexp_full_match(f[14], {_NUMBER}), try_cast(f[14] AS DOUBLE), NULL) AS pvalue_mlog,
           if(regexp_full_match(f[15], {_NUMBER}), try_cast(f[15] AS DOUBLE), NULL) AS or_or_beta,
           f[16] AS ci_text, f[12] AS risk_allele_frequency, f[10] AS context,
           if(regexp_full_match(f[11], {_INTEGER}), try_cast(f[11] AS INTEGER), NULL) AS intergenic,
           f[9] AS snp_id_current, f[3] AS disease_trait,
           CASE WHEN is_blank THEN 'blank'
                WHEN len(f) < 17 THEN 'too_few'
                WHEN len(f) > 17 THEN 'too_many'
                WHEN list_count([f[13], f[14], f[15], f[11]])
                   > list_count([p_value, pvalue_mlog, or_or_beta, intergenic]) THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM {_FIELDS} WHERE NOT is_header)"""

CSV_INFER_TYPES = rf"""
    WITH headings AS (
        SELECT generate_subscripts(f, 1) AS place, unnest(f) AS field_name
        FROM (FROM {_FIELDS} WHERE is_header ORDER BY line_id LIMIT 1)),
    cells AS (
        SELECT generate_subscripts(f, 1) AS place, unnest(f) AS x
        FROM {_FIELDS} WHERE NOT is_header AND NOT is_blank),
    filled AS (SELECT *, regexp_full_match(x, {_INTEGER}) AS is_integer FROM cells WHERE x NOTNULL)
    SELECT place::INTEGER AS field_position, field_name,
           CASE WHEN bool_and(is_integer AND try_cast(x AS INTEGER) IS NOT NULL) THEN 'int'
                WHEN bool_and(is_integer AND try_cast(x AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(x, {_NUMBER})) THEN 'double'
                WHEN bool_and(regexp_full_match(x, '\d\d\d\d-\d\d-\d\d')
                              AND try_cast(x AS DATE) IS NOT NULL) THEN 'date'
                WHEN bool_and(lower(x) IN ('true', 'false')) THEN 'boolean'
                ELSE 'string' END AS inferred_type,
           count(x) AS n_values
    FROM headings LEFT JOIN filled USING (place)
    GROUP BY place, field_name"""

CSV_SELECT_FIELDS = (
    f"SELECT line_id, {ANALYSIS_SELECT_LIST} FROM {CHECKED_LINES} WHERE NOT is_blank"
)

CSV_INGEST_VALIDATED = f"""
    SELECT line_id, status, {format_each("if(status = 'ok', {0}, NULL) AS {0}", ANALYSIS_COLUMNS)}
    FROM {CHECKED_LINES}"""

CATALOG_TO_TRAIT_SHARES = trait_shares(f"({CSV_SELECT_FIELDS})")

CATALOG_TO_CLEANING_REPORT = f"""
    WITH records AS ({CSV_SELECT_FIELDS}),
    stages AS (
        SELECT 'raw' AS stage, {ANALYSIS_SELECT_LIST} FROM records
        UNION ALL SELECT 'complete', {ANALYSIS_SELECT_LIST} FROM records WHERE {IS_COMPLETE}
        UNION ALL SELECT DISTINCT 'distinct', {ANALYSIS_SELECT_LIST} FROM records WHERE {IS_COMPLETE})
    SELECT stage, column_name, count(present) AS n_rows,
           count(present) FILTER ({IS_MISSING.format("cell")}) AS n_missing
    FROM (SELECT unnest(['raw', 'complete', 'distinct']) AS stage, column_name
          FROM {column_names(ANALYSIS_COLUMNS)})
    LEFT JOIN {unpivot_as_text("stages", "stage, 1 AS present")} USING (stage, column_name)
    GROUP BY ALL"""

REDUCED_TABLE_EXPORT_RELOAD = "SELECT * EXCLUDE (disease_trait) FROM reduced_features"
