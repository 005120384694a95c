"""DuckDB SQL equivalent of the saved CNN's forward pass."""

from traitmill.catalog import FEATURES
from traitmill.queries.inputs_sql import HAS_FEATURES

# Unit -1 in each layer is a constant input of 1, so the bias can be treated as another weight.
CNN_BATCH_SCORING = f"""
    WITH inputs AS (
        SELECT row_id, [{", ".join(FEATURES)}] AS x FROM reduced_features WHERE {HAS_FEATURES}),
    filtered AS (
        SELECT row_id, step, to_unit,
               greatest(sum(weight * if(from_unit = -1, 1, x[step + from_unit + 1])), 0) AS v
        FROM inputs, range(8) AS steps(step), network_weights
        WHERE layer = 'conv' GROUP BY row_id, step, to_unit),
    pooled AS (
        SELECT row_id, 32 * (step // 2) + to_unit AS from_unit, max(v) AS v
        FROM filtered GROUP BY ALL
        UNION ALL SELECT row_id, -1, 1 FROM inputs),
    hidden AS (
        SELECT row_id, to_unit AS from_unit, greatest(sum(weight * v), 0) AS v
        FROM pooled JOIN network_weights USING (from_unit)
        WHERE layer = 'hidden' GROUP BY row_id, to_unit
        UNION ALL SELECT row_id, -1, 1 FROM inputs),
    outputs AS (
        SELECT row_id, sum(weight * v) AS prediction
        FROM hidden JOIN network_weights USING (from_unit) WHERE layer = 'output' GROUP BY row_id)
    SELECT row_id, prediction FROM reduced_features LEFT JOIN outputs USING (row_id)"""
