"""DuckDB SQL equivalents of the deterministic ``modelling`` queries."""

from cohortscope import clinical
from cohortscope.plans.inputs_sql import (
    FEATURE_COLUMNS_SQL,
    IMPUTED_CTE,
    encode_subquery,
)

FIRST_NON_FINITE_CASES = " ".join(
    f"WHEN isfinite({name}::DOUBLE) IS NOT TRUE THEN '{name}'"
    for name in clinical.FEATURES
)

MODEL_INPUT_TABLE = f"""
WITH {IMPUTED_CTE}, checked AS (
    SELECT *, CASE {FIRST_NON_FINITE_CASES}
                   WHEN heart_disease IN (0, 1) IS NOT TRUE THEN 'heart_disease' END AS bad_column
    FROM {encode_subquery("imputed")})
SELECT exam_id, if(bad_column IS NULL, [{FEATURE_COLUMNS_SQL}]::DOUBLE[], NULL) AS features,
       if(bad_column IS NULL, heart_disease, NULL) AS label, bad_column
FROM checked
"""


def _tree_level_ctes(depth: int) -> str:
    """Build the CTEs that split the nodes at ``depth`` and assign their rows to child nodes."""
    return f"""counts_{depth} AS (
    SELECT node_id, place, v, count(*) AS n, sum(label) AS p
    FROM (SELECT node_id, label, generate_subscripts(features, 1) AS place, unnest(features) AS v
          FROM rows_{depth})
    GROUP BY ALL
), sides_{depth} AS (
    SELECT node_id, place, (v + lead(v) OVER up) / 2 AS threshold,
           sum(n) OVER up AS nl, sum(p) OVER up AS pl,
           sum(n) OVER whole - nl AS nr, sum(p) OVER whole - pl AS pr
    FROM counts_{depth}
    WINDOW whole AS (PARTITION BY node_id, place), up AS (PARTITION BY node_id, place ORDER BY v)
), splits_{depth} AS MATERIALIZED (
    SELECT DISTINCT ON (node_id) node_id, place, threshold
    FROM (SELECT *, (2 * pl * (1 - pl / nl) + 2 * pr * (1 - pr / nr)) / (nl + nr) AS gini
          FROM sides_{depth} WHERE nr > 0 AND pl + pr BETWEEN 1 AND nl + nr - 1
          QUALIFY gini <= min(gini) OVER (PARTITION BY node_id) + 1e-12)
    ORDER BY node_id, place, threshold
), rows_{depth + 1} AS MATERIALIZED (
    SELECT 2 * node_id + (features[place] > threshold)::INT AS node_id, {depth + 1} AS depth,
           features, label
    FROM rows_{depth} JOIN splits_{depth} USING (node_id))"""


EXACT_GINI_TREE = f"""
WITH rows_0 AS MATERIALIZED (
    SELECT 1 AS node_id, 0 AS depth, features, label
    FROM ({MODEL_INPUT_TABLE}) WHERE bad_column IS NULL
), {", ".join(_tree_level_ctes(depth) for depth in range(5))}
SELECT node_id, depth, count(*) AS n_rows, sum(label)::BIGINT AS n_positive,
       {list(clinical.FEATURES)}[place] AS feature, threshold
FROM ({" UNION ALL ".join(f"FROM rows_{depth}" for depth in range(6))})
LEFT JOIN ({" UNION ALL ".join(f"FROM splits_{depth}" for depth in range(5))}) USING (node_id)
GROUP BY node_id, depth, place, threshold
"""
