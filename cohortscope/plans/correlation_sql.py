"""DuckDB SQL equivalents of the ``correlation`` queries, with ranks computed per column pair."""

from cohortscope.clinical import NUMERIC_FEATURES
from cohortscope.plans.inputs_sql import (
    IMPUTED_CTE,
    MARKER_NAMES,
    MASKED_CTE,
    unpivot_subquery,
    pearson,
)


def _column_pairs_subquery(table: str, columns: tuple[str, ...] | list[str]) -> str:
    return f"""(
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.place < b.place AS in_order,
           if(isfinite(a.v) AND isfinite(b.v), a.v, NULL) AS x,
           if(isfinite(a.v) AND isfinite(b.v), b.v, NULL) AS y
    FROM {unpivot_subquery(table, columns)} a JOIN {unpivot_subquery(table, columns)} b USING (exam_id))"""


def _average_rank(column: str) -> str:
    return f"""if({column} IS NULL, NULL,
        rank() OVER (PARTITION BY feature_a, feature_b ORDER BY {column} NULLS LAST)
        + (count(*) OVER (PARTITION BY feature_a, feature_b, {column}) - 1) / 2) AS {column}"""


def correlation_subquery(
    table: str, columns: tuple[str, ...] | list[str], ranked: bool = False
) -> str:
    """Build a subquery with the correlation ``r`` of every ordered column pair.

    Uses Spearman if ``ranked``, otherwise Pearson. ``in_order`` marks the upper triangle.
    """
    pairs_sql = _column_pairs_subquery(table, columns)
    if ranked:
        pairs_sql = f"(SELECT * REPLACE ({_average_rank('x')}, {_average_rank('y')}) FROM {pairs_sql})"
    return f"""(
    SELECT feature_a, feature_b, in_order, count(x) AS n_pairs, {pearson("x", "y")} AS r
    FROM {pairs_sql} GROUP BY feature_a, feature_b, in_order)"""


def top_pairs_query(correlations_sql: str) -> str:
    """Build a query selecting the top 12 pairs of a correlation subquery by absolute ``r``."""
    return f"""
SELECT row_number() OVER (ORDER BY round(abs(r), 9) DESC, feature_a, feature_b)::INT AS pair_rank,
       feature_a, feature_b, r, abs(r) AS abs_r
FROM {correlations_sql} WHERE in_order AND r IS NOT NULL
QUALIFY pair_rank <= 12
"""


PEARSON_MATRIX = f"""
WITH {IMPUTED_CTE}
SELECT feature_a, feature_b, n_pairs, r FROM {correlation_subquery("imputed", NUMERIC_FEATURES)}
"""

SPEARMAN_MATRIX = f"""
WITH {IMPUTED_CTE}, {MASKED_CTE}
SELECT 'imputed' AS policy, feature_a, feature_b, n_pairs, r AS rho
FROM {correlation_subquery("imputed", NUMERIC_FEATURES, ranked=True)}
UNION ALL
SELECT 'masked', feature_a, feature_b, n_pairs, r
FROM {correlation_subquery("masked", NUMERIC_FEATURES, ranked=True)}
"""

CORRELATION_MATRIX_WIDE = f"""
WITH {IMPUTED_CTE}, pairs AS (
    SELECT 'pearson' AS method, * FROM {correlation_subquery("imputed", NUMERIC_FEATURES)}
    UNION ALL
    SELECT 'spearman', * FROM {correlation_subquery("imputed", NUMERIC_FEATURES, ranked=True)})
SELECT method, feature_a AS feature,
       {", ".join(f"max(r) FILTER (feature_b = '{name}') AS {name}" for name in NUMERIC_FEATURES)}
FROM pairs GROUP BY method, feature_a
"""

MARKER_SPEARMAN_PAIRS = f"""
SELECT feature_a, feature_b, n_pairs, r AS rho
FROM {correlation_subquery("lab_panels", MARKER_NAMES, ranked=True)} WHERE in_order
"""

TOP_CORRELATED_PAIRS = top_pairs_query(correlation_subquery("lab_panels", MARKER_NAMES))

TOP_MEASURE_PAIRS = f"WITH {IMPUTED_CTE} {top_pairs_query(correlation_subquery('imputed', NUMERIC_FEATURES))}"
