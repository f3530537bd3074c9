"""DuckDB reference queries for ``association``, computed from individual contingency cells."""

from cohortscope.clinical import (
    CATEGORICAL_FEATURES,
    FLAG_THRESHOLDS,
    TOP_CATEGORICAL_FEATURES,
    STRING_FEATURES,
)
from cohortscope.plans.encoding_sql import THRESHOLD_FLAGS
from cohortscope.plans.inputs_sql import unpivot_subquery, percent_expr


def observations_cte(table: str, columns: tuple[str, ...]) -> str:
    """Build the ``seen`` CTE, which pairs each non-null category with its binary label."""
    return f"""seen AS (
    SELECT *, v AS category, heart_disease AS label FROM {unpivot_subquery(table, columns, "VARCHAR")}
    WHERE v IS NOT NULL AND heart_disease IN (0, 1))"""


def chi_square_ctes(keys: str) -> str:
    """Build the ``grid`` (contingency cells) and ``tests`` (chi-square) CTEs, grouped by ``keys``.

    Requires the ``seen`` CTE. The p-value uses the power series of the incomplete gamma function.
    """
    return f"""grid AS (
    SELECT {keys}, category, label, coalesce(n, 0) AS observed,
           across::DOUBLE * down / total AS expected
    FROM (SELECT {keys}, category, count(*) AS across FROM seen GROUP BY ALL)
    JOIN (SELECT {keys}, label, count(*) AS down FROM seen GROUP BY ALL) USING ({keys})
    JOIN (SELECT {keys}, count(*) AS total FROM seen GROUP BY ALL) USING ({keys})
    LEFT JOIN (SELECT {keys}, category, label, count(*) AS n FROM seen GROUP BY ALL)
        USING ({keys}, category, label)
), sums AS (
    SELECT {keys}, sum(observed)::BIGINT AS n_rows,
           (count(DISTINCT category) - 1) * (count(DISTINCT label) - 1) AS dof,
           if(dof = 1, sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected),
              sum(pow(observed - expected, 2) / expected)) AS chi2
    FROM grid GROUP BY {keys}
), tails AS (
    SELECT *, CASE WHEN dof = 0 OR chi2 = 0 THEN 1 WHEN chi2 > 2 * dof + 200 THEN 0
        ELSE greatest(0, 1 - list_sum([
            exp((dof / 2 + i) * ln(chi2 / 2) - chi2 / 2 - lgamma(dof / 2 + i + 1))
            FOR i IN range(dof + 500)])) END AS p
    FROM sums
), tests AS (
    SELECT * EXCLUDE (p), round(p, 4) AS p_value,
           CASE WHEN p < 0.001 THEN '***' WHEN p < 0.01 THEN '**' WHEN p < 0.05 THEN '*'
                ELSE 'ns' END AS significance
    FROM tails)"""


COUNTS_BY_CLASS = f"""
WITH {observations_cte("exams", TOP_CATEGORICAL_FEATURES)}
SELECT feature, category, label, count(*) AS n_rows FROM seen GROUP BY ALL
"""

CONTINGENCY_CELLS = f"WITH {observations_cte('exams', STRING_FEATURES)}, {chi_square_ctes('feature')} FROM grid"

CROSSTAB_PERCENT = f"""
WITH {observations_cte("exams", CATEGORICAL_FEATURES)}
SELECT feature, category, 100 * avg(1 - label) AS pct_negative, 100 * avg(label) AS pct_positive
FROM seen GROUP BY ALL
"""

CATEGORY_PREVALENCE = f"""
WITH {observations_cte("exams", STRING_FEATURES)}
SELECT feature, category, sum(label)::BIGINT AS n_positive, count(*) AS n_rows,
       {percent_expr("n_positive", "n_rows")} AS pct_positive
FROM seen GROUP BY feature, category
"""

CHI_SQUARE_SCREENING = f"WITH {observations_cte('exams', STRING_FEATURES)}, {chi_square_ctes('feature')} FROM tests"

SCREENING_REPORT = f"""
SELECT p.*, dof, chi2, p_value, significance
FROM ({CATEGORY_PREVALENCE}) p JOIN ({CHI_SQUARE_SCREENING}) USING (feature)
"""

SITE_CHI_SQUARE = f"""
WITH located AS (FROM exams WHERE site_id IS NOT NULL),
{observations_cte("located", CATEGORICAL_FEATURES)}, {chi_square_ctes("site_id, feature")}
FROM tests
"""

FLAG_ASSOCIATION = f"""
WITH flags AS (SELECT f.*, heart_disease FROM ({THRESHOLD_FLAGS}) f JOIN exams USING (exam_id)),
{observations_cte("flags", tuple(FLAG_THRESHOLDS))}, {chi_square_ctes("feature")}, sides AS (
    SELECT feature, count(*) FILTER (v = '1') AS n_flagged,
           count(*) FILTER (v = '0') AS n_unflagged,
           100 * avg(label) FILTER (v = '1') AS pct_flagged_positive,
           100 * avg(label) FILTER (v = '0') AS pct_unflagged_positive
    FROM seen GROUP BY feature)
SELECT feature AS flag, sides.* EXCLUDE (feature), chi2, p_value, significance
FROM sides JOIN tests USING (feature)
"""
