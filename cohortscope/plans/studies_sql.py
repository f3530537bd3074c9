"""DuckDB SQL equivalents of the summaries returned by the two ``studies`` analysis jobs."""

from cohortscope.clinical import (
    CATEGORICAL_FEATURES,
    CLINICAL_COLUMNS,
    NUMERIC_FEATURES,
    STRING_FEATURES,
)
from cohortscope.plans.association_sql import observations_cte, chi_square_ctes
from cohortscope.plans.correlation_sql import correlation_subquery
from cohortscope.plans.exports_sql import PARSED_CTE
from cohortscope.plans.inputs_sql import (
    mask_subquery,
    unpivot_subquery,
    filled,
    medians,
)
from cohortscope.plans.profiling_sql import SUMMARY_STATS_SQL

EXAM_ANALYSIS_JOB = f"""
WITH {PARSED_CTE}, {medians("accepted")},
imputed AS MATERIALIZED (SELECT *, row_number() OVER () AS exam_id FROM {filled("accepted")}),
{observations_cte("accepted", STRING_FEATURES)}, {chi_square_ctes("feature")}, gaps AS (
    SELECT feature, count(*) AS n_rows, count(*) - count(v) AS n_missing
    FROM {unpivot_subquery("accepted", CLINICAL_COLUMNS, "VARCHAR")} GROUP BY feature
), zeros AS (
    SELECT feature, count(*) FILTER (v = 0) AS n_zero FROM {unpivot_subquery("accepted", NUMERIC_FEATURES)} GROUP BY 1
), means AS (
    SELECT feature, avg(v) FILTER (heart_disease = 0) AS mean_negative,
           avg(v) FILTER (heart_disease = 1) AS mean_positive
    FROM {unpivot_subquery("imputed", NUMERIC_FEATURES)} GROUP BY feature
), partners AS (
    SELECT DISTINCT ON (feature_a) feature_a AS feature, feature_b AS partner, r AS partner_r
    FROM {correlation_subquery("imputed", NUMERIC_FEATURES)} WHERE feature_a <> feature_b AND r IS NOT NULL
    ORDER BY feature_a, round(abs(r), 9) DESC, feature_b)
SELECT feature, gaps.n_rows, n_missing, n_zero, chi2, dof,
       CASE feature WHEN 'resting_bp' THEN (SELECT resting_bp_fill FROM medians)
                    WHEN 'cholesterol' THEN (SELECT cholesterol_fill FROM medians)
       END AS fill_value,
       mean_negative, mean_positive, partner, partner_r
FROM gaps LEFT JOIN zeros USING (feature) LEFT JOIN tests USING (feature)
LEFT JOIN means USING (feature) LEFT JOIN partners USING (feature)
"""

MASKED_EXPLORATION_JOB = f"""
WITH {PARSED_CTE}, masked AS {mask_subquery("accepted")}
SELECT feature, 'numeric' AS role, count(v) AS n_present, count(*) - count(v) AS n_missing,
       if(feature IN ('age', 'max_hr'), NULL, count(*) FILTER (v < 0)) AS n_invalid, {SUMMARY_STATS_SQL}
FROM {unpivot_subquery("masked", NUMERIC_FEATURES)} GROUP BY feature
UNION ALL BY NAME
SELECT feature, 'categorical' AS role, count(v) AS n_present, count(*) - count(v) AS n_missing
FROM {unpivot_subquery("masked", CATEGORICAL_FEATURES, "VARCHAR")} GROUP BY feature
"""
