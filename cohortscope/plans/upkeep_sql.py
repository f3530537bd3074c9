"""DuckDB SQL equivalents of the ``upkeep`` jobs, using a brute-force threshold search."""

from cohortscope.clinical import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from cohortscope.plans.association_sql import chi_square_ctes
from cohortscope.plans.evaluation_sql import VALID_SCORES_CTE
from cohortscope.plans.inputs_sql import (
    FEATURE_COLUMNS_SQL,
    LATEST_EXAMS_CTE,
    mask_subquery,
    unpivot_subquery,
)


def _f1_expr(prediction_expr: str) -> str:
    true_positives = f"sum(label * ({prediction_expr})::INT)"
    denominator = f"sum(label + ({prediction_expr})::INT)"
    return f"if(count(label) > 0, coalesce(2 * {true_positives} / nullif({denominator}, 0), 0), NULL)"


FEED_DRIFT_JOB = f"""
WITH {LATEST_EXAMS_CTE}, sides AS (
    SELECT {FEATURE_COLUMNS_SQL}, 0 AS label FROM exams
    UNION ALL
    SELECT {FEATURE_COLUMNS_SQL}, 1 FROM newest ANTI JOIN exams USING (exam_id)
), masked AS {mask_subquery("sides")}, numbers AS (
    SELECT feature, label, if(isfinite(v), v, NULL) AS x,
           min(x) OVER (PARTITION BY feature) AS lo, max(x) OVER (PARTITION BY feature) AS hi
    FROM {unpivot_subquery("masked", NUMERIC_FEATURES)}
), buckets AS (
    SELECT feature, label,
           if(x IS NULL, NULL, len([i FOR i IN range(1, 20) IF i * ((hi - lo) / 20) + lo <= x]))
               ::VARCHAR AS v
    FROM numbers
    UNION ALL
    SELECT feature, label, v FROM {unpivot_subquery("masked", CATEGORICAL_FEATURES, "VARCHAR")}
), seen AS (SELECT *, coalesce('=' || v, 'missing') AS category FROM buckets),
{chi_square_ctes("feature")}, sizes AS (
    SELECT feature, count(*) FILTER (label = 0) AS n_history, count(*) FILTER (label = 1) AS n_new,
           count(*) FILTER (label = 0 AND v IS NULL) AS n_missing_history,
           count(*) FILTER (label = 1 AND v IS NULL) AS n_missing_new
    FROM seen GROUP BY feature)
SELECT sizes.*, dof, chi2, p_value, significance FROM sizes JOIN tests USING (feature)
"""

DECISION_THRESHOLD_JOB = f"""
WITH {VALID_SCORES_CTE}, validation AS (FROM scored WHERE fold IS NOT NULL), by_fold AS (
    SELECT model_tag, threshold, {_f1_expr("score >= threshold")} AS f1
    FROM (SELECT DISTINCT model_tag, score AS threshold FROM validation)
    JOIN validation USING (model_tag)
    GROUP BY model_tag, threshold, fold
), best AS (
    SELECT model_tag, threshold, avg(f1) AS cv_f1 FROM by_fold GROUP BY model_tag, threshold
    QUALIFY cv_f1 >= max(cv_f1) OVER (PARTITION BY model_tag) - 1e-12
), chosen AS (FROM best QUALIFY threshold = max(threshold) OVER (PARTITION BY model_tag))
SELECT model_tag, threshold, cv_f1,
       count(*) FILTER (label = 0 AND score < threshold) AS tn,
       count(*) FILTER (label = 0 AND score >= threshold) AS fp,
       count(*) FILTER (label = 1 AND score < threshold) AS fn,
       count(*) FILTER (label = 1 AND score >= threshold) AS tp,
       {_f1_expr("score >= threshold")} AS test_f1, {_f1_expr("score > 0.5")} AS default_f1
FROM chosen LEFT JOIN (FROM scored WHERE fold IS NULL) USING (model_tag)
GROUP BY model_tag, threshold, cv_f1
"""
