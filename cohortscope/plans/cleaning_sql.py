"""DuckDB reference queries for ``cleaning``."""

from cohortscope.clinical import ZERO_AS_MISSING_COLUMNS
from cohortscope.plans.inputs_sql import (
    CLINICAL_COLUMNS_SQL,
    IMPUTED_CTE,
    MASKED_CTE,
    MESSAGES_CTE,
    LATEST_EXAMS_CTE,
    unpivot_subquery,
    filled,
    medians,
)

MASK_INVALID_VALUES = f"""
WITH {MASKED_CTE}
SELECT exam_id, m.resting_bp, m.cholesterol, m.oldpeak,
       if(e.resting_bp = 0, 1, 0) + if(e.cholesterol = 0, 1, 0) + if(e.oldpeak < 0, 1, 0)
           AS n_masked
FROM masked m JOIN exams e USING (exam_id)
"""

SENTINEL_MEDIANS = f"""
SELECT feature, count(nullif(v, 0)) AS n_values, count(*) FILTER (v = 0) AS n_zero,
       count(*) FILTER (v IS NULL) AS n_null, median(nullif(v, 0)) AS median_value
FROM {unpivot_subquery("exams", ZERO_AS_MISSING_COLUMNS)}
GROUP BY feature
"""

IMPUTE_MEDIANS = f"""
WITH {IMPUTED_CTE}
SELECT exam_id, i.resting_bp, i.cholesterol,
       if(e.resting_bp = 0, 1, 0) + if(e.cholesterol = 0, 1, 0) AS n_filled
FROM imputed i JOIN exams e USING (exam_id)
"""

IMPUTE_NEW_EXAMS = f"""
WITH {medians("exams")}, {MESSAGES_CTE}
SELECT message_id, exam_id, resting_bp, cholesterol FROM {filled("messages")}
"""

MERGE_FEED_INTO_EXAMS = f"""
WITH {LATEST_EXAMS_CTE}
SELECT exam_id, site_id, exam_time, {CLINICAL_COLUMNS_SQL},
       if(exam_id IN (SELECT exam_id FROM exams), 'updated', 'inserted') AS origin
FROM newest
UNION ALL
SELECT exam_id, site_id, exam_time, {CLINICAL_COLUMNS_SQL}, 'kept' FROM exams ANTI JOIN newest USING (exam_id)
"""
