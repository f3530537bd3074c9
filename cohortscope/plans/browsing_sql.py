"""DuckDB reference queries for ``browsing``."""

from cohortscope.clinical import NUMERIC_FEATURES
from cohortscope.plans.inputs_sql import (
    CLINICAL_COLUMNS_SQL,
    MASKED_CTE,
    unpivot_subquery,
)

PREVIEW_ROWS = (
    f"SELECT exam_id, {CLINICAL_COLUMNS_SQL} FROM exams ORDER BY exam_id LIMIT 5"
)

FILTER_POSITIVE_CASES = """
SELECT exam_id, age, resting_bp, cholesterol, max_hr, if(isnan(oldpeak), NULL, oldpeak) AS oldpeak
FROM exams
WHERE heart_disease = 1 AND cholesterol IS DISTINCT FROM 0
"""

PRESENT_MEASUREMENTS = f"""
WITH {MASKED_CTE}
SELECT exam_id, feature, v AS reading FROM {unpivot_subquery("masked", NUMERIC_FEATURES)} WHERE v IS NOT NULL
"""

SORT_EXAMS = """
SELECT exam_id, row_number() OVER (ORDER BY oldpeak DESC NULLS LAST, exam_id) AS row_no,
       oldpeak, heart_disease
FROM (SELECT * REPLACE (if(isnan(oldpeak), NULL, oldpeak) AS oldpeak) FROM exams)
"""
