"""DuckDB SQL batch equivalents of the final ``monitoring`` output tables."""

from cohortscope.clinical import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from cohortscope.plans.association_sql import observations_cte, chi_square_ctes
from cohortscope.plans.evaluation_sql import (
    ACCURACY_EXPR,
    F1_EXPR,
    VALID_PREDICTIONS_CTE,
)
from cohortscope.plans.exports_sql import PARSED_CTE
from cohortscope.plans.inputs_sql import (
    CLINICAL_COLUMNS_SQL,
    MESSAGES_CTE,
    LATEST_EXAMS_CTE,
    unpivot_subquery,
    encode_subquery,
    filled,
    medians,
)

STREAM_CSV_INGEST = f"""
WITH {PARSED_CTE}
SELECT file_id, site_id, count(line) - count(reason) AS n_accepted, count(reason) AS n_rejected,
       count(*) FILTER (reason IS NULL AND heart_disease = 1) AS n_positive
FROM exam_files LEFT JOIN parsed USING (file_id)
GROUP BY file_id, site_id
"""

STREAM_QUALITY_PROFILE = f"""
WITH {MESSAGES_CTE}
SELECT feature, count(*) AS n_rows, count(*) FILTER (v IS NULL OR isnan(v)) AS n_missing,
       count(*) FILTER (v = 0) AS n_zero, count(*) FILTER (v < 0) AS n_below_zero,
       avg(v) FILTER (isfinite(v)) AS mean, min(v) FILTER (isfinite(v)) AS min_value,
       max(v) FILTER (isfinite(v)) AS max_value
FROM {unpivot_subquery("messages", NUMERIC_FEATURES)}
GROUP BY feature
"""

STREAM_CLEAN_ENCODE = f"""
WITH {medians("exams")}, {MESSAGES_CTE}
SELECT message_id, exam_id, {CLINICAL_COLUMNS_SQL} FROM {encode_subquery(filled("messages"))}
"""

STREAM_DAILY_CLASS_BALANCE = """
SELECT make_timestamp(epoch_us(exam_time))::DATE AS exam_day,
       count(*) FILTER (heart_disease = 1) AS n_positive,
       count(*) FILTER (heart_disease = 0) AS n_negative,
       count(*) - n_positive - n_negative AS n_unlabelled,
       n_positive / nullif(n_negative, 0) AS imbalance_ratio
FROM exams
GROUP BY exam_day
"""

STREAM_LATEST_EXAMS = f"WITH {LATEST_EXAMS_CTE} SELECT exam_id, message_id, site_id, {CLINICAL_COLUMNS_SQL} FROM newest"

STREAM_CHI_SQUARE = f"""
WITH {observations_cte("exams", CATEGORICAL_FEATURES)}, {chi_square_ctes("feature")}
SELECT * EXCLUDE (significance) FROM tests
"""

STREAM_DAILY_SCORECARD = f"""
WITH {VALID_PREDICTIONS_CTE}
SELECT model_tag, make_timestamp(epoch_us(scored_at))::DATE AS score_day,
       count(*) FILTER (label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (label = 1 AND prediction = 1) AS tp,
       {ACCURACY_EXPR} AS accuracy, {F1_EXPR} AS f1
FROM judged WHERE scored_at IS NOT NULL
GROUP BY model_tag, score_day
"""
