"""DuckDB SQL equivalents of the ``profiling`` queries."""

from cohortscope.clinical import (
    CATEGORICAL_FEATURES,
    CLINICAL_COLUMNS,
    NUMERIC_FEATURES,
    STRING_FEATURES,
)
from cohortscope.plans.inputs_sql import (
    IMPUTED_CTE,
    MARKER_NAMES,
    MASKED_CTE,
    unpivot_subquery,
    pearson,
    percent_expr,
)

CLEANED_COLUMNS = ("resting_bp", "cholesterol", "oldpeak")

SUMMARY_STATS_SQL = """avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3,
       max(v) AS max_value"""

TABLE_SHAPE = "SELECT count(*) AS n_rows, 12 AS n_columns FROM exams"

MISSING_PROFILE = f"""
SELECT feature, count(*) AS n_rows, 12 AS n_columns,
       count(*) FILTER (v IS NULL OR (feature = 'oldpeak' AND isnan(oldpeak))) AS n_missing,
       {percent_expr("n_missing", "n_rows")} AS pct_missing
FROM {unpivot_subquery("exams", CLINICAL_COLUMNS, "VARCHAR")}
GROUP BY feature
"""

ZERO_PROFILE = f"""
SELECT feature, count(*) FILTER (v = 0) AS n_zero, {percent_expr("n_zero", "count(*)")} AS pct_zero
FROM {unpivot_subquery("exams", NUMERIC_FEATURES)}
GROUP BY feature
"""

RULE_VIOLATIONS = f"""
WITH {MASKED_CTE}, states AS (SELECT *, false AS done FROM exams UNION ALL SELECT *, true FROM masked)
SELECT feature, count(*) FILTER (broken AND NOT done) AS n_before,
       count(*) FILTER (broken AND done) AS n_after
FROM (SELECT *, if(feature = 'oldpeak', v < 0, v <= 0) AS broken FROM {unpivot_subquery("states", CLEANED_COLUMNS)})
GROUP BY feature
"""

CLASS_DISTRIBUTION = f"""
WITH sizes AS (
    SELECT count(*) FILTER (heart_disease = 0) AS neg, count(*) FILTER (heart_disease = 1) AS pos
    FROM exams)
SELECT label, class_name, n_rows, {percent_expr("n_rows", "neg + pos")} AS pct,
       pos / nullif(neg, 0) AS imbalance_ratio
FROM (SELECT *, 0 AS label, 'No Heart Disease (0)' AS class_name, neg AS n_rows FROM sizes
      UNION ALL SELECT *, 1, 'Heart Disease (1)', pos FROM sizes)
"""

VALUE_COUNTS = f"""
SELECT *, {percent_expr("n_rows", "sum(n_rows) OVER (PARTITION BY feature)")} AS pct,
       row_number() OVER (PARTITION BY feature ORDER BY n_rows DESC, category) AS count_rank
FROM (SELECT feature, v AS category, count(*) AS n_rows
      FROM {unpivot_subquery("exams", STRING_FEATURES, "VARCHAR")} WHERE v IS NOT NULL GROUP BY ALL)
"""

VALUE_COUNTS_WITH_NULLS = f"""
SELECT feature, v AS category, count(*) AS n_rows
FROM {unpivot_subquery("exams", CATEGORICAL_FEATURES, "VARCHAR")}
GROUP BY ALL
"""

DESCRIBE_MEASURES = f"""
WITH {MASKED_CTE}
SELECT feature, count(v) AS n_values, {SUMMARY_STATS_SQL}
FROM (SELECT feature, if(isfinite(v), v, NULL) AS v FROM {unpivot_subquery("masked", NUMERIC_FEATURES)})
GROUP BY feature
"""

DESCRIBE_MARKERS = f"""
SELECT feature, count(v) AS n_values, {SUMMARY_STATS_SQL}
FROM (SELECT feature, if(isfinite(v), v, NULL) AS v FROM {unpivot_subquery("lab_panels", MARKER_NAMES)})
GROUP BY feature
"""

COLUMN_ROLES = f"""
SELECT feature, place + 2 AS column_no, 'categorical' AS role, count(v) AS n_present,
       count(DISTINCT v) > 1 AS varies
FROM {unpivot_subquery("lab_panels", ["specimen", "fasting_bs"], "VARCHAR")}
GROUP BY feature, place
UNION ALL
SELECT feature, place + 4, 'numeric', count(v) FILTER (NOT isnan(v)),
       count(DISTINCT v) FILTER (NOT isnan(v)) > 1
FROM {unpivot_subquery("lab_panels", MARKER_NAMES)}
GROUP BY feature, place
"""

MEANS_BY_CLASS = f"""
WITH {IMPUTED_CTE}
SELECT feature, label, count(v) AS n_values, avg(v) AS mean
FROM (SELECT feature, label, if(heart_disease = label AND isfinite(v), v, NULL) AS v
      FROM (SELECT *, unnest([0, 1]) AS label FROM {unpivot_subquery("imputed", NUMERIC_FEATURES)}))
GROUP BY feature, label
"""

CLEANING_POLICY_COMPARISON = f"""
WITH {IMPUTED_CTE}, {MASKED_CTE}, policies AS (
    SELECT *, 'raw' AS policy FROM exams
    UNION ALL SELECT *, 'imputed' FROM imputed
    UNION ALL SELECT *, 'masked' FROM masked
), readings AS (
    SELECT policy, feature, heart_disease, if(isfinite(v), v, NULL) AS v
    FROM {unpivot_subquery("policies", CLEANED_COLUMNS)}
), labelled AS (
    SELECT policy, feature, {pearson("v", "heart_disease")} AS label_r
    FROM readings WHERE v IS NOT NULL AND heart_disease IN (0, 1) GROUP BY policy, feature)
SELECT policy, feature, count(v) AS n_values, avg(v) AS mean, stddev_samp(v) AS std,
       median(v) AS median_value, any_value(label_r) AS label_r
FROM readings LEFT JOIN labelled USING (policy, feature)
GROUP BY policy, feature
"""

SITE_QUALITY_AUDIT = f"""
SELECT site_id, count(*) AS n_rows,
       count(*) FILTER (isnan(oldpeak) OR {" OR ".join(f"{c} IS NULL" for c in CLINICAL_COLUMNS)})
           AS n_incomplete,
       count(*) FILTER (cholesterol = 0) AS n_zero_cholesterol,
       count(*) FILTER (resting_bp = 0) AS n_zero_resting_bp,
       count(*) FILTER (oldpeak < 0) AS n_negative_oldpeak,
       count(*) FILTER (heart_disease = 1) / nullif(count(*) FILTER (heart_disease = 0), 0)
           AS imbalance_ratio,
       median(nullif(cholesterol, 0)::DOUBLE) AS cholesterol_median
FROM exams
GROUP BY site_id
"""

MONTHLY_SUMMARY_REFRESH = f"""
WITH {MASKED_CTE}, readings AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(exam_time)))::DATE AS exam_month, feature, v
    FROM {unpivot_subquery("masked", NUMERIC_FEATURES)} WHERE exam_time IS NOT NULL AND isfinite(v))
SELECT DISTINCT ON (exam_month, feature) exam_month, feature,
       count(v) OVER one AS n_values, avg(v) OVER one AS mean, stddev_samp(v) OVER one AS std,
       min(v) OVER one AS min_value, max(v) OVER one AS max_value,
       count(v) OVER past AS n_to_date, avg(v) OVER past AS mean_to_date,
       stddev_samp(v) OVER past AS std_to_date
FROM readings
WINDOW one AS (PARTITION BY feature, exam_month), past AS (PARTITION BY feature ORDER BY exam_month)
"""
