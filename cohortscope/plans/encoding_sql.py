"""DuckDB SQL equivalents of the ``encoding`` queries."""

from cohortscope.clinical import STRING_FEATURES
from cohortscope.plans.inputs_sql import IMPUTED_CTE, unpivot_subquery, encode_subquery

TEXT_COLUMNS_SQL = ", ".join(STRING_FEATURES)

SORTED_CODES_CTE = "sorted_codes AS (SELECT exam_id, {} FROM exams)".format(
    ", ".join(
        f"if({name} IS NULL, -1, dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1)::INT AS {name}"
        for name in STRING_FEATURES
    )
)

DICTIONARY_ENCODE = (
    f"SELECT exam_id, {TEXT_COLUMNS_SQL} FROM {encode_subquery('exams')}"
)

UNMAPPED_CATEGORIES = f"""
SELECT feature, v AS category, count(*) AS n_rows, count(DISTINCT site_id) AS n_sites,
       min(exam_id) AS first_exam_id
FROM {unpivot_subquery("exams", STRING_FEATURES, "VARCHAR")} e
WHERE NOT EXISTS (FROM codebook c WHERE c.feature = e.feature AND c.category = e.v)
GROUP BY feature, v
"""

BINARY_ENCODE = f"""
WITH {SORTED_CODES_CTE}, known AS (
    SELECT exam_id,
           CASE WHEN sex IN ('M', 'Male') THEN 1 WHEN sex IN ('F', 'Female') THEN 0 END AS male,
           CASE WHEN exercise_angina IN ('Y', 'Yes') THEN 1
                WHEN exercise_angina IN ('N', 'No') THEN 0 END AS angina
    FROM exams)
SELECT exam_id,
       if(bool_or(male IS NULL) OVER (), sex, male) AS sex_bin,
       if(bool_or(angina IS NULL) OVER (), exercise_angina, angina) AS exercise_angina_bin
FROM known JOIN sorted_codes USING (exam_id)
"""

CATEGORY_CODES = f"WITH {SORTED_CODES_CTE} SELECT * FROM sorted_codes"

THRESHOLD_FLAGS = f"""
WITH {IMPUTED_CTE}
SELECT exam_id,
       if(cholesterol >= 240, 1, 0) AS cholesterol_high,
       if(resting_bp >= 130, 1, 0) AS resting_bp_high,
       if(age >= 50, 1, 0) AS age_50_plus,
       if(oldpeak >= 1.0, 1, 0) AS oldpeak_high
FROM imputed
"""
