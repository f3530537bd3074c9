"""DuckDB SQL equivalents of the ``exports`` queries."""

from cohortscope.clinical import CLINICAL_COLUMNS, STRING_FEATURES
from cohortscope.plans.inputs_sql import CLINICAL_COLUMNS_SQL, filled, medians

NULL_TOKENS_SQL = "('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None')"
FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
INTEGER_PATTERN = "-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
NUMERIC_COLUMNS = [name for name in CLINICAL_COLUMNS if name not in STRING_FEATURES]


def _fields(line_expr: str) -> str:
    return f"""[
        if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(',' || {line_expr}, ',(("[^"]*"?|[^",])*)', 1)]"""


def _raw_field_expr(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _typed_field_expr(name: str) -> str:
    if name in STRING_FEATURES:
        return f"if({_raw_field_expr(name)} IN {NULL_TOKENS_SQL}, NULL, {_raw_field_expr(name)}) AS {name}"
    pattern, sql_type = (
        (DECIMAL_PATTERN, "DOUBLE") if name == "oldpeak" else (INTEGER_PATTERN, "INT")
    )
    cast_expr = f"try_cast({_raw_field_expr(name)} AS {sql_type})"
    is_valid_expr = f"regexp_full_match({_raw_field_expr(name)}, '{pattern}') AND isfinite({cast_expr}::DOUBLE)"
    return f"if({is_valid_expr}, {cast_expr}, NULL) AS {name}"


FIRST_UNPARSABLE_CASES = " ".join(
    f"WHEN {name} IS NULL AND {_raw_field_expr(name)} NOT IN {NULL_TOKENS_SQL} THEN '{name}'"
    for name in NUMERIC_COLUMNS
)

LINES_CTE = rf"""split AS (
    SELECT file_id,
           regexp_split_to_array(regexp_replace(coalesce(body, ''), '^\x{{FEFF}}', ''), '\r?\n')
               AS rows
    FROM exam_files
), files AS (
    SELECT file_id, if(rows[1] = '', [], {_fields("rows[1]")}) AS written,
           [trim(n, ' ' || chr(9)) FOR n IN written] AS names,
           [l FOR l IN rows IF l <> '' AND l <> rows[1]] AS lines,
           len([c FOR c IN {list(CLINICAL_COLUMNS)} IF NOT list_contains(names, c)]) AS n_absent,
           len(list_distinct(names)) < len(names) AS collides
    FROM split
), lines AS (
    SELECT *, {_fields("line")} AS fields,
           regexp_full_match(line, '{FIELD_PATTERN}(,{FIELD_PATTERN})*') AND len(fields) = len(names) AS sound
    FROM (SELECT file_id, names, n_absent, collides, unnest(lines) AS line FROM files))"""

PARSED_CTE = f"""{LINES_CTE}, parsed AS (
    SELECT *, CASE {FIRST_UNPARSABLE_CASES} END AS unreadable,
           CASE WHEN collides OR n_absent > 0 THEN 'header' WHEN NOT sound THEN 'shape'
                WHEN unreadable IS NOT NULL THEN 'number' END AS reason
    FROM (SELECT *, {", ".join(_typed_field_expr(name) for name in CLINICAL_COLUMNS)} FROM lines)
), accepted AS MATERIALIZED (SELECT file_id, {CLINICAL_COLUMNS_SQL} FROM parsed WHERE reason IS NULL)"""

CSV_READ_TYPED = f"WITH {PARSED_CTE} FROM accepted"

CSV_REJECTED_LINES = f"""
WITH {PARSED_CTE}
SELECT file_id, line, reason, if(reason = 'number', unreadable, NULL) AS bad_column
FROM parsed WHERE reason IS NOT NULL
"""

CSV_HEADER_CHECK = f"""
WITH {LINES_CTE}
SELECT file_id,
       CASE WHEN len(names) = 0 THEN 'empty' WHEN collides THEN 'colliding'
            WHEN n_absent > 0 THEN 'absent' ELSE 'ok' END AS status,
       len(names)::INT AS n_columns,
       len([n FOR n IN written IF n <> trim(n, ' ' || chr(9))])::INT AS n_padded,
       n_absent::INT AS n_absent,
       len([n FOR n IN list_distinct(names) IF len([m FOR m IN names IF m = n]) > 1])::INT
           AS n_colliding,
       len(lines) AS n_lines
FROM files
"""

CSV_INFER_SCHEMA = f"""
WITH {LINES_CTE}, heads AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM files
), entries AS (
    SELECT h.*, fields[column_no] AS f
    FROM heads h LEFT JOIN (FROM lines WHERE sound) USING (file_id)
), types AS (
    SELECT file_id, column_no, column_name,
           count(*) FILTER (f NOT IN {NULL_TOKENS_SQL}) AS n_present,
           count(*) FILTER (f IN {NULL_TOKENS_SQL}) AS n_missing,
           CASE WHEN n_present = 0 THEN 'double'
                WHEN bool_and(f IN {NULL_TOKENS_SQL} OR regexp_full_match(f, '{INTEGER_PATTERN}'))
                    THEN 'integer'
                WHEN bool_and(f IN {NULL_TOKENS_SQL} OR regexp_full_match(f, '{DECIMAL_PATTERN}'))
                    THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM entries GROUP BY file_id, column_no, column_name)
SELECT file_id, column_no, column_name, inferred_type,
       CASE WHEN column_name = 'heart_disease' THEN 'label'
            WHEN column_name = 'fasting_bs' OR inferred_type = 'string' THEN 'categorical'
            ELSE 'numeric' END AS role,
       n_present, n_missing
FROM types
"""

CSV_ROUND_TRIP = f"""
SELECT * REPLACE (
    if(isnan(oldpeak), NULL, oldpeak) AS oldpeak,
    {", ".join(f"if({name} IN {NULL_TOKENS_SQL}, NULL, {name}) AS {name}" for name in STRING_FEATURES)})
FROM (SELECT exam_id, {CLINICAL_COLUMNS_SQL} FROM exams)
"""

CLEAN_CSV_JOB = f"WITH {PARSED_CTE}, {medians('accepted')} SELECT {CLINICAL_COLUMNS_SQL} FROM {filled('accepted')}"
