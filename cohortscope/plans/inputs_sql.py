"""Shared DuckDB SQL fragments (mostly CTEs) used by the SQL versions of the queries."""

from cohortscope import clinical

CLINICAL_COLUMNS_SQL = ", ".join(clinical.CLINICAL_COLUMNS)
FEATURE_COLUMNS_SQL = ", ".join(clinical.FEATURES)
MEASURE_COLUMNS_SQL = ", ".join(clinical.NUMERIC_FEATURES)

MARKER_NAMES = (
    "glucose hdl ldl triglycerides creatinine urea sodium potassium hemoglobin hematocrit "
    "platelets white_cells albumin crp troponin bnp dilution fibrinogen"
).split()


def unpivot_subquery(
    table: str, columns: tuple[str, ...] | list[str], sql_type: str = "DOUBLE"
) -> str:
    """Build a subquery unpivoting ``columns`` to ``feature``, ``place`` (index), ``v`` (value)."""
    selects = [
        f"SELECT *, '{name}' AS feature, {index} AS place, {name}::{sql_type} AS v FROM {table}"
        for index, name in enumerate(columns)
    ]
    return f"({' UNION ALL '.join(selects)})"


def percent_expr(numerator: str, denominator: str) -> str:
    """Build a percentage expression rounded half-to-even to two decimal places."""
    return (
        f"round_even(({numerator})::DOUBLE * 10000 / nullif({denominator}, 0), 0) / 100"
    )


def medians(table: str) -> str:
    """Build the ``medians`` CTE with the imputation values computed from ``table``."""
    return f"""medians AS (
    SELECT median(nullif(resting_bp, 0)::DOUBLE) AS resting_bp_fill,
           median(nullif(cholesterol, 0)::DOUBLE) AS cholesterol_fill
    FROM {table})"""


def filled(table: str) -> str:
    """Build a subquery that imputes zero placeholders in ``table`` from the ``medians`` CTE."""
    return f"""(
    SELECT * REPLACE (
        if(resting_bp = 0, (SELECT resting_bp_fill FROM medians), resting_bp) AS resting_bp,
        if(cholesterol = 0, (SELECT cholesterol_fill FROM medians), cholesterol) AS cholesterol,
        if(isnan(oldpeak), NULL, oldpeak) AS oldpeak)
    FROM {table})"""


def mask_subquery(table: str) -> str:
    """Build a subquery that sets invalid measurements in ``table`` to null."""
    return f"""(
    SELECT * REPLACE (
        nullif(resting_bp, 0) AS resting_bp,
        nullif(cholesterol, 0) AS cholesterol,
        if(oldpeak < 0 OR isnan(oldpeak), NULL, oldpeak) AS oldpeak)
    FROM {table})"""


def encode_subquery(table: str) -> str:
    """Build a subquery that encodes the string features of ``table`` using the codebook."""
    code_exprs = [
        f"(SELECT code FROM codebook WHERE feature = '{name}' AND category = t.{name}) AS {name}"
        for name in clinical.STRING_FEATURES
    ]
    return f"(SELECT * REPLACE ({', '.join(code_exprs)}) FROM {table} t)"


def pearson(x: str, y: str) -> str:
    """Build a Pearson aggregate of two columns with no missing values; null if one is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


IMPUTED_CTE = f"{medians('exams')}, imputed AS {filled('exams')}"
MASKED_CTE = f"masked AS {mask_subquery('exams')}"
MARKERS_CTE = f"markers AS (SELECT * FROM {unpivot_subquery('lab_panels', MARKER_NAMES)} WHERE isfinite(v))"
MESSAGES_CTE = "messages AS (SELECT DISTINCT * FROM exam_feed)"

LATEST_EXAMS_CTE = """newest AS (
    SELECT * FROM exam_feed
    QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY sent_at DESC, message_id DESC) = 1)"""
