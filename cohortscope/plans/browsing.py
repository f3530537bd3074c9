"""Row-level exam queries: previews, extracts and sorted lists."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.clinical import CLINICAL_COLUMNS, KEY_COL, LABEL_COL, NUMERIC_FEATURES
from cohortscope.operators import selection
from cohortscope.operators.reshape import nan_to_null
from cohortscope.plans.inputs import masked_exams
from cohortscope.sources.tables import read_table


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw exams by key, as a deterministic spot check of a load."""
    exams = read_table(spark, data_dir, "exams")
    return selection.first_rows(exams.select(KEY_COL, *CLINICAL_COLUMNS), KEY_COL)


def filter_positive_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric features of positive exams, excluding cholesterol of 0 (unmeasured)."""
    exams = read_table(spark, data_dir, "exams")
    cases = selection.filter_rows(
        exams, equal={LABEL_COL: 1}, different={"cholesterol": 0}
    )
    return nan_to_null(cases.select(KEY_COL, *NUMERIC_FEATURES))


def present_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per valid reading, so a missing value does not drop the whole exam."""
    return selection.unpivot_non_null_readings(
        masked_exams(spark, data_dir), NUMERIC_FEATURES, keep=[KEY_COL]
    )


def sort_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all exams by descending ST depression (``oldpeak``), with missing values last."""
    exams = read_table(spark, data_dir, "exams").select(KEY_COL, "oldpeak", LABEL_COL)
    numbered = selection.add_row_number(exams, "oldpeak", KEY_COL, descending=True)
    return numbered.select(KEY_COL, "row_no", "oldpeak", LABEL_COL)
