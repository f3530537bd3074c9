"""Association between categorical features and the outcome."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.clinical import (
    CATEGORICAL_FEATURES,
    FLAG_THRESHOLDS,
    LABEL_COL,
    TOP_CATEGORICAL_FEATURES,
    SITE_COL,
    STRING_FEATURES,
)
from cohortscope.operators import association
from cohortscope.operators.encoding import add_threshold_flags
from cohortscope.plans.inputs import imputed_exams
from cohortscope.sources.tables import read_table


def counts_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exams by category and outcome for the three most discriminative features."""
    return association.observed_pairs(
        _exam_crosstab(spark, data_dir, TOP_CATEGORICAL_FEATURES)
    )


def contingency_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full contingency table, with expected counts, for each string feature."""
    return association.expected_counts(_exam_crosstab(spark, data_dir, STRING_FEATURES))


def crosstab_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each outcome within every category."""
    return association.row_percentages(
        _exam_crosstab(spark, data_dir, CATEGORICAL_FEATURES)
    )


def category_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disease prevalence for every category of the string features."""
    return association.prevalence(_exam_crosstab(spark, data_dir, STRING_FEATURES))


def chi_square_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of each string feature against the outcome, with significance stars."""
    return association.chi_square(_exam_crosstab(spark, data_dir, STRING_FEATURES))


def screening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each category's prevalence to its feature's chi-square result, using a single scan."""
    crosstab_df = _exam_crosstab(spark, data_dir, STRING_FEATURES)
    chi_square_by_feature = association.chi_square(crosstab_df).drop("n_rows")
    return association.prevalence(crosstab_df).join(
        F.broadcast(chi_square_by_feature), "feature"
    )


def site_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chi-square screening per site, to check that pooled associations hold within sites."""
    exams = read_table(spark, data_dir, "exams").filter(F.isnotnull(SITE_COL))
    crosstab_df = association.crosstab(
        exams, CATEGORICAL_FEATURES, LABEL_COL, by=[SITE_COL]
    )
    return association.chi_square(crosstab_df, by=[SITE_COL])


def flag_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prevalence above and below each clinical threshold, with a chi-square test."""
    flagged = add_threshold_flags(imputed_exams(spark, data_dir), FLAG_THRESHOLDS)
    return association.compare_flags(flagged, list(FLAG_THRESHOLDS), LABEL_COL)


def _exam_crosstab(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return association.crosstab(
        read_table(spark, data_dir, "exams"), columns, LABEL_COL
    )
