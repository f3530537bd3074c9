"""Data profiling queries: completeness, validity and per-column statistics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.clinical import (
    CATEGORICAL_FEATURES,
    CLASS_NAMES,
    CLINICAL_COLUMNS,
    KEY_COL,
    LABEL_COL,
    NUMERIC_FEATURES,
    NUMERIC_CODED_FEATURES,
    SITE_COL,
    STRING_FEATURES,
    ZERO_AS_MISSING_COLUMNS,
    masking_rules,
    validity_rules,
)
from cohortscope.functions.statistics import imbalance_ratio
from cohortscope.operators import cleaning, profiling, summaries
from cohortscope.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
)
from cohortscope.operators.reshape import nan_to_null
from cohortscope.operators.selection import assign_roles
from cohortscope.plans import inputs
from cohortscope.sources.tables import read_table
from cohortscope.sources.workspace import Workspace

QUARTILE_RANK_ERROR = 0.001
MONTH = "exam_month"


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exam rows and clinical columns without reading any column values."""
    return profiling.shape(
        read_table(spark, data_dir, "exams").select(*CLINICAL_COLUMNS)
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exam table's shape and the missing value count of each clinical column."""
    return profiling.count_missing(
        read_table(spark, data_dir, "exams"), CLINICAL_COLUMNS
    )


def zero_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zeros per numeric feature to identify columns that encode missing values as zero."""
    return profiling.count_zeros(read_table(spark, data_dir, "exams"), NUMERIC_FEATURES)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid values before and after masking to show which violations remain."""
    exams_df = read_table(spark, data_dir, "exams")
    return cleaning.count_violations(exams_df, validity_rules(), masking_rules())


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's row count and percentage, and the positive-to-negative ratio."""
    return profiling.class_balance(
        read_table(spark, data_dir, "exams"), LABEL_COL, CLASS_NAMES
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each string feature's categories by count, with their percentage of non-null values."""
    return profiling.rank_categories(
        read_table(spark, data_dir, "exams"), STRING_FEATURES
    )


def value_counts_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per category of each categorical feature, treating null as a category."""
    return profiling.count_categories(
        read_table(spark, data_dir, "exams"), CATEGORICAL_FEATURES
    )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per masked numeric feature."""
    return profiling.describe(inputs.masked_exams(spark, data_dir), NUMERIC_FEATURES)


def describe_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per blood marker."""
    return profiling.describe(*inputs.load_panels_and_markers(spark, data_dir))


def approx_marker_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each blood marker's quartiles to 0.1% rank error in one scan, without sorting."""
    panels_df, marker_cols = inputs.load_panels_and_markers(spark, data_dir)
    return approximate_quantiles(panels_df, marker_cols, QUARTILES, QUARTILE_RANK_ERROR)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify lab columns as numeric or categorical and identify empty or constant columns."""
    panels_df = read_table(spark, data_dir, "lab_panels")
    roles = assign_roles(
        panels_df.schema,
        exclude=[KEY_COL, LABEL_COL],
        categorical=NUMERIC_CODED_FEATURES,
    )
    return profiling.profile_roles(panels_df, roles)


def means_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-class mean of each numeric feature after imputation."""
    return profiling.class_means(
        inputs.imputed_exams(spark, data_dir), NUMERIC_FEATURES, LABEL_COL
    )


def cleaning_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature statistics and label correlation across raw, imputed and masked data."""
    exams_df = read_table(spark, data_dir, "exams")
    rules = masking_rules()
    policies = {
        "raw": lambda df: df,
        "imputed": lambda df: cleaning.impute_medians(df, ZERO_AS_MISSING_COLUMNS),
        "masked": lambda df: cleaning.mask_values(df, rules),
    }
    return profiling.compare_policies(exams_df, policies, list(rules), LABEL_COL)


def site_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incomplete rows, zero and invalid values and class balance by site to trace bad data."""
    exams_df = nan_to_null(read_table(spark, data_dir, "exams"))
    null_count = cleaning.count_true(F.isnull(name) for name in CLINICAL_COLUMNS)
    counts_df = exams_df.groupBy(SITE_COL).agg(
        F.count("*").alias("n_rows"),
        F.count_if(null_count > 0).alias("n_incomplete"),
        F.count_if(F.col("cholesterol") == 0).alias("n_zero_cholesterol"),
        F.count_if(F.col("resting_bp") == 0).alias("n_zero_resting_bp"),
        F.count_if(F.col("oldpeak") < 0).alias("n_negative_oldpeak"),
        imbalance_ratio(LABEL_COL).alias("imbalance_ratio"),
    )
    nonzero_df = exams_df.filter("cholesterol != 0").withColumnRenamed(SITE_COL, "site")
    medians_df = exact_quantiles(
        nonzero_df, "cholesterol", {"cholesterol_median": 0.5}, by=["site"]
    )
    return counts_df.join(
        medians_df, F.col(SITE_COL).eqNullSafe(F.col("site")), "left"
    ).drop("site")


def monthly_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Write a monthly summary of the masked numeric features and return it with cumulative stats.

    If ``months`` is given, read only those months' exams and overwrite only their partitions.
    """
    workspace = Workspace.open(spark, "monthly_summary_refresh", output_dir)
    exams_df = inputs.masked_exams(spark, data_dir)
    summary_df = summaries.summarise_months(
        exams_df, NUMERIC_FEATURES, "exam_time", MONTH
    )
    if months is None:
        workspace.write(
            "monthly_summary", summary_df.repartition(MONTH), partition_by=MONTH
        )
    for month in months or ():
        month_df = summaries.filter_by_month(exams_df, "exam_time", month)
        partition_df = summaries.summarise_months(
            month_df, NUMERIC_FEATURES, "exam_time", MONTH
        ).drop(MONTH)
        workspace.write(f"monthly_summary/{MONTH}={month.replace(day=1)}", partition_df)
    stored_df = workspace.read_or_empty("monthly_summary", summary_df.schema)
    return summaries.add_cumulative_stats(stored_df, MONTH)
