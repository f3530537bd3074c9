"""Correlation queries for the numeric exam features and blood markers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.clinical import NUMERIC_FEATURES
from cohortscope.operators import correlation
from cohortscope.operators.reshape import pivot_to_matrix
from cohortscope.plans.inputs import (
    imputed_exams,
    masked_exams,
    load_panels_and_markers,
)
from cohortscope.session import run_concurrently
from cohortscope.study.analysis import TOP_PAIRS

SPEARMAN_TOLERANCE = 0.02


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the imputed numeric features."""
    pairs = correlation.pearson_pairs(
        imputed_exams(spark, data_dir), NUMERIC_FEATURES, diagonal=True
    )
    return correlation.as_matrix(pairs)


def top_measure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top pairs of imputed numeric features by absolute Pearson correlation."""
    pairs = correlation.pearson_pairs(imputed_exams(spark, data_dir), NUMERIC_FEATURES)
    return correlation.strongest_pairs(pairs, TOP_PAIRS)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman matrix of the numeric features for both imputed and masked exams."""
    loaders_by_policy = {"imputed": imputed_exams, "masked": masked_exams}

    def compute_matrix(policy: str) -> DataFrame:
        exams = loaders_by_policy[policy](spark, data_dir)
        pairs = correlation.spearman_pairs(exams, NUMERIC_FEATURES, diagonal=True)
        return correlation.as_matrix(pairs).select(F.lit(policy).alias("policy"), "*")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, compute_matrix, loaders_by_policy),
    )


def correlation_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson and Spearman matrices of the imputed numeric features in wide format."""
    exams = imputed_exams(spark, data_dir)
    pearson_df = correlation.pearson_pairs(exams, NUMERIC_FEATURES, diagonal=True)
    spearman_df = correlation.spearman_pairs(exams, NUMERIC_FEATURES, diagonal=True)
    combined_df = pearson_df.withColumn("method", F.lit("pearson"))
    combined_df = combined_df.union(spearman_df.withColumn("method", F.lit("spearman")))
    long_df = correlation.as_matrix(combined_df).withColumnRenamed(
        "feature_a", "feature"
    )
    return pivot_to_matrix(
        long_df,
        ["method", "feature"],
        "feature_b",
        "r",
        dict(zip(NUMERIC_FEATURES, NUMERIC_FEATURES)),
    )


def marker_spearman_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Spearman correlation of each marker pair over pairwise-complete rows."""
    return correlation.spearman_pairs(*load_panels_and_markers(spark, data_dir))


def approx_marker_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the Spearman correlation of each marker pair within 0.02, avoiding a sort."""
    panels, markers = load_panels_and_markers(spark, data_dir)
    return correlation.approximate_spearman_pairs(panels, markers, SPEARMAN_TOLERANCE)


def top_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 most strongly correlated marker pairs, to identify redundant markers."""
    pairs = correlation.pearson_pairs(*load_panels_and_markers(spark, data_dir))
    return correlation.strongest_pairs(pairs, TOP_PAIRS)
