"""Categorical encoding and threshold flags for the exam features."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.clinical import (
    BINARY_SYNONYMS,
    FLAG_THRESHOLDS,
    KEY_COL,
    SITE_COL,
    STRING_FEATURES,
)
from cohortscope.operators import encoding
from cohortscope.plans.inputs import codebook, imputed_exams
from cohortscope.sources.tables import read_table


def dictionary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the string features using the codebook; unmapped values become null."""
    exams = read_table(spark, data_dir, "exams").select(KEY_COL, *STRING_FEATURES)
    return encoding.encode_categories(exams, codebook(spark, data_dir), STRING_FEATURES)


def unmapped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values missing from the codebook, with their row and site counts."""
    exams = read_table(spark, data_dir, "exams")
    return encoding.find_unmapped_values(
        exams, codebook(spark, data_dir), STRING_FEATURES, KEY_COL, SITE_COL
    )


def binary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode sex and exercise angina as 0/1, or as ordinal codes if a column has other values."""
    exams = read_table(spark, data_dir, "exams").select(KEY_COL, *BINARY_SYNONYMS)
    return encoding.add_binary_columns(exams, BINARY_SYNONYMS).drop(*BINARY_SYNONYMS)


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the string features by sort order, without a codebook; null becomes -1."""
    exams = read_table(spark, data_dir, "exams").select(KEY_COL, *STRING_FEATURES)
    return encoding.ordinal_encode(exams, STRING_FEATURES)


def threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high cholesterol, blood pressure, age and ST depression for each imputed exam."""
    flagged_df = encoding.add_threshold_flags(
        imputed_exams(spark, data_dir), FLAG_THRESHOLDS
    )
    return flagged_df.select(KEY_COL, *FLAG_THRESHOLDS)
