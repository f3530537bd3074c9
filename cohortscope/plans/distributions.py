"""Histograms and density curves of the numeric exam features and blood markers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.clinical import LABEL_COL, TOP_NUMERIC_FEATURES, NUMERIC_FEATURES
from cohortscope.operators.distributions import class_densities, histograms
from cohortscope.plans.inputs import imputed_exams, load_panels_and_markers
from cohortscope.sources.tables import read_table
from cohortscope.study.analysis import DETAIL_BINS, OVERVIEW_BINS

NEGLIGIBLE_DENSITY = 1e-12


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for each imputed numeric feature."""
    return histograms(
        imputed_exams(spark, data_dir), NUMERIC_FEATURES, OVERVIEW_BINS
    ).drop("mean")


def marker_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin equal-width marker histograms, excluding missing values per column."""
    return histograms(*load_panels_and_markers(spark, data_dir), DETAIL_BINS).drop(
        "mean"
    )


def age_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age and a 20-bin age histogram per class, over that class's range."""
    exams = read_table(spark, data_dir, "exams")
    histogram_df = histograms(exams, ["age"], OVERVIEW_BINS, label=LABEL_COL)
    return histogram_df.drop("feature").withColumnRenamed("mean", "mean_age")


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact kernel density curves of max heart rate, ST depression and age per class."""
    curves = class_densities(
        read_table(spark, data_dir, "exams"), TOP_NUMERIC_FEATURES, LABEL_COL
    )
    density = F.col("density")
    return curves.withColumn(
        "density", F.when(density < NEGLIGIBLE_DENSITY, 0).otherwise(density)
    )


def approx_marker_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each marker's density curve per class, within 1% of the curve's peak."""
    return class_densities(
        *load_panels_and_markers(spark, data_dir), LABEL_COL, exact=False
    )
