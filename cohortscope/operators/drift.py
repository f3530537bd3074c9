"""Detect distribution drift between historical and new data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.statistics import NOT_SIGNIFICANT
from cohortscope.functions.values import finite
from cohortscope.operators.association import chi_square
from cohortscope.operators.distributions import with_bin_no
from cohortscope.operators.reshape import long_categories
from cohortscope.session import truncate_lineage, create_small_dataframe

SIDES = ("history", "new")


def bucket_counts(
    history_df: DataFrame,
    new_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    bins: int,
) -> DataFrame:
    """Return ``n_history`` and ``n_new`` for each ``feature`` and non-empty ``bucket``.

    A bucket is a category, or the number of one of ``bins`` equal-width bins spanning the combined
    range from ``low`` to ``high``. Missing and infinite values go to the null bucket.
    """
    columns = [*numeric_cols, *categorical_cols]
    combined_df = history_df.select(*columns, F.lit(False).alias("is_new"))
    combined_df = combined_df.unionByName(
        new_df.select(*columns, F.lit(True).alias("is_new"))
    )

    numeric_df = combined_df.select("is_new", *map(finite, numeric_cols))
    long_df = numeric_df.unpivot("is_new", list(numeric_cols), "feature", "value")
    ranges_df = long_df.groupBy("feature").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    broadcast_ranges_df = F.broadcast(truncate_lineage(ranges_df))
    binned_df = with_bin_no(long_df.join(broadcast_ranges_df, "feature"), bins)
    binned_df = binned_df.withColumn(
        "bucket", F.when(F.isnotnull("value"), F.col("bin_no").cast("string"))
    )

    categorical_df = long_categories(
        combined_df, categorical_cols, ["is_new"]
    ).withColumnRenamed("category", "bucket")
    bucketed_df = binned_df.unionByName(categorical_df, allowMissingColumns=True)
    return bucketed_df.groupBy("feature", "bucket", "low", "high").agg(
        F.count_if(~F.col("is_new")).alias("n_history"),
        F.count_if("is_new").alias("n_new"),
    )


def compare_distributions(counts_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return per-feature row and missing counts, with a chi-square test of history vs. new."""
    is_missing = F.isnull("bucket").cast("long")
    totals_df = counts_df.groupBy("feature").agg(
        *[F.sum(f"n_{side}").alias(f"n_{side}") for side in SIDES],
        *[
            F.sum(is_missing * F.col(f"n_{side}")).alias(f"n_missing_{side}")
            for side in SIDES
        ],
    )
    contingency_df = counts_df.withColumnsRenamed(
        {"n_history": "n_negative", "n_new": "n_positive"}
    )
    features_df = create_small_dataframe(
        counts_df.sparkSession, zip(features), "feature string"
    )
    result_df = features_df.join(totals_df, "feature", "left").join(
        chi_square(contingency_df), "feature", "left"
    )
    return (
        result_df.drop("n_rows")
        .fillna({"p_value": 1.0, "significance": NOT_SIGNIFICANT})
        .fillna(0)
    )
