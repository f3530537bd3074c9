"""Compute candidate split points for tree learners from the full training set."""

import math
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.operators.ordering import SlicedRows

MAX_BINS = 2**15 - 1


@dataclass(frozen=True)
class Binning:
    """Ascending bin edges for each feature. Each edge is the inclusive lower bound of a bin."""

    edges: list[list[float]]

    @classmethod
    def learn(cls, df: DataFrame, max_bins: int) -> "Binning":
        """Fit exact quantile bins, or one bin per value given at most ``max_bins`` distinct values.

        Edges are midpoints between adjacent values. No sampling is used, so they do not depend on
        how the rows are partitioned.
        """
        if not 2 <= max_bins <= MAX_BINS:
            raise ValueError(f"max_bins must lie between 2 and {MAX_BINS}")
        exploded_df = df.select(F.posexplode("features").alias("feature", "value"))
        sorted_counts = SlicedRows.of(
            exploded_df.groupBy("feature", "value").count(),
            [F.asc("value")],
            ["feature"],
        )
        ranked_df = sorted_counts.running_totals(
            {"rows": F.col("count"), "values": F.lit(1)}
        )
        quantile_bin = F.expr(
            f"(2 * rows_so_far - count) * {max_bins} DIV (2 * rows_total)"
        )
        is_low_cardinality = F.col("values_total") <= max_bins
        bin_index = F.when(is_low_cardinality, F.col("values_so_far")).otherwise(
            quantile_bin
        )
        grouped_by_bin = ranked_df.groupBy("feature", bin_index.alias("bin"))
        bin_ranges = sorted(
            grouped_by_bin.agg(
                F.min("value").alias("low"), F.max("value").alias("high")
            ).collect()
        )
        pairs_by_feature = (
            pairwise(feature_bins)
            for _, feature_bins in groupby(bin_ranges, lambda row: row.feature)
        )
        return cls(
            [
                [_split_midpoint(lower.high, upper.low) for lower, upper in pairs]
                for pairs in pairs_by_feature
            ]
        )

    def apply(self, df: DataFrame, output_col: str = "bins") -> DataFrame:
        """Add the bin indices of ``features`` as a smallint array, or null if it is null."""
        feature_indices = [i for i, edges in enumerate(self.edges) if edges]
        # Adding zero normalizes -0.0 to 0.0, which Bucketizer would treat as different values.
        value_cols = {
            f"_value_{i}": F.get("features", i) + 0.0 for i in feature_indices
        }
        bin_cols = [f"_bin_{i}" for i in feature_indices]
        if feature_indices:
            splits = [[-math.inf, *self.edges[i], math.inf] for i in feature_indices]
            bucketizer = Bucketizer(
                splitsArray=splits, inputCols=list(value_cols), outputCols=bin_cols
            )
            df = bucketizer.transform(df.withColumns(value_cols))

        bins = [
            F.col(f"_bin_{i}") if edges else F.lit(0)
            for i, edges in enumerate(self.edges)
        ]
        n_features = F.array_size("features")
        error_message = F.format_string(
            f"the model takes {len(bins)} features, not %d", n_features
        )
        size_check = F.when(
            (n_features != len(bins)) & F.lit(bool(bins)), F.raise_error(error_message)
        )
        bin_array = size_check.when(
            n_features.isNotNull(), F.array(*bins).cast("array<smallint>")
        )
        return df.withColumn(output_col, bin_array).drop(*value_cols, *bin_cols)


def _split_midpoint(lower: float, upper: float) -> float:
    midpoint = lower / 2 + upper / 2
    return (midpoint if midpoint > lower else upper) + 0.0
