"""Exact and approximate quantiles."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.values import finite
from cohortscope.operators.ordering import SlicedRows
from cohortscope.operators.reshape import aggregate_per_column

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def exact_quantiles(
    df: DataFrame, value_col: str, quantiles: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``value_col`` per group, omitting all-null groups."""
    quantile_exprs = [quantile(p).alias(name) for name, p in quantiles.items()]
    return cumulative_value_counts(df, value_col, by).groupBy(*by).agg(*quantile_exprs)


def cumulative_value_counts(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's distinct values with running totals of their ``count`` and ``sum``.

    Spark's ``percentile`` holds all of a group's distinct values in one aggregation buffer. Ranking
    the value counts instead scales to any cardinality.
    """
    non_null = df.dropna(subset=value_col)
    counts = non_null.groupBy(
        *by, F.col(value_col).cast("double").alias("value")
    ).count()
    weights = {"count": F.col("count"), "sum": F.expr("value * count")}
    return SlicedRows.of(counts, [F.asc("value")], by).running_totals(weights)


def quantile(p: float) -> Column:
    """Aggregate ``cumulative_value_counts`` rows to the value at 0-based position ``p * (n - 1)``."""
    position = f"((count_total - 1) * {float(p)}D)"
    lower = f"min(if(count_so_far > floor({position}), value, NULL))"
    upper = f"min(if(count_so_far > ceil({position}), value, NULL))"
    fraction = f"max({position} - floor({position}))"
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
    )


def sketch_accuracy(rank_error: float) -> int:
    """Return the ``percentile_approx`` accuracy that limits the error to half of ``rank_error``."""
    if not 0 < rank_error < 1:
        raise ValueError(f"rank_error must lie between 0 and 1, not {rank_error}")
    return math.ceil(2 / rank_error)


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Count each column's finite values and estimate their quantiles to within ``rank_error``.

    Runs in a single scan, and each task shuffles only a small sketch per column.
    """
    accuracy = sketch_accuracy(rank_error)
    column_stats = aggregate_per_column(
        df,
        columns,
        lambda name: {
            "n_values": F.count(finite(name)),
            "points": F.percentile_approx(
                finite(name), list(quantiles.values()), accuracy
            ),
        },
    )
    quantile_cols = [F.col("points")[i].alias(name) for i, name in enumerate(quantiles)]
    return column_stats.select("feature", "n_values", *quantile_cols)
