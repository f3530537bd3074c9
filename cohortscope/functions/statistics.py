"""Statistical expressions and aggregates. An undefined result is null, never NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Significance stars and their exclusive p-value upper bounds.
SIGNIFICANCE_LEVELS = {"***": 0.001, "**": 0.01, "*": 0.05}
NOT_SIGNIFICANT = "ns"

# Commons Math ships with Spark, so the tail probability needs no Python worker.
GAMMA_CLASS = "org.apache.commons.math3.special.Gamma"


def has_variance(value: Column) -> Column:
    """Aggregate: check whether there are at least two distinct non-null values."""
    return F.coalesce(F.min(value) < F.max(value), F.lit(False))


def sample_std(value: Column) -> Column:
    """Aggregate: the sample standard deviation, exactly 0 for a constant and null for one value."""
    return F.when(has_variance(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def summary_statistics(value: Column) -> dict[str, Column]:
    """Return count, mean, standard deviation, min and max aggregates over non-null values."""
    return {
        "n_values": F.count(value),
        "mean": F.avg(value),
        "std": sample_std(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
    }


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: Pearson's r, or null if either column is constant.

    Both columns must be null on the same rows. Spark's built-in ``corr`` fails on a constant
    column in ANSI mode.
    """
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clamped_r = F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)
    return F.when(has_variance(x) & has_variance(y) & ~F.isnan(r), clamped_r)


def class_counts(label_col: str) -> list[Column]:
    """Return ``n_negative`` and ``n_positive`` aggregates counting the rows labelled 0 and 1."""
    return [
        F.count_if(F.col(label_col) == 0).alias("n_negative"),
        F.count_if(F.col(label_col) == 1).alias("n_positive"),
    ]


def imbalance_ratio(label_col: str) -> Column:
    """Aggregate: the ratio of positives to negatives, even when positives are the minority."""
    return F.try_divide(
        F.count_if(F.col(label_col) == 1), F.count_if(F.col(label_col) == 0)
    )


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail chi-square p-value, or 1 for zero degrees of freedom."""
    # Spark may evaluate a reflective call eagerly, so its arguments must be valid on every row.
    shape = F.greatest(dof, F.lit(1)) / 2.0
    p_value = F.reflect(
        F.lit(GAMMA_CLASS), F.lit("regularizedGammaQ"), shape, statistic / 2.0
    )
    return F.when(dof > 0, p_value.cast("double")).otherwise(1.0)


def significance_stars(p_value: Column) -> Column:
    """Return the conventional significance stars for an unrounded p-value."""
    cases = [
        F.when(p_value < alpha, stars) for stars, alpha in SIGNIFICANCE_LEVELS.items()
    ]
    return F.coalesce(*cases, F.lit(NOT_SIGNIFICANT))
