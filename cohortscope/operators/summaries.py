"""Monthly summary statistics that can be rolled up to any longer period."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.statistics import summary_statistics
from cohortscope.functions.values import alias_columns, utc_day
from cohortscope.operators.reshape import long_values


def filter_by_month(df: DataFrame, time_col: str, month: date) -> DataFrame:
    """Filter to one UTC calendar month, using a range predicate that can be pushed down."""
    start = datetime(month.year, month.month, 1, tzinfo=UTC)
    end = datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=UTC)
    return df.filter((F.col(time_col) >= start) & (F.col(time_col) < end))


def summarise_months(
    df: DataFrame, columns: Sequence[str], time_col: str, month_col: str
) -> DataFrame:
    """Compute count, mean, std, min and max per column and UTC month, skipping null timestamps."""
    with_month = df.dropna(subset=time_col).withColumn(
        month_col, F.trunc(utc_day(time_col), "month")
    )
    long_df = long_values(with_month, columns, keep=[month_col])
    return long_df.groupBy(month_col, "feature").agg(
        *alias_columns(summary_statistics(F.col("value")))
    )


def add_cumulative_stats(summary: DataFrame, month_col: str) -> DataFrame:
    """Add the cumulative count, mean and standard deviation up to and including each month.

    Variances are pooled with the Chan, Golub and LeVeque update, which avoids catastrophic
    cancellation. Each window partition holds only one row per calendar month.
    """
    window = Window.partitionBy("feature").orderBy(month_col)
    count = F.col("n_values")
    mean = F.col("mean")
    total = F.col("n_to_date")
    cumulative = summary.withColumns(
        {
            "n_to_date": F.sum(count).over(window),
            "mean_to_date": F.sum(count * mean).over(window)
            / F.sum(count).over(window),
        }
    )
    delta = F.zeroifnull(mean - F.lag("mean_to_date").over(window))
    m2_increment = (
        F.zeroifnull("std") ** 2 * (count - 1)
        + delta**2 * count * (total - count) / total
    )
    is_constant = F.min("min_value").over(window) == F.max("max_value").over(window)
    m2 = F.when(is_constant, 0.0).otherwise(F.sum("_added").over(window))
    return (
        cumulative.withColumn("_added", m2_increment)
        .withColumn("std_to_date", F.sqrt(F.try_divide(m2, total - 1)))
        .drop("_added")
    )
