"""Handle invalid measurements by median imputation or by masking them to null."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.operators.quantiles import approximate_quantiles, exact_quantiles
from cohortscope.operators.reshape import long_values, nan_to_null, aggregate_per_column

Medians = Mapping[str, float | None]
Rules = Mapping[str, Column]


def sentinel_rules(columns: Sequence[str], sentinel: float = 0) -> dict[str, Column]:
    """Return a predicate per column that matches the "not measured" sentinel value."""
    return {name: F.col(name) == sentinel for name in columns}


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )


def mask_values(df: DataFrame, rules: Rules) -> DataFrame:
    """Null out values that match their column's rule, keeping all rows. Skips absent columns."""
    masked_cols = {
        name: F.when(rule, None).otherwise(F.col(name))
        for name, rule in rules.items()
        if name in df.columns
    }
    return nan_to_null(df).withColumns(masked_cols)


def count_violations(df: DataFrame, rules: Rules, mask_rules: Rules) -> DataFrame:
    """Count rule violations per column, before and after ``mask_values(df, mask_rules)``."""

    def build_violation_aggs(name: str) -> dict[str, Column]:
        is_unmasked = ~mask_rules.get(name, F.lit(False)).eqNullSafe(True)
        return {
            "n_before": F.count_if(rules[name]),
            "n_after": F.count_if(rules[name] & is_unmasked),
        }

    return aggregate_per_column(nan_to_null(df), list(rules), build_violation_aggs)


def compute_medians(
    df: DataFrame,
    columns: Sequence[str],
    sentinel: float = 0,
    rank_error: float | None = None,
) -> DataFrame:
    """Return the ``median_value`` of each ``feature`` over its finite, non-sentinel values.

    The median is exact unless ``rank_error`` is set.
    """
    masked_df = mask_values(df, sentinel_rules(columns, sentinel))
    quantiles = {"median_value": 0.5}
    if rank_error is None:
        return exact_quantiles(
            long_values(masked_df, columns), "value", quantiles, ["feature"]
        )
    return approximate_quantiles(masked_df, columns, quantiles, rank_error).drop(
        "n_values"
    )


def fit_medians(
    df: DataFrame,
    columns: Sequence[str],
    sentinel: float = 0,
    rank_error: float | None = None,
) -> Medians:
    """Return each column's median for imputation, or None if it has no valid values."""
    medians = dict(compute_medians(df, columns, sentinel, rank_error).collect())
    return {name: medians.get(name) for name in columns}


def fill_sentinels(df: DataFrame, medians: Medians, sentinel: float = 0) -> DataFrame:
    """Replace sentinels with fitted medians and cast to double. Missing values are not imputed.

    This is a pure projection, so it also works on streaming DataFrames and unseen data.
    """
    imputed_cols = {
        name: F.when(F.col(name) == sentinel, median).otherwise(
            F.col(name).cast("double")
        )
        for name, median in medians.items()
    }
    return nan_to_null(df).withColumns(imputed_cols)


def impute_medians(
    df: DataFrame, columns: Sequence[str], sentinel: float = 0
) -> DataFrame:
    """Replace sentinels with the exact median of each column's valid values in ``df``."""
    return fill_sentinels(df, fit_medians(df, columns, sentinel), sentinel)
