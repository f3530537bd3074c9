"""Helpers for reshaping and aggregating many columns in a single scan."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.values import alias_columns, finite, quote_identifier


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, as Spark sorts NaN above all numbers."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.expr(f"nanvl({quote_identifier(name)}, NULL)") for name in float_cols}
    )


def long_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to rows of ``keep``, ``feature`` and ``value``, for finite values only."""
    numeric_df = df.select(*keep, *[finite(name) for name in columns])
    return numeric_df.unpivot(list(keep), list(columns), "feature", "value").filter(
        "value IS NOT NULL"
    )


def long_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to rows of ``keep``, ``feature`` and ``category`` (a nullable string)."""
    string_df = nan_to_null(df).select(
        *keep, *[F.col(name).cast("string") for name in columns]
    )
    return string_df.unpivot(list(keep), list(columns), "feature", "category")


def stack_rows(rows: Sequence[Mapping[str, Column]]) -> Column:
    """Build a generator expression that expands each input row into the given ``rows``."""
    return F.inline(F.array(*[F.struct(*alias_columns(row)) for row in rows]))


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    stats_fn: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column, with its name as ``feature`` and the ``stats_fn`` aggregates."""
    return compute_summary(df, column_summary_expr(columns, stats_fn))


def column_summary_expr(
    columns: Sequence[str], stats_fn: Callable[[str], Mapping[str, Column]]
) -> Column:
    """Build the ``aggregate_per_column`` rows as one array expression that can share a scan."""
    rows = [
        F.struct(F.lit(name).alias("feature"), *alias_columns(stats_fn(name)))
        for name in columns
    ]
    return F.array(*rows)


def compute_summary(df: DataFrame, summary_expr: Column) -> DataFrame:
    """Evaluate a summary expression and explode it into rows.

    Each task shuffles a single row. Every summary row is returned even if the input is empty.
    """
    return df.agg(summary_expr.alias("summary")).select(F.inline("summary"))


def pivot_to_matrix(
    df: DataFrame,
    index_cols: Sequence[str],
    pivot_col: str,
    value_col: str,
    output_names: Mapping,
) -> DataFrame:
    """Pivot a long table with one value per cell into a matrix, with null for missing cells.

    ``output_names`` maps the values of ``pivot_col`` to the output columns, in order. Passing them
    explicitly avoids an extra scan to find the distinct values.
    """
    columns = {
        name: F.max(F.when(F.col(pivot_col) == key, F.col(value_col)))
        for key, name in output_names.items()
    }
    return df.groupBy(*index_cols).agg(*alias_columns(columns))
