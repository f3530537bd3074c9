"""Scalar expressions for missing values, labels, percentages, lookups and dates."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def quote_identifier(column: str) -> str:
    """Quote a column name for use in SQL.

    Expressions that are repeated for every column of a wide table are built as SQL strings, which
    takes one JVM call instead of one per operator.
    """
    return "`" + column.replace("`", "``") + "`"


def double_array_sql(values: Iterable[float]) -> str:
    """Format finite numbers as a SQL literal for an array of doubles."""
    return f"array({', '.join(f'{value!r}D' for value in values)})"


def is_finite(column: str) -> Column:
    """Check that a number is finite; null for null input. Spark orders NaN above infinity."""
    return F.expr(f"abs(double({quote_identifier(column)})) < double('infinity')")


def finite(column: str) -> Column:
    """Cast a column to double, keeping its name and replacing NaN and infinity with null."""
    quoted = quote_identifier(column)
    return F.expr(
        f"if(abs(double({quoted})) < double('infinity'), double({quoted}), NULL) AS {quoted}"
    )


def is_binary(column: str) -> Column:
    """Check whether a label or prediction is 0 or 1."""
    return F.col(column).isin(0, 1)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return a percentage rounded half-to-even to two decimals, or null if ``total`` is 0.

    Scaling before dividing keeps ties exact, so 1 out of 32 rounds to 3.12.
    """
    return F.rint(F.try_divide(part * 10_000.0, total)) / 100


def translate(column: str, codes: Mapping[str, int]) -> Column:
    """Look up a string's integer code in a small mapping, returning null if it is unmapped."""
    if not codes:
        return F.lit(None).cast("int")
    mapping = F.map_from_arrays(F.lit(list(codes)), F.lit(list(codes.values())))
    return F.try_element_at(mapping, F.col(column))


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    failures = [F.when(check, None).otherwise(name) for name, check in checks.items()]
    return F.coalesce(*failures, F.lit(None).cast("string"))


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(column)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key and return a list for ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]
