"""Column selection and renaming, and row filtering, ordering and deduplication."""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from cohortscope.operators.ordering import with_row_number, running_totals
from cohortscope.operators.reshape import nan_to_null

COPIES_PER_TASK = 100_000


class ColumnRoles(NamedTuple):
    """Numeric and categorical feature columns, each in schema order."""

    numeric: list[str]
    categorical: list[str]

    def role_of(self, column: str) -> str:
        """Return ``"numeric"`` or ``"categorical"`` for a feature column."""
        return "numeric" if column in self.numeric else "categorical"


def assign_roles(
    schema: StructType, exclude: Sequence[str] = (), categorical: Sequence[str] = ()
) -> ColumnRoles:
    """Classify columns by type. ``categorical`` lists numeric columns to treat as categorical."""
    fields = [field for field in schema if field.name not in exclude]
    numeric = [
        field.name
        for field in fields
        if isinstance(field.dataType, NumericType) and field.name not in categorical
    ]
    return ColumnRoles(
        numeric, [field.name for field in fields if field.name not in numeric]
    )


def columns_of_type(frame: DataFrame, type_name: str) -> list[str]:
    """Return the columns of a given SQL type, such as ``"double"``, in schema order."""
    return [name for name, dtype in frame.dtypes if dtype == type_name]


def trim_column_names(frame: DataFrame) -> DataFrame:
    """Strip whitespace around column names, raising ``ValueError`` if that creates duplicates."""
    names = [name.strip() for name in frame.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"column names collide after trimming: {duplicates}")
    return frame.toDF(*names)


def filter_rows(
    frame: DataFrame,
    equal: Mapping[str, Any] | None = None,
    different: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Filter rows by equality or inequality with literals. Nulls are unequal to every literal."""
    for name, value in (equal or {}).items():
        frame = frame.filter(F.col(name) == value)
    for name, value in (different or {}).items():
        frame = frame.filter(~F.col(name).eqNullSafe(value))
    return frame


def unpivot_non_null_readings(
    frame: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` to rows of ``keep``, ``feature`` and ``reading``, dropping null and NaN."""
    numeric_df = frame.select(*keep, *[F.col(name).cast("double") for name in columns])
    return numeric_df.unpivot(list(keep), list(columns), "feature", "reading").dropna(
        subset="reading"
    )


def first_rows(frame: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the lowest keys. Unlike a bare limit, this is deterministic."""
    return frame.orderBy(key).limit(n)


def top_rows(
    frame: DataFrame, order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows by ``order``, with a 1-based ``rank_col`` as the first column."""
    top_df = frame.orderBy(*order).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*"
    )


def add_row_number(
    frame: DataFrame, column: str, key: str, descending: bool = False
) -> DataFrame:
    """Add ``row_no`` ordered by ``column``, with missing values last and ties broken by ``key``."""
    sort_fn = F.desc_nulls_last if descending else F.asc_nulls_last
    return with_row_number(nan_to_null(frame), [sort_fn(column), F.asc(key)])


def newest_per_key(frame: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the highest ``version``, with map-side partial aggregation."""
    non_key_cols = [name for name in frame.columns if name != key]
    latest = F.max_by(F.struct(*non_key_cols), F.struct(*version)).alias("newest")
    return frame.groupBy(key).agg(latest).select(key, "newest.*")


def with_content_key(frame: DataFrame, key: str) -> DataFrame:
    """Add a unique surrogate key that does not depend on row order or file layout.

    Rows are numbered by sorting on all columns. Duplicates are shuffled as one row with a count,
    then exploded again in bounded chunks, so a heavily duplicated row does not cause task skew.
    """
    columns = frame.columns
    distinct_counts = frame.groupBy(*columns).agg(F.count("*").alias("_copies"))
    cumulative_counts = running_totals(
        distinct_counts, ["_copies"], [F.asc(name) for name in columns]
    )
    last_key = F.col("_copies_so_far")
    chunk_starts = F.sequence(
        last_key - F.col("_copies") + 1, last_key, F.lit(COPIES_PER_TASK).cast("long")
    )
    chunks = cumulative_counts.withColumn(
        "_start", F.explode(chunk_starts)
    ).repartition("_start")
    keys = F.sequence(
        "_start", F.least(last_key, F.col("_start") + (COPIES_PER_TASK - 1))
    )
    return chunks.select(F.explode(keys).alias(key), *columns)
