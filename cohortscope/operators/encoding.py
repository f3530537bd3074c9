"""Encode categorical values and measurements as numeric features.

A *dictionary* is a DataFrame of ``feature``, ``category`` and ``code``, with one row per feature
and category. Strings are always matched exactly.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.values import translate
from cohortscope.operators.lookup import fits_broadcast, skew_aware_join
from cohortscope.operators.ordering import with_row_number
from cohortscope.operators.reshape import long_categories, nan_to_null
from cohortscope.session import truncate_lineage

# Lookups in a Spark map literal are linear scans, so a join is faster for larger dictionaries.
MAX_INLINE_ENTRIES = 256
MISSING_CODE = -1


def encode_categories(
    df: DataFrame, dictionary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace each column with its dictionary code. Null and unmapped values become null."""
    entries_df = dictionary_df.filter(F.col("feature").isin(*columns))
    head = entries_df.take(MAX_INLINE_ENTRIES + 1)
    if len(head) <= MAX_INLINE_ENTRIES:
        codes = {name: {} for name in columns}
        for entry in head:
            codes[entry.feature][entry.category] = entry.code
        return df.withColumns({name: translate(name, codes[name]) for name in columns})
    return _encode_by_joins(df, truncate_lineage(entries_df), columns)


def _encode_by_joins(
    df: DataFrame, dictionary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    encoded_df, is_shuffled = df, False
    for name in columns:
        entries_df = dictionary_df.filter(F.col("feature") == name)
        lookup_df = entries_df.select(
            F.col("category").alias(name), F.col("code").alias("_code")
        )
        if fits_broadcast(lookup_df):
            joined_df = encoded_df.join(F.broadcast(lookup_df), name, "left")
        else:
            # The skew-aware join rescans its input, so checkpoint to avoid redoing an earlier one.
            input_df = truncate_lineage(encoded_df) if is_shuffled else encoded_df
            joined_df = skew_aware_join(input_df, lookup_df, [name])
            is_shuffled = True
        encoded_df = joined_df.withColumn(name, F.col("_code")).select(*df.columns)
    return encoded_df


def build_sorted_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a dictionary that numbers each column's distinct values from 0 in code-point order."""
    categories_df = long_categories(df, columns).dropna(subset="category").distinct()
    ranked_df = with_row_number(categories_df, [F.asc("category")], by=["feature"])
    return ranked_df.select(
        "feature", "category", (F.col("row_no") - 1).cast("int").alias("code")
    )


def ordinal_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode each value as its index in the column's sorted distinct values, and null as -1."""
    if not columns:
        return df
    encoded_df = encode_categories(df, build_sorted_dictionary(df, columns), columns)
    return encoded_df.fillna(MISSING_CODE, subset=list(columns))


def add_binary_columns(
    df: DataFrame, synonyms: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Add ``<column>_bin`` by mapping each column's known values through ``synonyms``.

    A column containing any null or unmapped value is treated as non-binary, and the whole column
    falls back to ordinal encoding.
    """
    codes = {name: translate(name, mapping) for name, mapping in synonyms.items()}
    unmapped_flags_df = df.agg(
        *[F.bool_or(code.isNull()).alias(name) for name, code in codes.items()]
    )
    non_binary_cols = [
        name
        for name, has_unmapped in unmapped_flags_df.first().asDict().items()
        if has_unmapped
    ]
    encoded_df = df.withColumns(
        {
            f"{name}_bin": F.col(name) if name in non_binary_cols else code
            for name, code in codes.items()
        }
    )
    return ordinal_encode(encoded_df, [f"{name}_bin" for name in non_binary_cols])


def add_threshold_flags(
    df: DataFrame, thresholds: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Add a 0/1 column per ``flag: (column, min_value)`` entry. Missing values yield 0."""
    flags = {
        flag: F.when(F.col(column) >= min_value, 1).otherwise(0)
        for flag, (column, min_value) in thresholds.items()
    }
    return nan_to_null(df).withColumns(flags)


def find_unmapped_values(
    df: DataFrame,
    dictionary_df: DataFrame,
    columns: Sequence[str],
    key: str,
    site_col: str,
) -> DataFrame:
    """Return each unmapped value, including null, with its row count, site count and lowest key."""
    observed_df = (
        long_categories(df, columns, keep=[key, site_col])
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(site_col).alias("n_sites"),
            F.min(key).alias(f"first_{key}"),
        )
    )
    return observed_df.join(dictionary_df, ["feature", "category"], "left_anti")
