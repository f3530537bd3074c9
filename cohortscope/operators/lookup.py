"""Many-to-one lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from cohortscope.session import truncate_lineage

BROADCAST_BYTES = 64 * 2**20

# A key is hot if it has at least HOT_KEY_MIN_ROWS rows and is in the top MAX_HOT_KEYS by count.
HOT_KEY_MIN_ROWS = 100_000
MAX_HOT_KEYS = 10_000
HOT_KEY_BROADCAST_BYTES = 64 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast limit."""
    return (df.agg(F.sum(_row_bytes(df))).first()[0] or 0) <= BROADCAST_BYTES


def _row_bytes(df: DataFrame) -> Column:
    return sum((_field_bytes(field) for field in df.schema), F.lit(16).cast("long"))


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 8 + F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, ArrayType):
        return 24 + 8 * F.zeroifnull(F.array_size(field.name))
    return F.lit(8)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with one row per key, broadcasting it only if it is small enough.

    Both inputs may be evaluated more than once, so they should be scans or checkpoints.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), "left")
    return skew_aware_join(df, lookup_df, join_keys)


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join using a broadcast join for hot keys (including null) and a shuffle for the rest.

    Lookup rows for hot keys are broadcast in descending order of key frequency, up to the
    ``MAX_HOT_KEYS`` and ``HOT_KEY_BROADCAST_BYTES`` limits.
    """
    key_hash = F.xxhash64(
        *[F.col(key).cast(df.schema[key].dataType) for key in join_keys]
    )
    key_counts_df = df.groupBy(key_hash.alias("_frequent")).count()
    count_desc = F.desc("count")
    top_keys_df = key_counts_df.filter(F.col("count") >= HOT_KEY_MIN_ROWS).orderBy(
        count_desc
    )
    top_keys_df = truncate_lineage(top_keys_df.limit(MAX_HOT_KEYS))

    row_sizes_df = lookup_df.select(
        key_hash.alias("_frequent"), _row_bytes(lookup_df).alias("bytes")
    )
    top_key_sizes_df = row_sizes_df.join(F.broadcast(top_keys_df), "_frequent")
    cumulative_bytes = F.sum("bytes").over(Window.orderBy(count_desc, "_frequent"))
    over_limit_df = top_key_sizes_df.withColumn("spent", cumulative_bytes).filter(
        F.col("spent") > HOT_KEY_BROADCAST_BYTES
    )
    hot_keys_df = F.broadcast(
        truncate_lineage(
            top_keys_df.join(over_limit_df, "_frequent", "anti").drop("count")
        )
    )

    def filter_by_hot_keys(input_df: DataFrame, how: str) -> DataFrame:
        return input_df.join(hot_keys_df, key_hash == F.col("_frequent"), how)

    hot_df = filter_by_hot_keys(df, "semi").join(
        F.broadcast(filter_by_hot_keys(lookup_df, "semi")), list(join_keys), "left"
    )
    cold_df = filter_by_hot_keys(df, "anti").join(
        lookup_df.hint("merge"), list(join_keys), "left"
    )
    return hot_df.unionByName(cold_df)
