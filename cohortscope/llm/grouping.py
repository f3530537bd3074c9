"""Aggregations, joins, prefix sums and pairwise comparisons for heavily skewed groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cohortscope.functions.values import alias_columns

NUM_SALTS = 4096

# Groups with more members than this are split across tasks even if they would fit in one, using
# blocks of about 3 * sqrt(n) members.
SMALL_GROUP_SIZE = 256


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    salt_by: str,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one partition.

    The aggregates are combined map-side and joined back with a salt derived from ``salt_by``.
    ``df`` is read twice, and its keys must not be null.
    """
    salted_df = _with_salt(df, salt_by)
    groups_df = salted_df.groupBy(*keys).agg(
        *alias_columns(aggregates), F.collect_set("_salt").alias("_salt")
    )
    replicated_df = groups_df.withColumn("_salt", F.explode("_salt"))
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salted by ``salt_by``. Reads ``df`` twice."""
    salted_df = _with_salt(df, salt_by)
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def with_prefix_sums(
    df: DataFrame,
    sums: Mapping[str, Column],
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add exclusive prefix sums within each group, ordered by ``bucket`` and then ``order_by``.

    Each window covers either a single bucket or a group's per-bucket totals. ``df`` is read twice,
    and its keys must not be null.
    """
    bucket_keys = [*keys, "_section"]
    df = df.withColumn("_section", bucket)
    frame = (Window.unboundedPreceding, -1)
    bucket_window = Window.partitionBy(*keys).orderBy("_section").rowsBetween(*frame)
    row_window = Window.partitionBy(*bucket_keys).orderBy(*order_by).rowsBetween(*frame)

    bucket_offsets = {
        name: F.zeroifnull(F.sum(name).over(bucket_window)) for name in sums
    }
    bucket_totals_df = df.groupBy(*bucket_keys).agg(
        *[F.sum(value).alias(name) for name, value in sums.items()]
    )
    local_sums = {
        name: F.zeroifnull(F.sum(value).over(row_window))
        for name, value in sums.items()
    }
    joined_df = df.join(bucket_totals_df.withColumns(bucket_offsets), bucket_keys)
    return joined_df.withColumns(
        {name: F.col(name) + local_sums[name] for name in sums}
    )


def group_into_tiles(
    members: DataFrame,
    payload_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    block_size: int,
    is_core: Column | None = None,
    against_core_only: bool = False,
) -> GroupedData:
    """Split each group's pairwise comparisons into two-block tiles, joined with ``payload_df``.

    The ``size`` column sums to about ``block_size`` per block, so a tile fits in one task
    regardless of group size. Each pair of members is compared in exactly one tile, as its
    ``is_left`` and ``is_right`` rows; both flags are set when a block is compared with itself.
    *Core* members are already known to be in the same cluster, so they are always on the left and
    are never compared with each other.
    """
    members = members.withColumn("_core", F.lit(False) if is_core is None else is_core)
    in_core = F.col("_core")
    n_core_blocks = F.col("_core_blocks")
    n_other_blocks = F.col("_other_blocks")

    def count_blocks(condition: Column) -> Column:
        min_for_size = F.ceil(
            F.sum(F.when(condition, F.col("size")).otherwise(0)) / block_size
        )
        n_members = F.count_if(condition)
        min_for_parallelism = F.when(
            F.count("*") > SMALL_GROUP_SIZE, F.floor(F.sqrt(n_members) / 3)
        )
        return F.least(F.greatest(min_for_size, min_for_parallelism), n_members)

    block_counts = {
        "_core_blocks": count_blocks(in_core),
        "_other_blocks": count_blocks(~in_core),
    }
    counted_df = with_group_aggregates(
        members, keys, {**block_counts, "_members": F.count("*")}, id_col
    )
    has_pairs = (
        (F.col("_members") > 1)
        & (n_other_blocks > 0)
        & ((n_core_blocks > 0) | F.lit(not against_core_only))
    )

    # Core blocks have negative ids.
    id_hash = F.xxhash64(id_col, F.lit("block"))
    block_id = F.when(in_core, -1 - F.pmod(id_hash, n_core_blocks)).otherwise(
        F.pmod(id_hash, n_other_blocks)
    )
    max_partner_id = F.lit(-1) if against_core_only else n_other_blocks - 1
    partner_ids = F.when(in_core, F.sequence(F.lit(0), n_other_blocks - 1)).otherwise(
        F.sequence(-n_core_blocks, max_partner_id)
    )
    assigned_df = counted_df.filter(has_pairs).withColumns(
        {"_own": block_id, "_partner": partner_ids}
    )

    replicated_df = assigned_df.join(payload_df, id_col).withColumn(
        "_partner", F.explode("_partner")
    )
    tile_columns = {
        "left_block": F.least("_own", "_partner"),
        "right_block": F.greatest("_own", "_partner"),
        "is_left": F.col("_own") <= F.col("_partner"),
        "is_right": F.col("_own") >= F.col("_partner"),
    }
    tiled_df = replicated_df.withColumns(tile_columns).drop(
        "_core", "_members", "_own", "_partner", *block_counts
    )
    return tiled_df.groupBy(*keys, "left_block", "right_block")


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)).cast("int")
    )
