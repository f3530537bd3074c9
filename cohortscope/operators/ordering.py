"""Skew-resistant running totals, row numbers and lead values.

A standard window sends a whole group to one task. Here rows are range-partitioned on the group and
sort keys together, so a large group spans many range partitions (*slices*) while small groups share
one. Windows are evaluated within a slice. Only a slice's first and last group can cross a slice
boundary, so the cross-slice corrections need a broadcast of at most two rows per slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortscope.functions.values import alias_columns
from cohortscope.session import truncate_lineage

GROUP = "_group"
SLICE_COL = "_slice"

# ``monotonically_increasing_id`` is the partition ID times this value, plus a 0-based row index.
IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class SlicedRows:
    """Rows range-partitioned into slices. The sort order must have no ties within a group."""

    rows: DataFrame
    order: Sequence[Column]
    n_slices: int

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[Column], by: Sequence[str] = ()
    ) -> "SlicedRows":
        """Range-partition ``df`` and checkpoint it, since the range bounds come from sampling."""
        partitioned = df.repartitionByRange(*by, *order).withColumn(
            SLICE_COL, F.spark_partition_id()
        )
        checkpointed = truncate_lineage(partitioned)
        # Wrapping the group columns in a struct makes joins on them null-safe.
        group_key = F.struct(*by) if by else F.lit(0)
        return cls(
            checkpointed.withColumn(GROUP, group_key),
            order,
            max(checkpointed.rdd.getNumPartitions(), 1),
        )

    def with_neighbours(self, value: Column) -> "SlicedRows":
        """Add ``is_first`` and ``next_value`` (the lead of a non-null ``value``) per group."""
        slice_window = self._inside_slice()
        cross_slice_window = _cross_slice_window()
        is_first_in_slice = F.row_number().over(slice_window) == 1
        rows = self._one_slice_per_task().withColumns(
            {
                "is_first": is_first_in_slice,
                "next_value": F.lead(value).over(slice_window),
            }
        )
        if self.n_slices == 1:
            return replace(self, rows=rows)

        first_rows = self.rows.withColumn("is_first", is_first_in_slice).filter(
            "is_first"
        )
        carry_cols = {
            "_earlier": F.lag(SLICE_COL).over(cross_slice_window),
            "_next": F.lead(value).over(cross_slice_window),
        }
        corrections = {
            "is_first": F.col("is_first") & F.isnull("_earlier"),
            "next_value": F.coalesce("next_value", "_next"),
        }
        return replace(
            self,
            rows=truncate_lineage(
                _apply_slice_corrections(rows, first_rows, carry_cols, corrections)
            ),
        )

    def running_totals(self, weights: Mapping[str, Column]) -> DataFrame:
        """Add ``<name>_so_far`` (inclusive cumulative sum) and ``<name>_total`` for each weight."""
        slice_window = self._inside_slice()
        cross_slice_window = _cross_slice_window()
        cumulative_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        whole_slice = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rows = self._one_slice_per_task().withColumns(
            {
                f"{name}_so_far": F.sum(weight).over(cumulative_window)
                for name, weight in weights.items()
            }
            | {
                f"{name}_total": F.sum(weight).over(whole_slice)
                for name, weight in weights.items()
            }
        )
        if self.n_slices == 1:
            return rows.drop(GROUP, SLICE_COL)

        preceding_slices = cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
        all_slices = cross_slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carry_cols, corrections = {}, {}
        for name in weights:
            carry_cols[f"_{name}_before"] = F.sum(name).over(preceding_slices)
            carry_cols[f"_{name}_overall"] = F.sum(name).over(all_slices)
            corrections[f"{name}_so_far"] = F.zeroifnull(f"_{name}_before") + F.col(
                f"{name}_so_far"
            )
            corrections[f"{name}_total"] = F.coalesce(
                f"_{name}_overall", f"{name}_total"
            )
        subtotals = [F.sum(weight).alias(name) for name, weight in weights.items()]
        per_slice = self.rows.groupBy(GROUP, SLICE_COL).agg(*subtotals)
        return _apply_slice_corrections(rows, per_slice, carry_cols, corrections).drop(
            GROUP, SLICE_COL
        )

    def _inside_slice(self) -> WindowSpec:
        return Window.partitionBy(GROUP, SLICE_COL).orderBy(*self.order)

    def _one_slice_per_task(self) -> DataFrame:
        # AQE coalesces a small input into a single partition, which needs no further shuffle.
        if self.n_slices == 1:
            return self.rows.coalesce(self.n_slices)
        return self.rows.repartitionById(self.n_slices, SLICE_COL)


def running_totals(
    df: DataFrame,
    weights: Sequence[str],
    order: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<weight>_so_far`` and ``<weight>_total`` per group. ``order`` must have no ties."""
    return SlicedRows.of(df, order, by).running_totals(
        {name: F.col(name) for name in weights}
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each group. ``order`` must have no ties."""
    if by:
        numbered = SlicedRows.of(df, order, by).running_totals({"_rows": F.lit(1)})
        return numbered.withColumnRenamed("_rows_so_far", "row_no").drop("_rows_total")

    # Without grouping, a single sort and the row count of each partition are enough.
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    checkpointed = truncate_lineage(
        sorted_df.withColumn("row_no", F.monotonically_increasing_id())
    )
    partition_id = F.expr(f"int(row_no DIV {IDS_PER_PARTITION})")
    partition_sizes = dict(checkpointed.groupBy(partition_id).count().collect())
    sizes_except_last = [
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    ]
    offset = F.lit(list(accumulate(sizes_except_last, initial=1)))[partition_id]
    return checkpointed.withColumn(
        "row_no", offset + F.col("row_no") % IDS_PER_PARTITION
    )


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy(GROUP).orderBy(SLICE_COL)


def _apply_slice_corrections(
    rows: DataFrame,
    per_slice: DataFrame,
    carry_cols: Mapping[str, Column],
    corrections: Mapping[str, Column],
) -> DataFrame:
    """Broadcast-join ``carry_cols`` onto ``rows`` and apply ``corrections``.

    ``carry_cols`` are evaluated on ``per_slice``, which has one row per group and slice.
    """
    spans_slices = (F.count("*").over(Window.partitionBy(GROUP)) > 1).alias(
        "is_divided"
    )
    summary = per_slice.select(
        GROUP, SLICE_COL, spans_slices, *alias_columns(carry_cols)
    )
    boundary_groups = summary.filter("is_divided").drop("is_divided")
    joined = rows.join(F.broadcast(boundary_groups), [GROUP, SLICE_COL], "left")
    return joined.withColumns(dict(corrections)).drop(*carry_cols)
