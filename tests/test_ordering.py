"""Tests for running totals, lookups and quantiles on single and multiple partitions."""

import math
from itertools import accumulate, groupby

import numpy as np
import pytest
from cohortscope.operators.selection import add_row_number, with_content_key
from cohortscope.session import create_small_dataframe
from tests.support import assert_same_rows, by_key, column


@pytest.mark.parametrize(
    ("descending", "order"), [(True, [4, 2, 3, 6, 1, 5]), (False, [6, 2, 3, 4, 1, 5])]
)
def test_sort_puts_missing_values_last_and_breaks_ties_by_key(spark, descending, order):
    rows = enumerate([math.nan, -0.0, 0.0, 2.0, None, -1.0], 1)
    numbered_df = add_row_number(
        create_small_dataframe(spark, rows, "id int, x double"), "x", "id", descending
    )
    assert column(numbered_df, "id", order="row_no") == order


def test_content_keys_are_unique_and_independent_of_order_and_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr("cohortscope.operators.selection.COPIES_PER_TASK", 4)
    rows = [("a", 1.0)] * 13 + [(None, None)] * 4 + [("b", None), (None, 2.0)]
    keyed_df = with_content_key(
        create_small_dataframe(spark, rows, "s string, x double"), "id"
    )
    reordered_df = create_small_dataframe(
        spark, reversed(rows), "s string, x double"
    ).repartition(5)
    assert sorted(by_key(keyed_df, "id")) == list(range(1, len(rows) + 1))
    assert_same_rows(keyed_df, with_content_key(reordered_df, "id"))
    assert_same_rows(keyed_df.drop("id"), reordered_df)
