"""Test selection, cleaning, encoding and profiling on small, hand-verifiable tables."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortscope import clinical
from cohortscope.operators import cleaning, encoding, selection
from cohortscope.plans.profiling import monthly_summary_refresh
from cohortscope.session import create_small_dataframe
from tests.support import assert_same_rows, column


def values(spark, data_type, *items):
    return create_small_dataframe(spark, enumerate(items), f"id int, x {data_type}")


def test_trims_column_names_and_rejects_collisions(spark):
    df = spark.range(1).select(F.lit(1).alias(" a\t"), F.lit(2).alias("b "))
    assert selection.trim_column_names(df).columns == ["a", "b"]
    with pytest.raises(ValueError, match="collide"):
        selection.trim_column_names(df.toDF("a ", " a"))


def test_assigns_column_roles_from_types_and_overrides(ten_exams):
    roles = selection.assign_roles(
        ten_exams.schema, ["exam_id", "heart_disease"], ["fasting_bs"]
    )
    assert roles.numeric == list(clinical.NUMERIC_FEATURES)
    assert set(roles.categorical) == set(clinical.CATEGORICAL_FEATURES)


def test_filter_rows_uses_null_safe_comparison(spark):
    df = values(spark, "int", 0, None, 5)
    assert column(selection.filter_rows(df, different={"x": 0}), "x", "id") == [None, 5]
    assert column(selection.filter_rows(df, equal={"x": 0}), "x", "id") == [0]


def test_medians_exclude_sentinel_values(ten_exams):
    medians = cleaning.fit_medians(ten_exams, clinical.ZERO_AS_MISSING_COLUMNS)
    assert medians == {"resting_bp": 136, "cholesterol": 241.5}


@pytest.mark.parametrize(
    ("given", "filled"),
    [
        ([0, 1, 2, 5, 8, None], [3.5, 1, 2, 5, 8, None]),
        ([0, 0, None], [None, None, None]),
    ],
)
def test_imputes_only_sentinel_values(spark, given, filled):
    assert (
        column(cleaning.impute_medians(values(spark, "int", *given), ["x"]), "x", "id")
        == filled
    )


def test_masking_skips_missing_columns_and_is_idempotent(ten_exams):
    masked_df = cleaning.mask_values(
        ten_exams.drop("resting_bp"), clinical.masking_rules()
    )
    assert "resting_bp" not in masked_df.columns
    assert_same_rows(
        cleaning.mask_values(masked_df, clinical.masking_rules()), masked_df
    )


@pytest.mark.parametrize(
    ("given", "codes"),
    [
        (["Male", "F", "M"], [1, 0, 1]),
        (["M", "F", "X"], [1, 0, 2]),
        (["Male", "M", None], [1, 0, -1]),
    ],
)
def test_binary_encoding_falls_back_to_ordinal_on_unknown_value(spark, given, codes):
    synonyms = {"x": clinical.BINARY_SYNONYMS["sex"]}
    encoded_df = encoding.add_binary_columns(values(spark, "string", *given), synonyms)
    assert column(encoded_df, "x_bin", "id") == codes


@pytest.mark.parametrize(
    ("given", "codes"),
    [
        (["b", None, "a"], [1, -1, 0]),
        ([None], [-1]),
        # UTF-16 order would put the emoji before the full-width letter.
        (["\U0001f4c9", "\uff2e", "", "Z", "a"], [4, 3, 0, 1, 2]),
    ],
)
def test_ordinal_encoding_sorts_by_code_point(spark, given, codes):
    encoded_df = encoding.ordinal_encode(values(spark, "string", *given), ["x"])
    assert column(encoded_df, "x", "id") == codes


def test_ordinal_encoding_handles_cardinality_above_inline_limit(spark):
    categories = [f"remark {i:04}" for i in range(2 * encoding.MAX_INLINE_ENTRIES)]
    encoded_df = encoding.ordinal_encode(values(spark, "string", *categories), ["x"])
    assert column(encoded_df, "x", "id") == list(range(len(categories)))


def test_threshold_flags_are_zero_for_null_and_nan(spark):
    df = values(spark, "double", None, math.nan, 0.9, 1.0, math.inf)
    flagged_df = encoding.add_threshold_flags(df, {"high": ("x", 1.0)})
    assert column(flagged_df, "high", "id") == [0, 0, 0, 1, 1]


def test_monthly_refresh_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    full_refresh = monthly_summary_refresh(spark, awkward_dir).toArrow()
    months = sorted(set(full_refresh["exam_month"].to_pylist()), reverse=True)
    assert_same_rows(
        monthly_summary_refresh(spark, awkward_dir, tmp_path, months), full_refresh
    )

    original_files = set(tmp_path.rglob("*.parquet"))
    rerun_months = [months[0].replace(day=15), date(1990, 5, 1)]
    assert_same_rows(
        monthly_summary_refresh(spark, awkward_dir, tmp_path, rerun_months),
        full_refresh,
    )
    replaced_files = original_files - set(tmp_path.rglob("*.parquet"))
    assert {path.parent.name for path in replaced_files} == {f"exam_month={months[0]}"}
