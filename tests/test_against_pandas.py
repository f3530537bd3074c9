"""Test operators and analysis job outputs against pandas or hand-computed results."""

from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from cohortscope import clinical
from cohortscope.clinical import NUMERIC_FEATURES
from cohortscope.models.splits import fit_readable_tree
from cohortscope.operators import (
    drift,
    evaluation,
    summaries,
    thresholds,
)
from cohortscope.plans.catalog import catalog
from cohortscope.plans.exports_sql import CLEAN_CSV_JOB, CSV_READ_TYPED
from cohortscope.plans.inputs import load_panels_and_markers
from cohortscope.session import create_small_dataframe
from tests.support import by_key


def assert_rows(df, expected):
    actual = sorted(df.collect())
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, sorted(expected)):
        assert tuple(row) == pytest.approx(expected_row)


def assert_matrix(pairs_df, coefficient_col, expected):
    actual = pairs_df.toPandas().pivot(
        index="feature_a", columns="feature_b", values=coefficient_col
    )
    np.testing.assert_allclose(
        actual.loc[expected.index, expected.columns], expected, atol=1e-12
    )


def test_cumulative_stats_match_pandas(spark):
    readings_by_month = {1: [4.0], 2: [1.0, 9.0, 2.5], 4: [1e6, 1e6 + 1]}
    rows = [
        (datetime(2024, month, 9, tzinfo=UTC), x)
        for month, readings in readings_by_month.items()
        for x in readings
    ]
    monthly_df = summaries.summarise_months(
        create_small_dataframe(spark, rows, "t timestamp, x double"), ["x"], "t", "m"
    )
    cumulative_df = summaries.add_cumulative_stats(monthly_df, "m").where(
        "n_to_date > 1"
    )
    expanding_windows = [pd.Series([x for _, x in rows[:count]]) for count in (4, 6)]
    expected = [(x.count(), x.mean(), x.std()) for x in expanding_windows]
    assert_rows(
        cumulative_df.select("n_to_date", "mean_to_date", "std_to_date"), expected
    )


def test_unmapped_category_counts_match_pandas(spark, small_dir):
    exams, codebook = (
        pd.read_parquet(f"{small_dir}/{name}.parquet") for name in ("exams", "codebook")
    )
    unpivoted = exams.melt(value_vars=list(clinical.STRING_FEATURES)).fillna(
        "(missing)"
    )
    expected = (
        unpivoted.value_counts()
        .drop(zip(codebook.feature, codebook.category))
        .to_dict()
    )
    unmapped_df = catalog()["unmapped_categories"](spark, small_dir).fillna("(missing)")
    actual = by_key(unmapped_df, "feature", "category")
    assert {key: row.n_rows for key, row in actual.items()} == expected


def test_classification_metrics(spark):
    rows = [
        (0, 1, 1),
        (0, 0, 1),
        (1, 1, 1),
        (1, 1, 0),
        (1, 1, 0),
        (None, 1, 1),
        (None, 2, 1),
    ]
    predictions_df = create_small_dataframe(
        spark, rows, "fold int, label int, prediction int"
    )
    assert_rows(evaluation.scorecard(predictions_df), [(6, 1, 0.5, 6 / 9)])
    assert_rows(
        evaluation.confusion_cells(predictions_df),
        [(0, 0, 0), (0, 1, 1), (1, 0, 2), (1, 1, 3)],
    )
    assert_rows(
        evaluation.summarise_folds(predictions_df), [(2, 7 / 12, 1 / 2, 2 / 3, 1.0)]
    )


def test_readable_tree_breaks_ties_by_feature_and_threshold(spark):
    rows = [([1.0, 1.0], 0), ([2.0, 2.0], 1), ([3.0, 3.0], 1), ([6.0, 6.0], 0)]
    tree_df = fit_readable_tree(
        create_small_dataframe(spark, rows, "features array<double>, label int"),
        ["a", "b"],
        3,
    )
    assert tree_df.collect() == [
        (1, 0, 4, 2, "a", 1.5),
        (2, 1, 1, 0, None, None),
        (3, 1, 3, 2, "a", 4.5),
        (6, 2, 2, 2, None, None),
        (7, 2, 1, 0, None, None),
    ]


def test_highest_optimal_threshold_is_evaluated_on_test_set(spark):
    validation_rows = [(0, 1, 0.9), (0, 0, 0.8), (0, 0, 0.7), (0, 1, 0.6), (1, 0, 0.1)]
    rows = [
        ("a", *row)
        for row in [*validation_rows, (None, 1, 0.9), (None, 1, 0.6), (None, 0, 0.5)]
    ]
    rows += [("b", 0, 1, 0.2), ("b", 0, 1, float("nan")), ("c", None, 1, 0.3)]
    scores_df = create_small_dataframe(
        spark, rows, "model string, fold int, label int, score double"
    )
    metrics_df = thresholds.evaluate_thresholds(
        scores_df, thresholds.find_best_thresholds(scores_df, ["model"]), ["model"]
    )
    assert_rows(
        metrics_df,
        [
            ("a", 0.9, 1 / 3, 1, 0, 1, 1, 2 / 3, 1.0),
            ("b", 0.2, 1.0, 0, 0, 0, 0, None, None),
        ],
    )


def test_drift_counts_missing_values_in_separate_bucket(spark):
    baseline_df = create_small_dataframe(
        spark, [(0.0, "a")] * 30 + [(10.0, "a")] * 10, "x double, kind string"
    )
    current_df = create_small_dataframe(
        spark, [(5.0, "a")] * 10 + [(np.inf, "a")] * 10, "x double, kind string"
    )
    counts_df = drift.bucket_counts(baseline_df, current_df, ["x"], ["kind"], bins=2)
    observed = np.array([[30, 0], [10, 10], [0, 10]])
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / 60
    chi2 = ((observed - expected) ** 2 / expected).sum()
    expected_rows = [
        ("x", 40, 20, 0, 10, 2, chi2, 0.0, "***"),
        ("kind", 40, 20, 0, 0, 0, 0.0, 1.0, "ns"),
    ]
    assert_rows(drift.compare_distributions(counts_df, ["x", "kind"]), expected_rows)


def test_wide_correlation_and_confusion_matrices_match_pandas(spark, small_dir):
    exams = pd.read_parquet(f"{small_dir}/exams.parquet")[list(NUMERIC_FEATURES)]
    for name in clinical.ZERO_AS_MISSING_COLUMNS:
        exams[name] = exams[name].replace(0, exams[name][exams[name] != 0].median())
    correlations = catalog()["correlation_matrix_wide"](spark, small_dir).toPandas()
    for method in ("pearson", "spearman"):
        matrix = (
            correlations.set_index(["method", "feature"])
            .loc[method]
            .loc[list(NUMERIC_FEATURES)]
        )
        np.testing.assert_allclose(matrix, exams.corr(method))

    scores = pd.read_parquet(f"{small_dir}/model_scores.parquet").query(
        "model_tag == 'forest'"
    )
    confusion_df = catalog()["confusion_matrix_wide"](spark, small_dir).where(
        "model_tag = 'forest'"
    )
    expected = pd.crosstab(scores.label, scores.prediction).loc[[0, 1], [0, 1]]
    assert [
        list(row[2:]) for row in sorted(confusion_df.collect())
    ] == expected.values.tolist()
