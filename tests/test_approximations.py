"""Test that approximate queries stay within their documented error bounds of exact results."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortscope.operators import roc
from cohortscope.plans import correlation, distributions, evaluation, profiling
from cohortscope.plans.inputs_sql import MARKER_NAMES
from tests.support import by_key


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_finite_panels(data_dir):
    panels = pd.read_parquet(f"{data_dir}/lab_panels.parquet")
    return panels.replace([math.inf, -math.inf], math.nan)


def assert_spearman_within(pairs, pdf, tolerance):
    exact = pdf.corr("spearman")
    not_null = pdf.notna()
    assert len(pairs) == math.comb(len(pdf.columns), 2)
    for a, b, n_pairs, rho in pairs:
        assert n_pairs == (not_null[a] & not_null[b]).sum()
        actual = math.nan if rho is None else rho
        assert actual == pytest.approx(exact[a][b], abs=tolerance, nan_ok=True)


def assert_near_true_roc(points, labels, scores):
    label_counts = pd.crosstab(-scores, labels).sort_index().to_numpy()
    vertices = np.vstack(
        [[0, 0], label_counts.cumsum(axis=0) / label_counts.sum(axis=0)]
    )
    starts = vertices[:-1]
    segments = np.diff(vertices, axis=0)
    points = points.sort_values("point_no")
    assert points.fpr.tolist() == [i / 100 for i in range(101)]
    assert points.tpr.is_monotonic_increasing and points.tpr.between(0, 1).all()
    exact_auc = np.trapezoid(vertices[:, 1], vertices[:, 0])
    assert points.auc.to_numpy() == pytest.approx(exact_auc, abs=0.001)
    for point in points[["fpr", "tpr"]].to_numpy():
        projection = (
            ((point - starts) * segments).sum(axis=1) / (segments**2).sum(axis=1)
        ).clip(0, 1)
        assert (
            np.linalg.norm(
                starts + projection[:, None] * segments - point, axis=1
            ).min()
            <= 0.001
        )


def test_quartiles_within_tolerance(spark, data_dir):
    panels = load_finite_panels(data_dir)
    result = by_key(profiling.approx_marker_quartiles(spark, data_dir), "feature")
    assert list(result) == MARKER_NAMES
    for feature, n, *quartiles in result.values():
        values = panels[feature].dropna()
        assert n == len(values)
        assert (None in quartiles) == (n == 0)
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles if n else []):
            assert (values < estimate).sum() <= (p + 0.001) * n + 1
            assert (values <= estimate).sum() >= (p - 0.001) * n - 1


def test_kernel_densities_within_tolerance(spark, data_dir):
    panels = load_finite_panels(data_dir).query("heart_disease in (0, 1)")
    curves = distributions.approx_marker_density(spark, data_dir).toPandas()
    has_variance = panels.groupby("heart_disease")[MARKER_NAMES].nunique() > 1
    assert len(curves) == 200 * has_variance.sum().sum()
    for (feature, label), curve in curves.sort_values("point_no").groupby(
        ["feature", "label"]
    ):
        values = panels[feature][panels.heart_disease == label].dropna().to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        x = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
        kernels = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2)
        exact = kernels.sum(axis=1) / (
            panels[feature].count() * bandwidth * math.sqrt(2 * math.pi)
        )
        assert curve.x.to_numpy() == pytest.approx(x)
        assert curve.density.to_numpy() == pytest.approx(exact, abs=0.01 * exact.max())


def test_spearman_within_tolerance(spark, data_dir):
    pairs = correlation.approx_marker_spearman(spark, data_dir).collect()
    assert_spearman_within(pairs, load_finite_panels(data_dir)[MARKER_NAMES], 0.02)


def test_roc_curves_within_tolerance(spark, data_dir):
    scores = pd.read_parquet(f"{data_dir}/model_scores.parquet").query(
        "label in (0, 1)"
    )
    scores_by_model = scores[np.isfinite(scores.score)].groupby("model_tag")
    curves = evaluation.approx_roc_curve(spark, data_dir).toPandas()
    assert set(curves.model_tag) == {
        tag for tag, rows in scores_by_model if rows.label.nunique() == 2
    }
    for tag, points in curves.groupby("model_tag"):
        assert_near_true_roc(
            points,
            scores_by_model.get_group(tag).label,
            scores_by_model.get_group(tag).score,
        )


def test_roc_curve_with_class_imbalance_and_narrow_score_range(spark):
    rng = np.random.default_rng(5)
    labels = (rng.random(150_000) < 0.002).astype(int)
    pdf = pd.DataFrame({"label": labels, "score": 1 - 1e-9 * rng.lognormal(-labels, 1)})
    points = roc.approximate_roc(spark.createDataFrame(pdf)).toPandas()
    assert_near_true_roc(points, pdf.label, pdf.score)
