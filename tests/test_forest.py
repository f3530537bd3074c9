"""Test the Gini forest against a brute-force reference under different memory limits."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from cohortscope import clinical
from cohortscope.models import draws
from cohortscope.models.binning import Binning
from cohortscope.models.boosting import BoostingClassifier, BoostingSettings
from cohortscope.models.features import FeaturePreprocessor
from cohortscope.models.forest import GiniForest, GiniForestModel
from cohortscope.models.growth import MemoryLimits
from cohortscope.models.nodes import PERMUTATION_STRIDE
from cohortscope.models.settings import SINGLE_TREE_SETTINGS, ForestSettings
from cohortscope.session import create_small_dataframe
from cohortscope.sources.tables import read_table
from tests.support import assert_same_rows, by_key, column
from tests.training_rows import KEYS, LABELS, FEATURE_NAMES, VALUES, training_frame

RANKS = np.column_stack(
    [np.unique(values, return_inverse=True)[1] for values in VALUES.T]
)


def weighted_gini_impurity(sample_mask, weights):
    total_weight = int(weights[sample_mask].sum())
    positive_weight = int((weights * LABELS)[sample_mask].sum())
    return Fraction(positive_weight * (total_weight - positive_weight), total_weight)


def best_split(sample_mask, weights, features, min_leaf):
    """Return the lowest-impurity split by exhaustive search, or None if no split is valid."""
    candidates = []
    for feature_pos, feature in enumerate(features):
        distinct_ranks = np.unique(RANKS[sample_mask, feature])
        for lower, upper in zip(distinct_ranks, distinct_ranks[1:]):
            left_mask = RANKS[:, feature] <= lower
            child_masks = (sample_mask & left_mask, sample_mask & ~left_mask)
            if min(mask.sum() for mask in child_masks) >= min_leaf:
                cost = sum(
                    float(weighted_gini_impurity(mask, weights)) for mask in child_masks
                )
                candidates.append((cost, feature_pos, (lower + upper) // 2, feature))
    return min(candidates, default=None)


def bootstrap_weights(df, n_trees):
    weighted_df = df.withColumn(
        "weights", draws.bootstrap_weights(F.col("id"), range(n_trees), 42)
    )
    return np.array(column(weighted_df, "weights", "id")).T


def brute_force_forest(spark, settings):
    """Compute reference row scores and feature importances by growing each tree recursively."""
    n_features = len(FEATURE_NAMES)
    features_per_split = settings.features_per_split(len(FEATURE_NAMES))
    feature_orders = draws.feature_permutations(spark, n_features, 42)
    scores, importances = np.zeros(len(KEYS)), []

    def grow_node(tree_id, node_id, node_mask, weights, impurity_decrease):
        sample_mask = node_mask & (weights > 0)
        split = None
        can_split = sample_mask.sum() >= settings.min_samples_split
        can_split &= node_id.bit_length() <= settings.depth_limit
        feature_order = np.tile(
            feature_orders[
                (node_id + PERMUTATION_STRIDE * tree_id) % len(feature_orders)
            ],
            2,
        )
        for offset in range(0, n_features, features_per_split):
            if can_split and not split and weighted_gini_impurity(sample_mask, weights):
                features = feature_order[offset : offset + features_per_split]
                split = best_split(
                    sample_mask, weights, features, settings.min_samples_leaf
                )
        if not split:
            scores[node_mask] += np.average(
                LABELS[sample_mask], weights=weights[sample_mask]
            )
            return
        cost, _, threshold, feature = split
        impurity_decrease[feature] += (
            weighted_gini_impurity(sample_mask, weights) - cost
        )
        left_mask = RANKS[:, feature] <= threshold
        grow_node(
            tree_id, 2 * node_id, node_mask & left_mask, weights, impurity_decrease
        )
        grow_node(
            tree_id, 2 * node_id + 1, node_mask & ~left_mask, weights, impurity_decrease
        )

    sample_weights = bootstrap_weights(training_frame(spark), settings.n_estimators)
    for tree_id, weights in enumerate(
        sample_weights if settings.bootstrap else np.ones_like(sample_weights)
    ):
        impurity_decrease = np.zeros(n_features)
        grow_node(tree_id, 1, np.ones(len(KEYS), bool), weights, impurity_decrease)
        importances.append(impurity_decrease / impurity_decrease.sum())
    return scores / settings.n_estimators, np.mean(importances, axis=0)


def assert_matches_brute_force(spark, settings, limits):
    df = training_frame(spark)
    forest = GiniForest(settings, "id", limits=limits).fit(df)
    scores, importances = brute_force_forest(spark, settings)
    assert column(forest.transform(df), "score", "id") == pytest.approx(
        scores, abs=1e-11
    )
    rows_by_feature = by_key(forest.importances(FEATURE_NAMES), "feature")
    assert [
        rows_by_feature[name].importance for name in FEATURE_NAMES
    ] == pytest.approx(importances)
    return forest


@pytest.mark.parametrize(
    "settings",
    [
        SINGLE_TREE_SETTINGS,
        ForestSettings(n_estimators=6),
        ForestSettings(
            5, max_depth=4, min_samples_leaf=7, max_features="0.5", bootstrap=False
        ),
        ForestSettings(5, min_samples_split=25, max_features="0.1"),
    ],
)
def test_trees_match_brute_force(spark, settings):
    assert_matches_brute_force(spark, settings, MemoryLimits())


def test_forest_without_local_subtrees_matches_brute_force(spark):
    settings = ForestSettings(n_estimators=4, min_samples_leaf=2, max_depth=5)
    forest = assert_matches_brute_force(spark, settings, MemoryLimits(branch_rows=0))
    assert forest.pieces.count() == settings.n_estimators


def test_forest_too_large_to_broadcast_matches_brute_force(spark):
    limits = MemoryLimits(
        branch_rows=50, branch_share=0.5, crown_nodes=3, wave_rows=1, model_bytes=0
    )
    forest = assert_matches_brute_force(
        spark, ForestSettings(n_estimators=2, max_depth=4), limits
    )
    assert (
        forest.pieces.filter("number = 1").count()
        > 2
        < forest.pieces.filter("number > 1").count()
    )


def test_rejects_rows_with_too_few_features(spark):
    df = training_frame(spark)
    tree = GiniForest(SINGLE_TREE_SETTINGS, "id").fit(df)
    with pytest.raises(PySparkException, match="features, not 2"):
        tree.transform(df.withColumn("features", F.slice("features", 1, 2))).collect()


def test_binning_uses_distinct_values_or_exact_quantiles(spark):
    features_col = F.array(F.col("id") % 3 / 2, F.col("id") * 1.0, F.lit(7.0)).alias(
        "features"
    )
    train_df = spark.range(1000).select(features_col)
    binning = Binning.learn(train_df, max_bins=4)
    assert binning.edges == [[0.25, 0.75], [249.5, 499.5, 749.5], []]
    test_df = create_small_dataframe(
        spark,
        [([-0.0, 1e9, 0.0],), ([0.3, 499.5, 9.0],), (None,)],
        "features array<double>",
    )
    assert [row.bins for row in binning.apply(test_df).collect()] == [
        [0, 3, 0],
        [1, 2, 0],
        None,
    ]


def test_boosting_does_not_depend_on_partitioning(spark):
    uniform_cols = [F.xxhash64("id", F.lit(seed)) / 2.0**64 for seed in range(3)]
    label_col = (
        F.sin(20 * uniform_cols[0]) + uniform_cols[1] + 3 * uniform_cols[2] > 0
    ).cast("int")
    score_dfs = []
    for n_partitions in (2, 5):
        df = spark.range(80_000, numPartitions=n_partitions)
        df = df.withColumns(
            {"features": F.array(*uniform_cols[:2]), "label": label_col}
        )
        model = BoostingClassifier(BoostingSettings(n_estimators=6), "id").fit(df)
        score_dfs.append(model.transform(df.filter("id < 3000")).select("id", "score"))
    assert_same_rows(*score_dfs)


def test_bootstrap_weights_are_poisson_and_independent(spark):
    weights = bootstrap_weights(spark.range(100_000), 2)
    assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.02)
    assert (weights == 0).mean() == pytest.approx(np.exp(-1), abs=0.01)
    assert abs(np.corrcoef(weights)[0, 1]) < 0.02


@pytest.mark.parametrize("labels", [[], [1], [0, 0, 0], [0, 1, 1, 1]])
@pytest.mark.parametrize(
    "limits", [MemoryLimits(), MemoryLimits(branch_rows=2, model_bytes=0)]
)
def test_tree_predicts_positive_rate_for_unsplittable_rows(spark, labels, limits):
    rows = [(i, [1.0, 2.0], label) for i, label in enumerate([*labels, None])] + [
        (99, None, 1)
    ]
    df = create_small_dataframe(
        spark, rows, "id long, features array<double>, label int"
    )
    tree = GiniForest(SINGLE_TREE_SETTINGS, "id", limits=limits).fit(df)
    positive_rate = np.mean(labels or [0])
    assert column(tree.transform(df), "score", "id") == [positive_rate] * (
        len(labels) + 1
    ) + [None]
    assert column(tree.importances(["a", "b"]), "importance", "feature") == [0, 0]


@pytest.mark.parametrize("labels", [[], [1], [0, 0, 0], [0, 1, 1, 1]])
def test_boosting_predicts_majority_class_for_unsplittable_rows(spark, labels):
    rows = [(i, [1.0, 2.0], label) for i, label in enumerate([*labels, None])]
    df = create_small_dataframe(
        spark, rows, "id long, features array<double>, label int"
    )
    scored_df = (
        BoostingClassifier(BoostingSettings(n_estimators=2), "id").fit(df).transform(df)
    )
    assert set(column(scored_df, "prediction", "id")) == {
        int(2 * sum(labels) > len(labels))
    }


@pytest.mark.parametrize(
    "change",
    [
        {"n_estimators": 0},
        {"max_depth": 0},
        {"min_samples_split": 1},
        {"max_features": "1.5"},
    ],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        ForestSettings(**change).validate()


@pytest.mark.parametrize(
    "learner",
    [
        lambda: GiniForest(ForestSettings(10, max_depth=6), "exam_id", "heart_disease"),
        lambda: BoostingClassifier(
            BoostingSettings(n_estimators=3), "exam_id", "heart_disease"
        ),
    ],
)
def test_pipeline_fit_save_and_load_round_trip(spark, awkward_dir, tmp_path, learner):
    exams_df, codebook_df = (
        read_table(spark, awkward_dir, name) for name in ("exams", "codebook")
    )
    preprocessor = FeaturePreprocessor(
        clinical.FEATURES, codebook_df, clinical.ZERO_AS_MISSING_COLUMNS
    )
    pipeline_model = Pipeline(stages=[preprocessor, learner()]).fit(exams_df)
    pipeline_model.save(str(tmp_path / "model"))

    unlabelled_df = exams_df.drop("heart_disease")
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(unlabelled_df)
    assert_same_rows(scored_df, pipeline_model.transform(unlabelled_df))
    assert scored_df.filter("isnull(score) = isnull(bad_column)").count() == 0
    assert not GiniForestModel.is_saved(spark, str(tmp_path / "elsewhere"))
