"""Train and evaluate classifiers on a dataset with a fixed train/test split."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.clinical import KEY_COL, LABEL_COL
from cohortscope.models.boosting import Booster, BoostingClassifier, BoostingSettings
from cohortscope.models.features import (
    assemble_features,
    select_features_and_label,
    select_trainable_rows,
)
from cohortscope.models.forest import GiniForest, fit_forest
from cohortscope.models.growth import Grower
from cohortscope.models.settings import ForestSettings
from cohortscope.models.validation import FOLD_SCHEMA, ForestValidator, cross_validate
from cohortscope.operators import evaluation, roc
from cohortscope.operators.splitting import SEED, assign_folds
from cohortscope.session import create_small_dataframe
from cohortscope.sources.workspace import Workspace

log = logging.getLogger(__name__)

Settings = ForestSettings | BoostingSettings


def build_classifier(settings: Settings) -> Estimator:
    """Return the estimator that matches the type of ``settings``."""
    estimator_cls = (
        GiniForest if isinstance(settings, ForestSettings) else BoostingClassifier
    )
    return estimator_cls(settings, KEY_COL)


def store_model_input(
    encoded_df: DataFrame,
    features: Sequence[str],
    workspace: Workspace,
    requirements: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Write encoded exams to ``model_input``, partitioned by usable/unusable status.

    For unusable rows, ``bad_column`` names the column that failed validation.
    """
    status = F.when(F.isnull("bad_column"), "usable").otherwise("unusable")
    features_df = select_features_and_label(
        assemble_features(encoded_df, features, requirements), KEY_COL, LABEL_COL
    )
    stored_df = workspace.divide(
        "model_input", features_df.withColumn("status", status), by="status"
    )
    invalid_counts = (
        stored_df.filter("status = 'unusable'").groupBy("bad_column").count().collect()
    )
    if invalid_counts:
        log.warning(
            "rows that no model can use, by column: %s", dict(sorted(invalid_counts))
        )
    return stored_df


def select_usable_rows(model_input: DataFrame) -> DataFrame:
    """Select the key, ``features`` and ``label`` from the usable partition of the model input."""
    return model_input.filter("status = 'usable'").select(KEY_COL, "features", "label")


@dataclass(frozen=True)
class Experiment:
    """The usable exams with ``features``, ``label`` and ``fold``, which is null for test rows."""

    rows: DataFrame
    features: Sequence[str]
    workspace: Workspace

    @classmethod
    def prepare(
        cls,
        encoded_df: DataFrame,
        features: Sequence[str],
        workspace: Workspace,
        requirements: Mapping[str, Column] | None = None,
    ) -> "Experiment":
        """Report unusable exams, then split the rest into a 20% test set and training folds."""
        usable_df = select_usable_rows(
            store_model_input(encoded_df, features, workspace, requirements)
        )
        return cls(assign_folds(usable_df, KEY_COL, "label"), features, workspace)

    @property
    def training(self) -> DataFrame:
        """The training set. Fitting and model selection must use only these rows."""
        return self.rows.filter("fold IS NOT NULL")

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.filter("fold IS NULL")

    @cached_property
    def n_train(self) -> int:
        """The number of training rows."""
        return self.training.count()

    @cached_property
    def grower(self) -> Grower:
        """The tree builder, with one copy of the training set shared by this experiment's forests."""
        return Grower.of(
            select_trainable_rows(self.training, KEY_COL, "label", keep=["fold"]), SEED
        )

    @cached_property
    def validator(self) -> ForestValidator:
        """The forest cross-validator, which caches its scores in ``fold_scores``."""
        return ForestValidator(self.grower, self.workspace.section("fold_scores"))

    def fit(self, settings: Settings) -> Model:
        """Fit a model on the full training set."""
        if isinstance(settings, ForestSettings):
            return fit_forest(self.grower, settings)
        return build_classifier(settings).fit(self.training)

    def cross_validate(self, settings: Settings) -> DataFrame:
        """Return the confusion counts and F1 score for each cross-validation fold."""
        if isinstance(settings, ForestSettings):
            (fold_scores,) = self.validator.fold_scores([settings])
            return create_small_dataframe(
                self.workspace.spark, fold_scores, FOLD_SCHEMA
            )
        train_df = select_trainable_rows(self.training, KEY_COL, "label", keep=["fold"])
        return cross_validate(Booster.of(train_df, settings, SEED).fit, self.training)

    def test_metrics(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the split sizes and test confusion counts, accuracy, F1 and ROC AUC."""
        metrics = roc.compute_scorecard(predictions).withColumnRenamed(
            "n_rows", "n_test"
        )
        return metrics.select(F.lit(self.n_train).cast("long").alias("n_train"), "*")

    def store_evaluation(self, predictions: DataFrame) -> DataFrame:
        """Write all evaluation tables for persisted test predictions and return the metrics."""
        tables = self.workspace.stages(
            {
                "test_metrics": lambda: self.test_metrics(predictions),
                "roc_curve": lambda: roc.roc_points(predictions),
                "classification_report": lambda: evaluation.class_report(predictions),
                "confusion_matrix": lambda: evaluation.confusion_cells(predictions),
            }
        )
        return tables["test_metrics"]
