"""Gradient boosting with log loss, wrapping MLlib with the same columns as the forest."""

import math
from dataclasses import dataclass
from typing import Any, NamedTuple, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.metrics import predicted_class
from cohortscope.models.binning import MAX_BINS, Binning
from cohortscope.models.features import select_trainable_rows
from cohortscope.models.persistence import PersistenceMixin
from cohortscope.operators.splitting import SEED
from cohortscope.session import checkpoint_and_free_shuffles

# MLlib caches a few hundred bytes of objects per row, and scans them for every level of every tree.
MOST_ROWS_PER_TASK = 500_000


class BoostingSettings(NamedTuple):
    """Boosting hyperparameters. Features split only between ``max_bins`` exact quantile bins."""

    n_estimators: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    max_bins: int = 256


class BoostingClassifier(Estimator):
    """Gradient boosting estimator, fitted on rows with ``features`` and a ``label`` of 0 or 1."""

    def __init__(
        self,
        settings: BoostingSettings,
        key: str,
        label: str = "label",
        seed: int = SEED,
    ) -> None:
        super().__init__()
        self.settings = settings
        self.key = key
        self.label = label
        self.seed = seed

    def _fit(self, dataset: DataFrame) -> "BoostingModel":
        train_df = select_trainable_rows(dataset, self.key, self.label)
        return Booster.of(train_df, self.settings, self.seed).fit()


@dataclass(frozen=True)
class Booster:
    """Fits models on binned, checkpointed training data shared across cross-validation folds.

    By default, MLlib derives split points from a sample of each partition, so the model depends on
    the partitioning. To avoid that, it is given bin indices and a ``maxBins`` that covers them all.
    """

    rows: DataFrame
    binning: Binning
    settings: BoostingSettings
    seed: int

    @classmethod
    def of(cls, rows: DataFrame, settings: BoostingSettings, seed: int) -> "Booster":
        """Bin and checkpoint the training data.

        ``rows`` needs a unique ``key``, finite ``features``, ``label`` and optionally ``fold``.

        Input files are split by compressed size, which does not bound the row count per task. Data
        that could exceed the per-task limit is therefore repartitioned evenly across the cores.
        """
        n_rows = rows.count()
        binning = Binning.learn(rows, settings.max_bins)
        binned_df = binning.apply(rows).drop("features")
        if n_rows > MOST_ROWS_PER_TASK:
            n_cores = rows.sparkSession.sparkContext.defaultParallelism
            n_partitions = n_cores * math.ceil(n_rows / (n_cores * MOST_ROWS_PER_TASK))
            binned_df = binned_df.repartition(n_partitions, "key")
        return cls(checkpoint_and_free_shuffles(binned_df), binning, settings, seed)

    def fit(self, held_out: int | None = None) -> "BoostingModel":
        """Fit on all rows, excluding the ``held_out`` fold if one is given."""
        train_df = (
            self.rows
            if held_out is None
            else self.rows.filter(F.col("fold") != held_out)
        )
        if train_df.isEmpty():
            return BoostingModel(None, self.binning)
        classifier = GBTClassifier(
            featuresCol="_vector",
            maxIter=self.settings.n_estimators,
            maxDepth=self.settings.max_depth,
            stepSize=self.settings.learning_rate,
            maxBins=MAX_BINS,
            seed=self.seed,
        )
        vectorized_df = train_df.withColumn("_vector", array_to_vector("bins"))
        return BoostingModel(classifier.fit(vectorized_df), self.binning)


class BoostingModel(Model, PersistenceMixin):
    """Adds ``score`` (the probability of label 1) and ``prediction`` columns.

    Both are null when ``features`` is null. As with the forest, a model fitted on an empty training
    set gives a score of 0 to all other rows.
    """

    def __init__(self, trees: GBTClassificationModel | None, binning: Binning) -> None:
        super().__init__()
        self.trees, self.binning = trees, binning

    def save_data(self, path: str) -> dict[str, Any]:
        """Save the trees in MLlib's format and return the state to persist, including bin edges."""
        if self.trees is not None:
            self.trees.save(path)
        return {"has_trees": self.trees is not None, "edges": self.binning.edges}

    @classmethod
    def load_data(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        """Restore the model from the saved trees and bin edges."""
        trees = GBTClassificationModel.load(path) if state["has_trees"] else None
        return cls(trees, Binning(state["edges"]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability = F.lit(0.0)
        if self.trees is not None:
            # MLlib rejects null vectors, so fill them with zeros and null out their scores below.
            filled_bins = F.coalesce(
                "_bins", F.array_repeat(F.lit(0.0), self.trees.numFeatures)
            )
            output_params = {
                self.trees.probabilityCol: "_probability",
                self.trees.rawPredictionCol: "",
                self.trees.predictionCol: "",
            }
            binned_df = self.binning.apply(dataset, "_bins")
            vectorized_df = binned_df.withColumn(
                "_vector", array_to_vector(filled_bins)
            )
            dataset = self.trees.transform(vectorized_df, output_params)
            probability = vector_to_array(F.col("_probability"))[1]
        return (
            dataset.withColumn("score", F.when(F.isnotnull("features"), probability))
            .withColumn("prediction", predicted_class(F.col("score")))
            .drop("_bins", "_vector", "_probability")
        )
