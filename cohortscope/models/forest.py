"""A ``pyspark.ml`` stage for Gini random forests, including single decision trees."""

from collections.abc import Sequence
from functools import cached_property, reduce
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.functions.metrics import predicted_class
from cohortscope.models.binning import Binning
from cohortscope.models.branches import HeldOutRows
from cohortscope.models.features import select_trainable_rows
from cohortscope.models.growth import FOREST_BINS, Grower, MemoryLimits
from cohortscope.models.nodes import VOTE_SCALE
from cohortscope.models.persistence import PersistenceMixin
from cohortscope.models.settings import ForestSettings
from cohortscope.models.voting import (
    PIECE_SCHEMA,
    serialize_subtrees,
    estimate_node_bytes,
    predict_by_broadcast,
    predict_by_shuffle,
)
from cohortscope.operators.selection import top_rows
from cohortscope.operators.splitting import SEED
from cohortscope.session import checkpoint_and_free_shuffles, create_small_dataframe


class GiniForest(Estimator):
    """Fits a random forest on the rows that have ``features`` and a ``label`` of 0 or 1.

    ``key`` names a unique integer column. Features with at most ``max_bins`` distinct values are
    evaluated at every split point, and others at ``max_bins`` quantiles. The result depends only on
    the rows, their keys and the seed, not on partitioning or cluster size.
    """

    def __init__(
        self,
        settings: ForestSettings,
        key: str,
        label: str = "label",
        seed: int = SEED,
        limits: MemoryLimits = MemoryLimits(),
        max_bins: int = FOREST_BINS,
    ) -> None:
        super().__init__()
        self.settings = settings
        self.key = key
        self.label = label
        self.seed = seed
        self.limits = limits
        self.max_bins = max_bins

    def _fit(self, dataset: DataFrame) -> "GiniForestModel":
        train_df = select_trainable_rows(dataset, self.key, self.label)
        return fit_forest(
            Grower.of(train_df, self.seed, self.limits, self.max_bins), self.settings
        )


class GiniForestModel(Model, PersistenceMixin):
    """A fitted forest, stored as a DataFrame of subtrees so that it need not fit on one machine.

    ``transform`` adds ``score``, the trees' mean probability of label 1, and ``prediction``. Both
    are null where ``features`` is null. To score a stream with a forest of any size, pass
    ``transform`` to ``Sink.append``.
    """

    def __init__(
        self,
        pieces: DataFrame,
        binning: Binning,
        settings: ForestSettings,
        limits: MemoryLimits = MemoryLimits(),
    ) -> None:
        super().__init__()
        self.pieces = pieces
        self.binning = binning
        self.settings = settings
        self.limits = limits

    def importances(
        self, feature_names: Sequence[str], count: int | None = None
    ) -> DataFrame:
        """Rank features by normalized impurity decrease, averaged over the trees that split."""
        per_tree_df = (
            self.pieces.selectExpr("tree", "posexplode(removed) AS (place, amount)")
            .groupBy("tree", "place")
            .agg(F.sum("amount").alias("amount"))
        )
        share = F.try_divide("amount", F.sum("amount").over(Window.partitionBy("tree")))
        one_row_per_feature = (
            per_tree_df.withColumn("share", share).groupBy("place").sum("share")
        )
        shares = {
            idx: total or 0.0 for idx, total in sorted(one_row_per_feature.collect())
        }
        n_split_trees = max(round(sum(shares.values())), 1)
        rows = [
            (name, shares.get(idx, 0.0) / n_split_trees)
            for idx, name in enumerate(feature_names)
        ]
        importance_df = create_small_dataframe(
            self.pieces.sparkSession, rows, "feature string, importance double"
        )
        order = [F.desc("importance"), F.asc("feature")]
        return top_rows(
            importance_df, order, count or len(feature_names), "importance_rank"
        )

    def save_data(self, path: str) -> dict[str, Any]:
        """Write the subtrees as Parquet, and return the settings and bin edges as state."""
        self.pieces.write.parquet(path, partitionBy="wave")
        return {"settings": self.settings._asdict(), "edges": self.binning.edges}

    @classmethod
    def load_data(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        """Restore the model from its Parquet subtrees and saved state."""
        subtrees_df = spark.read.schema(f"{PIECE_SCHEMA}, wave int").parquet(path)
        return cls(
            subtrees_df, Binning(state["edges"]), ForestSettings(**state["settings"])
        )

    @cached_property
    def _broadcast_votes(self) -> Column | None:
        can_broadcast = estimate_node_bytes(self.pieces) <= self.limits.model_bytes
        return predict_by_broadcast(self.pieces, "_bins") if can_broadcast else None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        binned_df = self.binning.apply(dataset, "_bins")
        if self._broadcast_votes is None:
            votes_df = predict_by_shuffle(
                binned_df, self.pieces, "_bins", self.limits.branch_rows
            )
        else:
            votes_df = binned_df.withColumn("_votes", self._broadcast_votes)
        score = F.col("_votes") / (VOTE_SCALE * self.settings.n_estimators)
        scored_df = votes_df.withColumns(
            {"score": score, "prediction": predicted_class(score)}
        )
        return scored_df.drop("_votes", "_bins")


def fit_forest(grower: Grower, settings: ForestSettings) -> GiniForestModel:
    """Fit a forest on all of the grower's rows and checkpoint its subtrees to shared storage."""

    def serialize_nodes(nodes: np.ndarray, _held_out: HeldOutRows) -> pa.Table:
        return serialize_subtrees(nodes, settings)

    spark, wave_dfs = grower.rows.sparkSession, []
    for wave_idx, wave in enumerate(grower.waves(settings)):
        top_trees = pa.concat_tables(
            [serialize_subtrees(top_tree.nodes, settings) for top_tree in wave.crowns]
        )
        top_trees_df = spark.createDataFrame(top_trees.combine_chunks())
        subtrees_df = wave.grow_branches(serialize_nodes, PIECE_SCHEMA).union(
            top_trees_df
        )
        wave_dfs.append(
            checkpoint_and_free_shuffles(subtrees_df).withColumn(
                "wave", F.lit(wave_idx)
            )
        )
    return GiniForestModel(
        reduce(DataFrame.union, wave_dfs), grower.binning, settings, grower.limits
    )
