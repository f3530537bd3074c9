"""Individual modelling steps: data preparation, splitting, training, tuning and scoring.

Every fit writes a ``model_input`` table that records the invalid column of each excluded exam.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.clinical import (
    FEATURES,
    KEY_COL,
    LABEL_COL,
    ROUTINE_MARKERS,
    VERSION_ORDER,
)
from cohortscope.functions.metrics import CONFUSION_CELLS
from cohortscope.models import tuning
from cohortscope.models.settings import ForestSettings
from cohortscope.models.splits import fit_readable_tree
from cohortscope.operators.evaluation import scorecard
from cohortscope.operators.selection import newest_per_key
from cohortscope.operators.splitting import assign_folds, split_name
from cohortscope.plans.inputs import codebook, load_encoded_exams
from cohortscope.session import repartition_small_scan
from cohortscope.sources.tables import read_table
from cohortscope.sources.workspace import Workspace
from cohortscope.study.experiment import (
    Experiment,
    Settings,
    store_model_input,
    select_usable_rows,
)
from cohortscope.study.scoring import (
    SCORE_COLUMNS,
    load_scoring_model,
    save_scoring_model,
)
from cohortscope.study.training import Schedule, stages_table

log = logging.getLogger(__name__)

BASELINES = Schedule().baselines
SEARCH_CENTRE = ForestSettings(n_estimators=100, max_depth=5)
CHOSEN_FOREST = ForestSettings(n_estimators=300, max_depth=10, min_samples_leaf=2)
SCORING_FOREST = ForestSettings(n_estimators=200, max_depth=10)
READABLE_DEPTH = 5
TOP_FEATURES = 15


def model_input_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each exam as a feature vector and label, or with the column that failed validation."""
    workspace = Workspace.open(spark, "model_input_table", output_dir)
    return store_model_input(
        load_encoded_exams(spark, data_dir), FEATURES, workspace
    ).drop("status")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled exams to five stratified folds; the 20% holdout set gets a null fold."""
    exams = read_table(spark, data_dir, "exams").select(
        KEY_COL, F.col(LABEL_COL).alias("label")
    )
    return assign_folds(exams, KEY_COL, "label")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled exams 80/20, stratified by label and with exact split sizes."""
    return stratified_folds(spark, data_dir).select(
        KEY_COL, "label", split_name().alias("split")
    )


def decision_tree_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a fully grown decision tree on the training set and score all valid exams."""
    return _score_all(
        _prepare_experiment(spark, data_dir, output_dir), BASELINES["tree"]
    )


def gradient_boosting_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit 100 gradient-boosted trees of depth 3 on the training set and score all valid exams."""
    return _score_all(
        _prepare_experiment(spark, data_dir, output_dir), BASELINES["boosting"]
    )


def random_forest_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a forest of 200 fully grown trees on the training set and score all valid exams."""
    return _score_all(
        _prepare_experiment(spark, data_dir, output_dir), BASELINES["forest"]
    )


def baseline_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Cross-validate the tree, boosting and forest baselines on the same five training folds."""
    experiment = _prepare_experiment(spark, data_dir, output_dir)
    cv_results = [
        experiment.cross_validate(settings).withColumn("model", F.lit(model_name))
        for model_name, settings in schedule.baselines.items()
    ]
    fold_metrics = reduce(DataFrame.unionByName, cv_results).select(
        "model",
        "fold",
        F.lit(experiment.n_train).cast("long").alias("n_train"),
        *CONFUSION_CELLS,
        "f1",
        F.avg("f1").over(Window.partitionBy("model")).alias("mean_f1"),
    )
    return experiment.workspace.write("baseline_folds", fold_metrics)


def exact_gini_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a depth-5 tree on all valid exams with exhaustive split search and return its rules."""
    workspace = Workspace.open(spark, "exact_gini_tree", output_dir)
    model_input = store_model_input(
        load_encoded_exams(spark, data_dir), FEATURES, workspace
    )
    return fit_readable_tree(select_usable_rows(model_input), FEATURES, READABLE_DEPTH)


def forest_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate a grid of forest depths and leaf sizes, flagging the best by mean F1."""
    experiment = _prepare_experiment(spark, data_dir, output_dir)
    param_grid = tuning.STAGE_GRIDS[0]
    trials = tuning.grid_search(
        experiment.validator, BASELINES["forest"], param_grid
    ).to_frame(spark)
    n_train = F.lit(experiment.n_train).cast("long").alias("n_train")
    return trials.select(
        "candidate_no", *param_grid, n_train, "fold_f1", "mean_f1", "is_best"
    )


def staged_forest_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune a forest greedily in four grid searches, carrying the best hyperparameters forward."""
    experiment = _prepare_experiment(spark, data_dir, output_dir)
    stages = tuning.staged_search(experiment.validator, BASELINES["forest"])
    return stages_table(spark, stages).drop("fold_f1")


def joint_forest_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    centre: ForestSettings = SEARCH_CENTRE,
) -> DataFrame:
    """Tune all six forest hyperparameters jointly around ``centre``, with the F1 gain over it.

    Rerunning with the same ``output_dir`` resumes the search and fits only missing candidates.
    """
    search = tuning.joint_search(
        _prepare_experiment(spark, data_dir, output_dir).validator, centre
    )
    gain = (F.col("mean_f1") - search.score_of(centre)).alias("gain")
    trials = search.to_frame(spark)
    return trials.select(
        "candidate_no", *ForestSettings._fields, "mean_f1", gain, "is_best"
    )


def final_forest_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = CHOSEN_FOREST,
) -> DataFrame:
    """Fit a forest with ``settings`` on the training set and evaluate it once on the holdout."""
    experiment = _prepare_experiment(spark, data_dir, output_dir)
    test_df = repartition_small_scan(experiment.test)
    scored_df = experiment.fit(settings).transform(test_df).drop("features", "fold")
    return experiment.store_evaluation(
        experiment.workspace.write("test_predictions", scored_df)
    )


def forest_feature_importances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the 11 features by impurity-based importance in the baseline forest."""
    forest = _prepare_experiment(spark, data_dir, output_dir).fit(BASELINES["forest"])
    return forest.importances(FEATURES).select(
        "feature", "importance", "importance_rank"
    )


def top_features_with_markers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the 15 most important of the clinical features and routine blood markers."""
    markers = read_table(spark, data_dir, "lab_panels").select(
        KEY_COL, *ROUTINE_MARKERS
    )
    panels = markers.withColumn("has_panel", F.lit(True))
    exams_with_panels = load_encoded_exams(spark, data_dir).join(
        panels, KEY_COL, "left"
    )
    workspace = Workspace.open(spark, "top_features_with_markers", output_dir)
    required_conditions = {"lab_panel": F.col("has_panel")}
    experiment = Experiment.prepare(
        exams_with_panels, FEATURES + ROUTINE_MARKERS, workspace, required_conditions
    )
    return experiment.fit(BASELINES["forest"]).importances(
        experiment.features, TOP_FEATURES
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a forest with its medians and codes, reload it, and score each exam's latest version."""
    workspace = Workspace.open(spark, "saved_model_scoring", output_dir)
    exams = read_table(spark, data_dir, "exams")
    feed = read_table(spark, data_dir, "exam_feed")
    save_scoring_model(exams, codebook(spark, data_dir), SCORING_FOREST, workspace)
    scored_df = load_scoring_model(workspace).transform(
        newest_per_key(feed, KEY_COL, VERSION_ORDER)
    )
    return workspace.write(
        "scores", scored_df.select(KEY_COL, "message_id", *SCORE_COLUMNS)
    )


def _prepare_experiment(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Experiment:
    workspace = Workspace.open(spark, "experiment", output_dir)
    return Experiment.prepare(load_encoded_exams(spark, data_dir), FEATURES, workspace)


def _score_all(experiment: Experiment, settings: Settings) -> DataFrame:
    """Fit a model, then write train and test ``predictions`` and accuracy and F1 per split."""
    workspace = experiment.workspace
    model = experiment.fit(settings)
    scored_df = model.transform(repartition_small_scan(experiment.rows)).withColumn(
        "split", split_name()
    )
    predictions = workspace.write(
        "predictions",
        scored_df.select(KEY_COL, "label", "split", "score", "prediction"),
    )
    for row in workspace.write(
        "scorecard", scorecard(predictions, by=["split"])
    ).collect():
        log.info("%s rows: accuracy %.4f, F1 %.4f", row.split, row.accuracy, row.f1)
    return predictions
