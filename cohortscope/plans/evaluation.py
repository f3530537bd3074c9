"""Evaluation queries over logged model predictions and hyperparameter search trials."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.clinical import KEY_COL, SITE_COL
from cohortscope.operators import evaluation, roc, trials
from cohortscope.operators.lookup import lookup_join
from cohortscope.operators.reshape import pivot_to_matrix
from cohortscope.operators.splitting import NUM_FOLDS
from cohortscope.sources.tables import read_table

PER_MODEL = ("model_tag",)


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1 and the number of skipped invalid rows for each logged model."""
    return evaluation.scorecard(read_table(spark, data_dir, "model_scores"), PER_MODEL)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each model, with averages."""
    return evaluation.class_report(
        read_table(spark, data_dir, "model_scores"), PER_MODEL
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class, including zero counts."""
    return evaluation.confusion_cells(
        read_table(spark, data_dir, "model_scores"), PER_MODEL
    )


def confusion_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each model's confusion matrix to actual classes as rows and predicted as columns."""
    column_names = {0: "predicted_0", 1: "predicted_1"}
    counts_df = confusion_matrix(spark, data_dir)
    return pivot_to_matrix(
        counts_df, [*PER_MODEL, "label"], "prediction", "n_rows", column_names
    )


def fold_f1_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's cross-validation F1 with its holdout F1 to detect overfitting."""
    return evaluation.summarise_folds(
        read_table(spark, data_dir, "model_scores"), PER_MODEL
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant intermediate points."""
    return roc.roc_points(read_table(spark, data_dir, "model_scores"), PER_MODEL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each model."""
    return roc.roc_areas(read_table(spark, data_dir, "model_scores"), PER_MODEL)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC curve at 101 points and AUC within 0.001, avoiding a sort."""
    return roc.approximate_roc(read_table(spark, data_dir, "model_scores"), PER_MODEL)


def site_model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1 and ROC AUC per model and site to find where a model underperforms."""
    scores = read_table(spark, data_dir, "model_scores")
    exam_sites = read_table(spark, data_dir, "exams").select(KEY_COL, SITE_COL)
    scores_with_site = lookup_join(scores, exam_sites, [KEY_COL])
    group_cols = [*PER_MODEL, SITE_COL]
    return roc.compute_scorecard(scores_with_site, group_cols).select(
        *group_cols, "n_rows", "accuracy", "f1", "auc"
    )


def search_candidate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates of each logged search by mean fold F1 and flag the best one."""
    return trials.rank_trials(read_table(spark, data_dir, "search_trials"), NUM_FOLDS)


def joint_grid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a joint search grid around the best hyperparameters of each logged search."""
    best_params_df = trials.winning_settings(
        read_table(spark, data_dir, "search_trials"), NUM_FOLDS
    )
    return trials.grids_around(best_params_df)
