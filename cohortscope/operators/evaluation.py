"""Evaluation metrics for binary classification.

The input has ``label`` and ``prediction`` columns; a row is evaluated only if both are 0 or 1.
All metrics derive from the four confusion counts per ``by`` group, so only counts are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.metrics import (
    CONFUSION_CELLS,
    accuracy,
    confusion_counts,
    f1,
    is_evaluable,
    confusion_total,
    divide_or_zero,
)
from cohortscope.operators.reshape import stack_rows

REPORT_SCORES = ("precision_score", "recall_score", "f1_score")


def confusion_metrics(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion counts, ``accuracy`` and ``f1`` for each group with evaluable rows."""
    counts_df = (
        predictions_df.filter(is_evaluable()).groupBy(*by).agg(*confusion_counts())
    )
    return counts_df.withColumns({"accuracy": accuracy(), "f1": f1()})


def scorecard(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return accuracy and F1 for every group, with counts of evaluated and skipped rows."""
    counts_df = predictions_df.groupBy(*by).agg(
        F.count("*").alias("logged"), *confusion_counts()
    )
    return counts_df.select(
        *by,
        confusion_total().alias("n_rows"),
        (F.col("logged") - confusion_total()).alias("n_skipped"),
        accuracy().alias("accuracy"),
        f1().alias("f1"),
    )


def confusion_cells(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix as four rows per group, including zero-count cells."""
    cells = [
        {
            "label": F.lit(label),
            "prediction": F.lit(prediction),
            "n_rows": F.col(count_col),
        }
        for count_col, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return confusion_metrics(predictions_df, by).select(*by, stack_rows(cells))


def class_report(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return precision, recall, F1 and support per observed class, plus averages and accuracy."""
    class_rows = [
        _class_metrics("0", "tn", missed="fp", mistaken="fn"),
        _class_metrics("1", "tp", "fn", "fp"),
    ]

    def build_summary_row(name: str, scores: Sequence[Column]) -> dict[str, Column]:
        return {
            "report_row": F.lit(name),
            **dict(zip(REPORT_SCORES, scores)),
            "support": confusion_total(),
            "occurs": confusion_total() > 0,
        }

    def average_scores(weight_key: str) -> list[Column]:
        weight_0, weight_1 = (row[weight_key].cast("long") for row in class_rows)
        return [
            F.try_divide(
                class_rows[0][score] * weight_0 + class_rows[1][score] * weight_1,
                weight_0 + weight_1,
            )
            for score in REPORT_SCORES
        ]

    null_score = F.lit(None).cast("double")
    rows = [
        *class_rows,
        build_summary_row("accuracy", [null_score, null_score, F.col("accuracy")]),
        build_summary_row("macro avg", average_scores("occurs")),
        build_summary_row("weighted avg", average_scores("support")),
    ]
    return (
        confusion_metrics(predictions_df, by)
        .select(*by, stack_rows(rows))
        .filter("occurs")
        .drop("occurs")
    )


def _class_metrics(
    name: str, correct: str, missed: str, mistaken: str
) -> dict[str, Column]:
    """Build one class's report row from its TP, FN (``missed``) and FP (``mistaken``) columns."""
    support = F.col(correct) + F.col(missed)
    n_predicted = F.col(correct) + F.col(mistaken)
    return {
        "report_row": F.lit(name),
        "precision_score": divide_or_zero(F.col(correct), n_predicted),
        "recall_score": divide_or_zero(F.col(correct), support),
        "f1_score": f1(correct),
        "support": support,
        "occurs": support + n_predicted > 0,
    }


def summarise_folds(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the unweighted mean, min and max F1 across folds, and the holdout (null fold) F1."""
    fold_f1 = F.when(F.isnotnull("fold"), F.col("f1"))
    return (
        confusion_metrics(predictions_df, [*by, "fold"])
        .groupBy(*by)
        .agg(
            F.count("fold").cast("int").alias("n_folds"),
            F.avg(fold_f1).alias("cv_f1"),
            F.min(fold_f1).alias("min_f1"),
            F.max(fold_f1).alias("max_f1"),
            F.max(F.when(F.isnull("fold"), F.col("f1"))).alias("holdout_f1"),
        )
    )
