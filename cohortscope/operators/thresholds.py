"""Decision threshold tuning for binary classifiers.

The input has ``label``, ``score`` and ``fold``, which is null for test rows. A row is valid if its
label is 0 or 1 and its score is finite. A score at or above the threshold is predicted positive.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    f1,
    predicted_class,
    divide_or_zero,
)
from cohortscope.functions.values import is_binary, is_finite
from cohortscope.operators.lookup import lookup_join
from cohortscope.operators.ordering import running_totals
from cohortscope.session import truncate_lineage

# Thresholds whose mean F1 is within this tolerance of the best are treated as tied.
F1_TOLERANCE = Decimal("1e-12")


def find_best_thresholds(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find each group's highest ``threshold`` that maximises mean F1 across folds (``cv_f1``).

    Every distinct score is evaluated without cross-joining scores and folds: a fold's F1 changes
    only at its own scores, so the sum across folds is a running total of those deltas. The deltas
    are summed as decimals to avoid accumulating rounding error.
    """
    train_df = _filter_valid_scores(scores).filter("fold IS NOT NULL")
    score_desc = [F.desc("score")]
    counts = train_df.groupBy(*by, "fold", "score").agg(
        F.count("*").alias("rows"), F.sum("label").alias("hits")
    )
    fold_totals = running_totals(counts, ["rows", "hits"], score_desc, [*by, "fold"])

    def fold_f1(tp: Column, n_predicted: Column) -> Column:
        return divide_or_zero(2 * tp, n_predicted + F.col("hits_total")).cast(
            "decimal(17, 16)"
        )

    tp = F.col("hits_so_far")
    n_predicted = F.col("rows_so_far")
    f1_delta = fold_f1(tp, n_predicted) - fold_f1(
        tp - F.col("hits"), n_predicted - F.col("rows")
    )
    deltas = fold_totals.groupBy(*by, "score").agg(
        F.sum(f1_delta).alias("f1"),
        F.count_if(n_predicted == F.col("rows")).alias("folds"),
    )
    totals = running_totals(deltas, ["f1", "folds"], score_desc, by)
    candidates = truncate_lineage(
        totals.select(*by, "score", "f1_so_far", "folds_total")
    )

    max_f1_df = truncate_lineage(
        candidates.groupBy(*by).agg(F.max("f1_so_far").alias("peak"))
    )
    is_best = F.col("peak") - F.col("f1_so_far") <= F.col("folds_total") * F1_TOLERANCE
    mean_f1 = F.col("f1_so_far").cast("double") / F.col("folds_total")
    best = lookup_join(candidates, max_f1_df, by).filter(is_best).groupBy(*by)
    return best.agg(
        F.max("score").alias("threshold"), F.max_by(mean_f1, "score").alias("cv_f1")
    )


def evaluate_thresholds(
    scores: DataFrame, thresholds: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add test-set confusion counts, ``test_f1`` and ``default_f1`` to stored thresholds.

    ``default_f1`` predicts 1 for scores above 0.5. Both F1 values are null without test rows.
    """
    test_df = lookup_join(
        _filter_valid_scores(scores).filter("fold IS NULL"), thresholds, by
    )
    test_df = test_df.withColumn(
        "prediction", (F.col("score") >= F.col("threshold")).cast("int")
    )
    label = F.col("label")
    default_prediction = predicted_class(F.col("score"))
    default_f1 = divide_or_zero(
        2 * F.sum(label * default_prediction), F.sum(label + default_prediction)
    )
    counts = test_df.groupBy(*by).agg(
        *confusion_counts(), default_f1.alias("default_f1")
    )
    metrics = counts.select(*by, *CONFUSION_CELLS, f1().alias("test_f1"), "default_f1")
    return thresholds.join(metrics, list(by), "left").fillna(0, list(CONFUSION_CELLS))


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(is_binary("label") & is_finite("score"))
