"""ROC curves and AUC.

The input has ``label`` and ``score`` columns. A row is valid if its label is 0 or 1 and its score
is finite. A score at or above the threshold is predicted positive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.metrics import (
    CONFUSION_CELLS,
    accuracy,
    confusion_counts,
    f1,
    is_evaluable,
    confusion_total,
)
from cohortscope.functions.values import double_array_sql, is_binary, is_finite
from cohortscope.operators.ordering import SlicedRows, running_totals

CLASS_COUNTS = ("negatives", "positives")

# Number of quantiles and sketch accuracy used to summarise each class. These bound the error in
# TPR and FPR at 1/4000 + 1/10000, and the error in AUC at twice that: 0.0007.
SUMMARY_POINTS = 2_000
SKETCH_ACCURACY = 10_000


def roc_points(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC curve from (0, 0), dropping intermediate points between equal steps."""
    counts = _score_counts(scores.filter(_has_valid_score()), by)
    step = F.struct(*CLASS_COUNTS)
    sliced = SlicedRows.of(counts, [F.desc("score")], by).with_neighbours(step)
    keep_point = F.col("is_first") | ~step.eqNullSafe(F.col("next_value"))
    totals = sliced.running_totals(
        {
            "fp": F.col("negatives"),
            "tp": F.col("positives"),
            "points": keep_point.cast("int"),
        }
    )

    point = F.expr(
        "(points_so_far AS point_no, score AS threshold, fp_so_far AS fp, tp_so_far AS tp)"
    )
    origin = F.expr(
        "(0L AS point_no, double('infinity') AS threshold, 0L AS fp, 0L AS tp)"
    )
    points = F.when(F.col("is_first"), F.array(origin, point)).otherwise(F.array(point))
    return (
        totals.filter(keep_point)
        .select(*by, F.inline(points), "fp_total", "tp_total")
        .withColumns(
            {
                "fpr": F.try_divide("fp", "fp_total"),
                "tpr": F.try_divide("tp", "tp_total"),
            }
        )
        .drop("fp_total", "tp_total")
    )


def roc_areas(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts and exact ``auc`` per group. AUC is null if either class is missing."""
    cumulative_counts = running_totals(
        _score_counts(scores, by), ["positives"], [F.desc("score")], by
    )
    return cumulative_counts.groupBy(*by).agg(
        F.zeroifnull(F.sum("positives")).alias("n_positive"),
        F.zeroifnull(F.sum("negatives")).alias("n_negative"),
        _auc().alias("auc"),
    )


def compute_scorecard(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, accuracy, F1 and AUC in one scan of rows with a ``prediction``."""
    counts = _score_counts(
        scores.filter(_has_valid_score() & is_evaluable()), by, *confusion_counts()
    )
    cumulative_counts = running_totals(counts, ["positives"], [F.desc("score")], by)
    totals = cumulative_counts.groupBy(*by).agg(
        *[F.zeroifnull(F.sum(cell)).alias(cell) for cell in CONFUSION_CELLS],
        _auc().alias("auc"),
    )
    return totals.select(
        *by,
        confusion_total().alias("n_rows"),
        *CONFUSION_CELLS,
        accuracy().alias("accuracy"),
        f1().alias("f1"),
        "auc",
    )


def approximate_roc(
    scores: DataFrame, by: Sequence[str] = (), steps: int = 100
) -> DataFrame:
    """Approximate the ROC curve at evenly spaced FPR values, and its AUC, both to within 0.001.

    A single scan builds a quantile sketch per class. Later stages process ``2 * SUMMARY_POINTS``
    rows per group, so standard windows are sufficient. Groups missing a class are omitted.
    """
    midpoints = double_array_sql(
        (i + 0.5) / SUMMARY_POINTS for i in range(SUMMARY_POINTS)
    )
    sketch = F.percentile_approx("score", F.expr(midpoints), SKETCH_ACCURACY)
    class_quantiles = (
        scores.filter(_has_valid_score())
        .groupBy(*by, "label")
        .agg(sketch.alias("points"))
    )
    counts = _score_counts(class_quantiles.withColumn("score", F.explode("points")), by)

    group_window = Window.partitionBy(*by)
    score_desc_window = group_window.orderBy(F.desc("score"))
    segments = counts.withColumns(
        {f"{name}_so_far": F.sum(name).over(score_desc_window) for name in CLASS_COUNTS}
    ).withColumns(
        {
            "auc": F.sum(_concordant_pairs()).over(group_window) / SUMMARY_POINTS**2,
            "has_both": F.sum(F.expr("negatives + positives")).over(group_window)
            == 2 * SUMMARY_POINTS,
        }
    )

    # Interpolate each curve segment at the FPR grid points it spans.
    segment_end = F.col("negatives_so_far")
    first_point = F.ceil(
        (segment_end - F.col("negatives")) * steps / SUMMARY_POINTS
    ).cast("int")
    last_point = F.floor(segment_end * steps / SUMMARY_POINTS).cast("int")
    remaining_fraction = F.try_divide(
        segment_end - F.col("point_no") * SUMMARY_POINTS / steps, F.col("negatives")
    )
    interpolated_tp = F.col("positives_so_far") - F.zeroifnull(
        remaining_fraction
    ) * F.col("positives")
    return (
        segments.filter(F.col("has_both") & (first_point <= last_point))
        .withColumn("point_no", F.explode(F.sequence(first_point, last_point)))
        .groupBy(*by, "point_no", (F.col("point_no") / steps).alias("fpr"))
        .agg(
            (F.max(interpolated_tp) / SUMMARY_POINTS).alias("tpr"),
            F.max("auc").alias("auc"),
        )
    )


def _has_valid_score() -> Column:
    return is_binary("label") & is_finite("score")


def _score_counts(
    scores: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count each class per distinct score. Invalid rows get a null score and are not counted."""
    class_counts = [
        F.count_if(_has_valid_score() & (F.col("label") == label)).alias(name)
        for label, name in enumerate(CLASS_COUNTS)
    ]
    score = F.when(_has_valid_score(), F.col("score").cast("double")).alias("score")
    return scores.groupBy(*by, score).agg(*class_counts, *extra_aggs)


def _concordant_pairs() -> Column:
    """Count the pairs in which a positive outranks a negative at this score; ties count as half."""
    return F.col("negatives") * (F.col("positives_so_far") - F.col("positives") / 2)


def _auc() -> Column:
    total_pairs = F.sum("negatives").cast("double") * F.sum("positives")
    return F.try_divide(F.sum(_concordant_pairs()), total_pairs)
