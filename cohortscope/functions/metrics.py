"""Classification metrics as expressions over confusion matrix counts. Label 1 is positive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortscope.functions.values import is_binary

# The (label, prediction) pair for each confusion matrix cell.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def is_evaluable() -> Column:
    """Check whether a row has both a valid ``label`` and a valid ``prediction``."""
    return is_binary("label") & is_binary("prediction")


def predicted_class(score: Column) -> Column:
    """Return 1 if the score exceeds 0.5 and 0 otherwise, or null if the score is null."""
    return (score > 0.5).cast("int")


def confusion_counts() -> list[Column]:
    """Return ``tn``, ``fp``, ``fn`` and ``tp`` aggregates over ``label`` and ``prediction``."""
    return [
        F.count_if(
            (F.col("label") == label) & (F.col("prediction") == prediction)
        ).alias(name)
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 if undefined, as is conventional for precision, recall and F1."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def confusion_total() -> Column:
    """Return the sum of the four confusion matrix counts."""
    return F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")


def accuracy() -> Column:
    """Return the fraction of correct predictions, or null if there are no evaluable rows."""
    return F.try_divide(F.col("tn") + F.col("tp"), confusion_total())


def f1(correct_col: str = "tp") -> Column:
    """Return the F1 score for label 1, or for label 0 with ``correct_col="tn"``."""
    numerator = 2 * F.col(correct_col)
    return divide_or_zero(numerator, numerator + F.col("fp") + F.col("fn"))
