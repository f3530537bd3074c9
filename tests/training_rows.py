"""Synthetic training data with ties, a constant feature, extreme values and conflicting labels."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortscope.session import create_small_dataframe

NUM_ROWS = 300
_rng = np.random.default_rng(11)
_columns = {
    "continuous": _rng.normal(size=NUM_ROWS),
    "binary": _rng.integers(0, 2, NUM_ROWS),
    "whole": _rng.integers(-200, 200, NUM_ROWS),
    "constant": np.ones(NUM_ROWS),
    "extreme": _rng.choice(
        [-1.7e308, -0.0, 0.0, 1.0, np.nextafter(1.0, 2), 1.7e308], NUM_ROWS
    ),
    "tenths": _rng.integers(0, 12, NUM_ROWS) / 10,
}

FEATURE_NAMES = list(_columns)
KEYS = np.arange(NUM_ROWS) * 7 - 100
VALUES = np.column_stack(list(_columns.values()))
LABELS = (VALUES[:, 0] + VALUES[:, 1] + _rng.normal(size=NUM_ROWS) > 0.5).astype(int)
VALUES[-20:] = VALUES[0]


def training_frame(spark: SparkSession) -> DataFrame:
    """Return the training data with columns ``id``, ``features``, ``label`` and ``fold`` (0-2)."""
    rows = zip(
        KEYS.tolist(),
        VALUES.tolist(),
        LABELS.tolist(),
        (np.arange(NUM_ROWS) % 3).tolist(),
    )
    return create_small_dataframe(
        spark, rows, "id long, features array<double>, label int, fold int"
    )
