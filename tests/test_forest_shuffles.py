"""Shuffle volume stays small during forest training."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscope.models import blocks, growth
from cohortscope.models.forest import fit_forest
from cohortscope.models.growth import Grower, MemoryLimits
from cohortscope.models.settings import ForestSettings
from tests.test_forest_costs import make_noisy_frame


def measure_outputs(spark, monkeypatch, target_schema, agg_expr):
    """Patch ``mapInArrow`` to record ``agg_expr`` over each output with ``target_schema``."""
    dataframe_cls = type(spark.range(0))
    measurements = []
    map_in_arrow = dataframe_cls.mapInArrow

    def spy(df, func, schema):
        output_df = map_in_arrow(df, func, schema)
        if schema == target_schema:
            measurements.append(output_df.agg(agg_expr).first()[0])
        return output_df

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy)
    return measurements


def test_each_task_emits_one_histogram_row_per_feature(spark, monkeypatch):
    row_counts = measure_outputs(spark, monkeypatch, growth.COUNT_SCHEMA, F.count("*"))
    grower = Grower.of(make_noisy_frame(spark, 2000), seed=1)
    list(grower.waves(ForestSettings(1, max_depth=1, max_features="1.0")))
    assert row_counts == [3 * grower.rows.rdd.getNumPartitions()]


def test_low_cardinality_features_are_bit_packed_for_subtree_shuffle(
    spark, monkeypatch
):
    bytes_per_row = F.sum(F.length("bins")) / F.sum(F.length("kinds"))
    sizes = measure_outputs(spark, monkeypatch, growth.SENT_SCHEMA, bytes_per_row)
    fit_forest(
        Grower.of(make_noisy_frame(spark, 2000), 1, MemoryLimits(branch_share=0.5)),
        ForestSettings(1),
    )
    assert sizes == [2]


@pytest.mark.parametrize(
    "bits", [[0], [15], [15, 1, 0, 1], [7, 1, 2, 8, 9, 10, 10, 6, 0, 15]]
)
def test_pack_bins_round_trip(bits):
    max_bins = 2 ** np.array(bits) - 1
    random_bins = np.random.default_rng(1).integers(0, max_bins + 1, (500, len(bits)))
    bins = np.vstack([random_bins, max_bins]).astype("i2")
    packed = blocks.pack_bins(np.ascontiguousarray(bins.T), bits)
    assert np.array_equal(blocks.unpack_bins(packed, bits), bins)
