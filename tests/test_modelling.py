"""Tests for modelling queries and end-to-end studies: held-out accuracy, invariants and restarts."""

import math
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope import cli
from cohortscope.models.boosting import BoostingSettings
from cohortscope.models.settings import ForestSettings
from cohortscope.operators.roc import compute_scorecard
from cohortscope.plans import modelling, modelling_sql
from cohortscope.plans.exports_sql import CLEAN_CSV_JOB
from cohortscope.sources.tables import read_table
from cohortscope.sources.workspace import Workspace
from cohortscope.study.experiment import Experiment
from tests.support import assert_same_rows, run_sql
from tests.training_rows import FEATURE_NAMES, training_frame


class JobRun(NamedTuple):
    result: DataFrame
    output: Workspace


@pytest.fixture(scope="module")
def n_usable(small_dir):
    return run_sql(small_dir, modelling_sql.MODEL_INPUT_TABLE)["bad_column"].null_count


def test_test_set_labels_do_not_leak_into_fit(spark, tmp_path):
    df = training_frame(spark).withColumns(
        {"exam_id": F.col("id"), "fold": F.nullifzero("fold")}
    )
    flipped_df = df.withColumn("label", F.expr("if(fold IS NULL, 1 - label, label)"))
    model, flipped_model = (
        Experiment(input_df, FEATURE_NAMES, Workspace(spark, str(tmp_path))).fit(
            ForestSettings(5)
        )
        for input_df in (df, flipped_df)
    )
    assert_same_rows(model.transform(df), flipped_model.transform(df))


def test_cli_writes_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)
    cli.main(["csv_rejected_lines", small_dir, str(tmp_path)])
    output = Workspace(spark, str(tmp_path))
    assert_same_rows(output.read("result"), output.read("quarantine"))
