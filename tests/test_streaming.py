"""Streaming results match batch results regardless of arrival order, restarts and replays."""

import shutil
import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from cohortscope.models.boosting import BoostingSettings
from cohortscope.models.forest import GiniForest
from cohortscope.models.growth import MemoryLimits
from cohortscope.models.settings import ForestSettings
from cohortscope.plans.exports_sql import CSV_READ_TYPED, CSV_REJECTED_LINES
from cohortscope.sources.tables import read_table, stream_table
from cohortscope.sources.workspace import Workspace
from cohortscope.streaming.sinks import Sink
from tests.support import TABLES, assert_same_rows
from tests.training_rows import training_frame


def run_with_restarts(source_dir, table_name, work_dir, run_stream):
    """Stream a table in two random halves, simulating a crash after the first is written but not committed."""
    data_dir = work_dir / "data"
    output_dir = work_dir / "output"
    landing_dir = data_dir / f"{table_name}.parquet"
    landing_dir.mkdir(parents=True)
    for name in set(TABLES) - {table_name}:
        shutil.copyfile(
            Path(source_dir, f"{name}.parquet"), data_dir / f"{name}.parquet"
        )
    table = pq.read_table(Path(source_dir, f"{table_name}.parquet"))
    first_half, second_half = np.array_split(
        np.random.default_rng(2).permutation(table.num_rows), 2
    )

    pq.write_table(table.take(first_half), landing_dir / "first.parquet")
    run_stream(str(data_dir), str(output_dir))
    commits = list(output_dir.glob("progress/*/commits/*"))
    assert commits
    for commit in commits:
        commit.unlink()
    pq.write_table(table.take(second_half), landing_dir / "second.parquet")
    return run_stream(str(data_dir), str(output_dir))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


def test_stream_scoring_with_forest_too_large_to_broadcast(spark, tmp_path):
    df = training_frame(spark)
    df.write.parquet(f"{tmp_path}/rows.parquet")
    forest = GiniForest(
        ForestSettings(3), "id", limits=MemoryLimits(model_bytes=0)
    ).fit(df)
    sink = Sink(Workspace(spark, f"{tmp_path}/output"), "scores")
    streamed_df = sink.append(
        stream_table(spark, str(tmp_path), "rows"), forest.transform
    )
    assert_same_rows(streamed_df, forest.transform(df))
