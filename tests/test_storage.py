"""Tests for CSV files on disk, output directories and table upserts."""

import gzip
import io
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortscope.clinical import CLINICAL_COLUMNS, HEADER_ALIASES
from cohortscope.plans import exports
from cohortscope.session import get_shared_dir
from cohortscope.sources.workspace import Workspace
from tests.support import assert_same_rows, by_key, session_settings


def test_csv_directory_matches_exam_files_table(spark, small_dir, tmp_path):
    for file in pq.read_table(f"{small_dir}/exam_files.parquet").to_pylist():
        (tmp_path / f"{file['file_id']}.csv").write_bytes((file["body"] or "").encode())
    for query in (exports.csv_read_typed, exports.csv_rejected_lines):
        directory_df = query(spark, str(tmp_path)).drop("file_name")
        assert_same_rows(directory_df, query(spark, small_dir).drop("file_id"))


def test_csv_header_check_and_schema_inference(spark, tmp_path):
    # Synthetic test data.
    (tmp_path / "a.csv").write_text(
        "age, age ,fasting_bs,heart_disease,x\n1,2.5,0,1,NA\nNA,3,1,a,\n1"
    )
    (header,) = exports.csv_header_check(spark, str(tmp_path)).collect()
    assert header == ("a.csv", "colliding", 5, 1, 9, 1, 3)
    columns = sorted(exports.csv_infer_schema(spark, str(tmp_path)).collect())
    assert [row[2:] for row in columns] == [
        ("age", "integer", "numeric", 1, 1),
        ("age", "double", "numeric", 2, 0),
        ("fasting_bs", "integer", "categorical", 2, 0),
        ("heart_disease", "string", "label", 2, 0),
        ("x", "double", "numeric", 0, 2),
    ]


def test_large_csv_file_is_split_into_multiple_partitions(spark, tmp_path):
    # Synthetic test data: exams that differ only in age, with the columns in reverse order.
    lines = [f"1,Up,0.5,N,170,ST,0,200,120,ATA,M,{age}" for age in range(500)]
    (tmp_path / "a.csv").write_text(
        "\n".join([",".join(reversed(HEADER_ALIASES)), *lines])
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        exams_df = exports.csv_read_typed(spark, str(tmp_path))
        assert exams_df.rdd.getNumPartitions() > 3
        assert sorted(by_key(exams_df, "age")) == list(range(500))


def test_empty_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        exports.csv_read_typed(spark, str(tmp_path))


def test_malformed_lines_get_first_matching_rejection_reason(spark, tmp_path):
    # Synthetic test data with deliberately corrupted lines.
    valid_line = '40,M,"A, ""B""",NA,"200",0, ST,170,N,-0.5,Up,0'
    reasons = {
        valid_line.replace("40", "4.0").replace("170", ">400"): ("number", "age"),
        valid_line.replace("170", "2147483648"): ("number", "max_hr"),
        valid_line.replace("-0.5", "1e3"): ("number", "oldpeak"),
        valid_line.replace("Up", 'U"p').replace("40", "x"): ("shape", None),
        valid_line + ",": ("shape", None),
    }
    (tmp_path / "a.csv").write_text(
        "\r\n".join([",".join(HEADER_ALIASES), valid_line, "", *reasons])
    )
    rejected = by_key(exports.csv_rejected_lines(spark, str(tmp_path)), "line")
    assert {line: row[2:] for line, row in rejected.items()} == reasons
    (accepted,) = exports.csv_read_typed(spark, str(tmp_path)).collect()
    assert accepted[1:] == (
        40,
        "M",
        'A, "B"',
        None,
        200,
        0,
        " ST",
        170,
        "N",
        -0.5,
        "Up",
        0,
    )


@pytest.mark.parametrize("job", [exports.csv_round_trip, exports.clean_csv_job])
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_result = job(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), first_result)


def test_resume_reuses_only_completed_stages(spark, tmp_path):
    df = spark.range(3)
    fresh = Workspace(spark, str(tmp_path))
    workspace = fresh.resuming(df)
    workspace.stage("finished", lambda: df)
    with pytest.raises(PySparkException):
        workspace.stage(
            "broken", lambda: df.where(F.assert_true(F.col("id") < 2).isNull())
        )

    resumed = fresh.resuming(df.repartition(2))
    assert resumed.stage("finished", lambda: spark.range(9)).count() == 3
    assert resumed.stage("broken", lambda: spark.range(9)).count() == 9
    assert fresh.stage("finished", lambda: spark.range(9)).count() == 9
    with pytest.raises(ValueError, match="other inputs"):
        fresh.resuming(spark.range(4))


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
