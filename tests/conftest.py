"""Shared pytest fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cohortscope.clinical import CLINICAL_SCHEMA
from cohortscope.session import create_small_dataframe
from tests.awkward_tables import write_edge_case_table
from tests.support import TABLES, start_session

# Ten synthetic exams covering zeros, negatives, ties and values at each flag's threshold.
TEN_EXAMS = [
    (1, 34, "F", "ATA", 118, 182, 0, "Normal", 178, "N", 0.0, "Up", 0),
    (2, 41, "M", "NAP", 129, 239, 0, "Normal", 165, "N", 0.9, "Up", 0),
    (3, 49, "F", "ATA", 130, 205, 0, "ST", 160, "N", -0.5, "Up", 0),
    (4, 50, "M", "TA", 122, 0, 1, "LVH", 150, "N", 0.0, "Flat", 0),
    (5, 58, "M", "ASY", 136, 240, 0, "Normal", 142, "Y", 1.0, "Up", 0),
    (6, 45, "M", "ASY", 0, 0, 1, "ST", 138, "Y", 1.5, "Flat", 1),
    (7, 50, "M", "NAP", 140, 266, 0, "Normal", 150, "N", -0.1, "Flat", 1),
    (8, 61, "F", "ASY", 152, 301, 1, "LVH", 112, "Y", 2.4, "Down", 1),
    (9, 66, "M", "ASY", 145, 243, 0, "Normal", 104, "Y", 1.0, "Flat", 1),
    (10, 74, "M", "ASY", 160, 288, 1, "LVH", 96, "Y", 3.1, "Down", 1),
]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_session()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name in TABLES:
        write_edge_case_table(
            name, pq.read_schema(f"{small_dir}/{name}.parquet"), data_dir
        )
    return str(data_dir)


@pytest.fixture
def ten_exams(spark: SparkSession) -> DataFrame:
    return create_small_dataframe(
        spark, TEN_EXAMS, f"exam_id long, {CLINICAL_SCHEMA.toDDL()}"
    )
