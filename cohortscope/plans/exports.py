"""CSV ingestion and export: validate and load site exports, and write tables as CSV."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.clinical import (
    CLINICAL_COLUMNS,
    KEY_COL,
    LABEL_COL,
    NUMERIC_CODED_FEATURES,
)
from cohortscope.plans.inputs import read_export_chunks, load_parsed_exports
from cohortscope.sources import csv_exports
from cohortscope.sources.csv_table import read_csv, write_csv
from cohortscope.sources.tables import read_table
from cohortscope.sources.workspace import Workspace
from cohortscope.study.intake import clean_rows, load_rows


def csv_read_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all exports as typed rows, handling varying column order, padding and null tokens."""
    return csv_exports.accepted_rows(load_parsed_exports(spark, data_dir))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's header and count its padded, missing and duplicate column names."""
    chunks = read_export_chunks(spark, data_dir, balance=False)
    return csv_exports.check_headers(chunks, CLINICAL_COLUMNS)


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every data line that cannot be loaded, with its file and rejection reason."""
    rejected_df = csv_exports.rejected_lines(load_parsed_exports(spark, data_dir))
    return Workspace.open(spark, "csv_rejected_lines", output_dir).write(
        "quarantine", rejected_df
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and role of each export's columns, to detect text in numeric columns."""
    chunks = read_export_chunks(spark, data_dir)
    return csv_exports.infer_columns(chunks, LABEL_COL, NUMERIC_CODED_FEATURES)


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exams as CSV with a header and read them back."""
    exams = read_table(spark, data_dir, "exams").select(KEY_COL, *CLINICAL_COLUMNS)
    path = Workspace.open(spark, "csv_round_trip", output_dir).path("exams_csv")
    write_csv(exams, path)
    return read_csv(spark, path, exams.schema)


def clean_csv_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the exports, write the CSV used as modelling input, and return its rows."""
    workspace = Workspace.open(spark, "clean_csv_job", output_dir)
    return clean_rows(
        load_rows(load_parsed_exports(spark, data_dir), workspace), workspace
    ).csv
