"""Shared loaders that read and preprocess the input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cohortscope.clinical import (
    CLINICAL_SCHEMA,
    HEADER_ALIASES,
    SITE_COL,
    STANDARD_CODES,
    STRING_FEATURES,
    ZERO_AS_MISSING_COLUMNS,
    masking_rules,
)
from cohortscope.operators.cleaning import impute_medians, mask_values
from cohortscope.operators.encoding import encode_categories
from cohortscope.operators.selection import columns_of_type
from cohortscope.session import create_small_dataframe
from cohortscope.sources import csv_exports
from cohortscope.sources.tables import has_table, read_table, stream_table

log = logging.getLogger(__name__)


def imputed_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exams, imputing zero placeholders with the exact median of the non-zero values."""
    return impute_medians(read_table(spark, data_dir, "exams"), ZERO_AS_MISSING_COLUMNS)


def masked_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exams with invalid measurements set to null."""
    return mask_values(read_table(spark, data_dir, "exams"), masking_rules())


def codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``codebook`` table, falling back to the standard codes if it does not exist."""
    if has_table(spark, data_dir, "codebook"):
        return read_table(spark, data_dir, "codebook")
    log.warning("%s has no codebook table, so the standard codes apply", data_dir)
    rows = [
        (feature, category, code)
        for feature, categories in STANDARD_CODES.items()
        for code, category in enumerate(categories)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, category string, code int"
    )


def load_encoded_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the imputed exams with their string features encoded using the codebook."""
    exams = imputed_exams(spark, data_dir)
    return encode_categories(exams, codebook(spark, data_dir), STRING_FEATURES)


def load_panels_and_markers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return the lab panels and their marker column names (all columns of type double)."""
    panels = read_table(spark, data_dir, "lab_panels")
    return panels, columns_of_type(panels, "double")


def read_export_chunks(
    spark: SparkSession, data_dir: str, balance: bool = True
) -> DataFrame:
    """Read site exports in chunks from ``exam_files``, falling back to CSVs in ``data_dir``."""
    if _has_raw_csv_exports(spark, data_dir):
        return csv_exports.rename_headers(
            csv_exports.chunk_folder(spark, data_dir), HEADER_ALIASES
        )
    files = read_table(spark, data_dir, "exam_files").select("file_id", "body")
    chunks = csv_exports.chunk_bodies(files)
    return csv_exports.balanced(chunks) if balance else chunks


def load_parsed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export data line into a typed exam row, or tag it with a rejection reason."""
    return csv_exports.parse_lines(read_export_chunks(spark, data_dir), CLINICAL_SCHEMA)


def stream_exports(spark: SparkSession, data_dir: str) -> csv_exports.Arrivals:
    """Stream site exports from ``exam_files``, falling back to CSVs in ``data_dir``."""
    if _has_raw_csv_exports(spark, data_dir):
        file_names, chunk_batch = csv_exports.stream_folder(spark, data_dir)
        return csv_exports.Arrivals(
            file_names,
            lambda batch: csv_exports.rename_headers(
                chunk_batch(batch), HEADER_ALIASES
            ),
        )
    files = stream_table(spark, data_dir, "exam_files").select(
        "file_id", SITE_COL, "body"
    )
    return csv_exports.Arrivals(
        files, lambda batch: csv_exports.balanced(csv_exports.chunk_bodies(batch))
    )


def _has_raw_csv_exports(spark: SparkSession, data_dir: str) -> bool:
    is_table_missing = not has_table(spark, data_dir, "exam_files")
    if is_table_missing:
        log.warning(
            "%s has no exam_files table, so its own files are read as exports", data_dir
        )
    return is_table_missing
