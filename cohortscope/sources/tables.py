"""Readers for input tables, each a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.sources.files import exists, is_folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory."""
    return exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    path = table_path(data_dir, name)
    if not is_folder(spark, path):
        # The file stream source rejects a single file path but accepts a glob matching only it.
        path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path)
