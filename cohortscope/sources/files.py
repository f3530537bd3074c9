"""Path utilities built on the Hadoop FileSystem API."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Matches entries in a Spark output directory: part files, partition directories and hidden markers.
SPARK_OUTPUT_PATTERN = re.compile(r"part-|\w+=|[_.]")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with its scheme, for use outside Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if overwriting ``path`` would delete anything but Spark output."""
    unexpected_names = [
        name
        for name in _list_file_names(spark, path)
        if not SPARK_OUTPUT_PATTERN.match(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, so it is not earlier output to replace"
        )


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Return the integer values ``n`` of the ``path/column=n`` partitions in ascending order."""
    names = _list_file_names(spark, path)
    prefix = f"{column}="
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def _list_file_names(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
