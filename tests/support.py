"""Helpers for comparing Spark results with DuckDB and for building small tables."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from cohortscope.session import build_session

TABLES = (
    "exams",
    "exam_files",
    "exam_feed",
    "lab_panels",
    "model_scores",
    "search_trials",
    "codebook",
)


def start_session() -> SparkSession:
    """Start a local SparkSession for tests."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, which the JVM's optimizing JIT only slows down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with open_tables(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order and small floating-point differences."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, actual.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def by_key(df: DataFrame, *keys: str) -> dict:
    """Collect a small DataFrame into a dict of rows by unique key (a tuple for composite keys)."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not a key"
    return rows_by_key


def column(df: DataFrame, name: str, order: str) -> list:
    """Collect one column of a small DataFrame, sorted by the ``order`` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings within a ``with`` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_queries_concurrently(
    queries: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, Future[pa.Table]]:
    """Run independent queries concurrently to hide the latency of their many small jobs.

    Blocks until all queries finish. A query's exception is raised only when ``result()`` is
    called on its future.
    """
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda query: query().toArrow(), query)
            for name, query in queries.items()
        }


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.field(i).type),
    )
    rows = zip(*[values.to_pylist() for values in table.columns])
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in sort_indices])


def _sort_key(value: object) -> str:
    if isinstance(value, datetime):
        return repr(value.timestamp())
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return type(got) is type(wanted) and got == wanted
