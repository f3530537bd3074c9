"""SparkSession setup and helpers that depend on the cluster configuration."""

import atexit
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
SMALL_INPUT_BYTES_PER_CORE = 16 * 2**20

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression dominates planning time for wide queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library does not require them."""
    builder = SparkSession.builder.appName("cohortscope")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then gets a new temporary folder,
    which is removed when the program ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="cohortscope-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        shared_dir = temp_dir.name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def truncate_lineage(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so executor loss cannot change it."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_and_free_shuffles(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` and delete its upstream shuffle files.

    Spark otherwise keeps them until the next garbage collection, so a long job would need disk
    space for all of its steps combined rather than just the largest. Do not reuse ``frame``.
    """
    checkpointed_df = truncate_lineage(frame)
    frame.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would use under half the cores, before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


class _CloudPickleWrapper:
    """Serializes a value with cloudpickle so that executors need not import its classes."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


@contextmanager
def broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size to the executors for the duration of a ``with`` block."""
    broadcast_var = spark.sparkContext.broadcast(_CloudPickleWrapper(value))
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run the independent Spark jobs ``action(item)`` concurrently; return results in input order.

    On failure, jobs that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
