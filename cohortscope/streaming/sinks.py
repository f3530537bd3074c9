"""Exactly-once sinks that keep a stored table in sync with a stream."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohortscope.operators.selection import newest_per_key
from cohortscope.session import truncate_lineage, create_small_dataframe
from cohortscope.sources.files import list_partition_values
from cohortscope.sources.keyed_table import KeyedTable
from cohortscope.sources.versions import VersionedTable
from cohortscope.sources.workspace import Workspace

# State is unbounded without a watermark, so keep it on disk (RocksDB) with changelog checkpointing.
STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_DEFAULTS = {
    f"{STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

# A streaming query copies the session config on startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Sink:
    """A streaming sink that writes to the workspace table ``name``.

    Each method processes all available data and then returns, or keeps running if given a trigger
    ``interval`` such as ``"5 minutes"``. Offsets and state are checkpointed in the workspace, so a
    later call resumes without losing or duplicating rows. No watermark is set, so late data is
    never dropped.
    """

    workspace: Workspace
    name: str
    interval: str | None = None

    def append(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Append each micro-batch after applying ``transform``, which may use batch-only operations.

        Each micro-batch is written to a ``batch=N`` partition and is included only once complete.
        """
        spark = self.workspace.spark
        resumed = replace(self.workspace, resumes=True)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Consume the batch exactly once to keep upstream stateful operators consistent.
            checkpointed_df = truncate_lineage(batch_df)
            resumed.stage(
                f"{self.name}/batch={batch_id}", lambda: transform(checkpointed_df)
            )

        self.for_each_batch(stream_df, write_batch)
        batch_ids_desc = reversed(list_partition_values(spark, self._path, "batch"))
        last_complete_id = next(
            (n for n in batch_ids_desc if resumed.has(f"{self.name}/batch={n}")), None
        )
        if last_complete_id is None:
            return transform(
                create_small_dataframe(spark, [], stream_df.schema.toDDL())
            )
        return (
            resumed.read(self.name).filter(f"batch <= {last_complete_id}").drop("batch")
        )

    def refresh(
        self,
        agg_df: DataFrame,
        finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply ``finalize`` to the running aggregate and publish a new version after each batch."""
        table = VersionedTable(self.workspace.spark, self._path)

        def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
            table.publish(finalize(batch_df))

        self._run(agg_df.writeStream.outputMode("complete").foreachBatch(publish_batch))
        return table.read(finalize(agg_df).schema)

    def accumulate(
        self,
        updates_df: DataFrame,
        to_delta: Callable[[DataFrame], DataFrame],
        merge: Callable[[DataFrame], DataFrame],
        finalize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Incrementally maintain and publish a small summary of a large running aggregate.

        Unlike ``refresh``, each batch emits only its updated keys. ``to_delta`` converts these to
        summary rows, ``merge`` adds them to the previous batch's summary, and ``finalize`` is
        applied to the result before it is published.
        """
        spark = self.workspace.spark
        resumed = replace(self.workspace, resumes=True)
        table = VersionedTable(spark, self._path)
        summaries = resumed.section(f"sums/{self.name}")
        empty_df = to_delta(
            create_small_dataframe(spark, [], updates_df.schema.toDDL())
        )

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Consume the batch exactly once, even on replay, to keep aggregation state consistent.
            delta_df = truncate_lineage(to_delta(batch_df))
            previous_df = (
                summaries.read(f"batch={batch_id - 1}") if batch_id else empty_df
            )
            summary_df = summaries.stage(
                f"batch={batch_id}", lambda: merge(previous_df.unionByName(delta_df))
            )
            table.publish(finalize(summary_df))

        self._run(
            updates_df.writeStream.outputMode("update").foreachBatch(publish_batch)
        )
        return table.read(finalize(empty_df).schema)

    def upsert_newest(
        self, stream_df: DataFrame, key: str, version: Sequence[str]
    ) -> DataFrame:
        """Upsert the row with the highest ``version`` for each key. Batch replays are idempotent."""
        deduplicate = partial(newest_per_key, key=key, version=version)
        table = KeyedTable(
            self.workspace.spark, self._path, stream_df.schema, key, deduplicate
        )
        self.for_each_batch(
            stream_df, lambda batch_df, _batch_id: table.upsert(batch_df)
        )
        return table.read()

    def for_each_batch(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``write_batch(batch_df, batch_id)``, which must be idempotent, on each micro-batch."""
        self._run(stream_df.writeStream.foreachBatch(write_batch))

    @property
    def _path(self) -> str:
        return self.workspace.path(self.name)

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = self.workspace.path(f"progress/{self.name}")
        with _QUERY_START_LOCK, _session_defaults(self.workspace.spark, STATE_DEFAULTS):
            query = writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Apply ``defaults`` to any unset config keys for the duration of a ``with`` block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
