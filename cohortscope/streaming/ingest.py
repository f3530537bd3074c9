"""Streaming ingestion of CSV exports into a typed table, a quarantine table and a file manifest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortscope.session import cached, truncate_lineage
from cohortscope.sources import csv_exports
from cohortscope.streaming.sinks import Sink


def ingest_exports(
    source: csv_exports.Arrivals, schema: StructType, label_col: str, sink: Sink
) -> DataFrame:
    """Ingest a stream of files, each delivered atomically, and return the file manifest.

    The manifest is the sink's table. Like the ``accepted`` and ``quarantine`` tables, it is
    partitioned by batch. Replays are idempotent: a replayed batch contains the same files and
    overwrites its own partitions. The manifest is written last, so any file it lists has been
    fully written to the other two tables.
    """
    workspace = sink.workspace
    key_schema = source.files.drop("body").schema
    manifest_ddl = f"{key_schema.toDDL()}, n_accepted long, n_rejected long, n_positive long, batch long"

    def read_manifest() -> DataFrame:
        return workspace.read_or_empty(sink.name, StructType.fromDDL(manifest_ddl))

    def build_manifest(parsed_df: DataFrame, batch_id: int) -> DataFrame:
        is_accepted = csv_exports.is_accepted()
        file_counts_df = parsed_df.groupBy(*key_schema.names).agg(
            F.count_if(is_accepted).alias("n_accepted"),
            F.count("reason").alias("n_rejected"),
            F.count_if(is_accepted & (F.col(label_col) == 1)).alias("n_positive"),
        )
        is_known_empty = f"n_accepted = 0 AND n_rejected = 0 AND batch < {batch_id}"
        return file_counts_df.join(
            truncate_lineage(read_manifest().filter(is_known_empty)),
            key_schema.names,
            "anti",
        )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            csv_exports.parse_lines(source.chunk(batch_df), schema)
        ) as parsed_df:
            workspace.write(
                f"accepted/batch={batch_id}", csv_exports.accepted_rows(parsed_df)
            )
            workspace.write(
                f"quarantine/batch={batch_id}", csv_exports.rejected_lines(parsed_df)
            )
            workspace.write(
                f"{sink.name}/batch={batch_id}", build_manifest(parsed_df, batch_id)
            )

    sink.for_each_batch(source.files, ingest_batch)
    return read_manifest().drop("batch")
