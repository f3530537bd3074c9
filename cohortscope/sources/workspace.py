"""A job's output directory of named Parquet tables, some of which serve as stage checkpoints."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortscope.session import new_run_dir, run_concurrently, create_small_dataframe
from cohortscope.sources.files import is_write_complete, is_folder, require_replaceable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """A directory on shared storage with one subdirectory per table."""

    spark: SparkSession
    root: str
    resumes: bool = False

    @classmethod
    def open(
        cls, spark: SparkSession, job_name: str, output_dir: str | None = None
    ) -> "Workspace":
        """Open a workspace at ``output_dir``, defaulting to a new run directory for the job."""
        root = (
            str(output_dir).rstrip("/") if output_dir else new_run_dir(spark, job_name)
        )
        log.info("%s writes to %s", job_name, root)
        return cls(spark, root)

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.root}/{name}"

    def section(self, name: str) -> "Workspace":
        """Return a workspace rooted at the subdirectory ``name``."""
        return replace(self, root=self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the table has been completely written."""
        return is_write_complete(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read an existing table."""
        return self.spark.read.parquet(self.path(name))

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a table with ``schema``, or return an empty DataFrame if it does not exist yet."""
        if not is_folder(self.spark, self.path(name)):
            return create_small_dataframe(self.spark, [], schema.toDDL())
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the entire table with ``df`` and return the stored copy."""
        require_replaceable(self.spark, self.path(name))
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path(name), mode="overwrite", partitionBy=partition_by)
        return self.read_or_empty(name, df.schema)

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write ``build()`` to the table, or reuse the completed table when resuming."""
        return self.read(name) if self.can_skip(name) else self.write(name, build())

    def divide(self, name: str, df: DataFrame, by: str) -> DataFrame:
        """Write ``df`` as a resumable stage partitioned by the column ``by``, in a single pass."""
        if self.can_skip(name):
            return self.read_or_empty(name, df.schema)
        return self.write(name, df, partition_by=by)

    def stages(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Run independent stages concurrently."""
        tables = run_concurrently(
            self.spark, lambda item: self.stage(*item), builders.items()
        )
        return dict(zip(builders, tables))

    def can_skip(self, name: str) -> bool:
        """Return whether this run is resuming and the table is already complete."""
        is_reusable = self.resumes and self.has(name)
        if is_reusable:
            log.info("keeping finished stage %s", self.path(name))
        return is_reusable

    def resuming(self, *inputs: DataFrame, settings: str = "") -> "Workspace":
        """Return a workspace that reuses completed stages; raise if inputs or settings changed."""
        run_fingerprint = " ".join([*(fingerprint(df) for df in inputs), settings])
        resumed = replace(self, resumes=True)
        fingerprint_df = create_small_dataframe(
            self.spark, [(run_fingerprint,)], "fingerprint string"
        )
        if (
            resumed.stage("inputs", lambda: fingerprint_df).first().fingerprint
            != run_fingerprint
        ):
            raise ValueError(
                f"{self.root} holds results of other inputs; use a new output folder"
            )
        return resumed


def fingerprint(df: DataFrame) -> str:
    """Return a short checksum of the rows in ``df``, independent of order and partitioning."""
    row_hash = F.xxhash64(*df.columns).cast("decimal(38, 0)")
    row_count, hash_sum = df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
