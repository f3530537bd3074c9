"""Persistence for pipeline stages that hold state beyond their params."""

from typing import Any, Self

from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import SparkSession

from cohortscope.sources.files import is_write_complete


class PersistenceMixin(MLWritable, MLReadable):
    """Adds ``save`` and ``load`` to a fitted stage, standalone or inside a ``PipelineModel``."""

    def save_data(self, path: str) -> dict[str, Any]:
        """Write large state to ``path`` and return the rest as a JSON-serializable dict."""
        raise NotImplementedError

    @classmethod
    def load_data(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        """Restore the stage from the data written and the state returned by ``save_data``."""
        raise NotImplementedError

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a completely saved stage."""
        return is_write_complete(spark, f"{path}/metadata")

    def write(self) -> MLWriter:
        """Return the ``MLWriter`` used by ``save``."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the ``MLReader`` used by ``load``."""
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: PersistenceMixin) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        # Write the metadata last so that a partially saved stage cannot be loaded.
        metadata = {"state": self.stage.save_data(f"{path}/data")}
        DefaultParamsWriter.saveMetadata(
            self.stage, path, self.sparkSession, extraMetadata=metadata
        )


class _StageReader(MLReader):
    def __init__(self, stage_class: type[PersistenceMixin]) -> None:
        super().__init__()
        self.stage_class = stage_class

    def load(self, path: str) -> PersistenceMixin:
        state = DefaultParamsReader.loadMetadata(path, self.sparkSession)["state"]
        return self.stage_class.load_data(self.sparkSession, f"{path}/data", state)
