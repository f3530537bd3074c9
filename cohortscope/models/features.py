"""A ``pyspark.ml`` stage that converts raw rows to feature vectors."""

from collections.abc import Mapping, Sequence
from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.values import first_failed_check, is_binary, is_finite
from cohortscope.models.persistence import PersistenceMixin
from cohortscope.operators.cleaning import Medians, fill_sentinels, fit_medians
from cohortscope.operators.encoding import encode_categories
from cohortscope.operators.selection import columns_of_type


def assemble_features(
    df: DataFrame,
    features: Sequence[str],
    extra_checks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Assemble numeric columns into ``features``, or name the first non-finite one in ``bad_column``.

    No rows are dropped, so invalid rows can be reported. A row that fails one of the named
    conditions in ``extra_checks`` is reported under that name instead.
    """
    checks = {**(extra_checks or {}), **{name: is_finite(name) for name in features}}
    checked_df = df.withColumn("bad_column", first_failed_check(checks))
    vector = F.array(*[F.col(name).cast("double") for name in features])
    return checked_df.withColumn("features", F.when(F.isnull("bad_column"), vector))


def select_features_and_label(
    assembled_df: DataFrame, key: str, label: str
) -> DataFrame:
    """Select the key, ``features``, ``label`` and ``bad_column``, also flagging non-binary labels."""
    bad_column = F.coalesce("bad_column", first_failed_check({label: is_binary(label)}))
    return assembled_df.select(
        key,
        F.when(bad_column.isNull(), F.col("features")).alias("features"),
        F.when(bad_column.isNull(), F.col(label)).alias("label"),
        bad_column.alias("bad_column"),
    )


def select_trainable_rows(
    df: DataFrame, key: str, label: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``key``, ``features`` and ``label`` from rows with features and a binary label."""
    return df.filter(F.isnotnull("features") & is_binary(label)).select(
        F.col(key).cast("long").alias("key"),
        "features",
        F.col(label).cast("int").alias("label"),
        *keep,
    )


class FeaturePreprocessor(Estimator):
    """Fits medians to impute ``zero_filled`` columns; ``dictionary`` encodes string features."""

    def __init__(
        self, features: Sequence[str], dictionary: DataFrame, zero_filled: Sequence[str]
    ) -> None:
        super().__init__()
        self.features = features
        self.dictionary = dictionary
        self.zero_filled = zero_filled

    def _fit(self, dataset: DataFrame) -> "PreparationModel":
        medians = fit_medians(dataset, self.zero_filled)
        return PreparationModel(self.features, self.dictionary, medians)


class PreparationModel(Model, PersistenceMixin):
    """Imputes, encodes and assembles each row independently, in a table or streaming micro-batch."""

    def __init__(
        self, features: Sequence[str], dictionary: DataFrame, medians: Medians
    ) -> None:
        super().__init__()
        self.features = features
        self.dictionary = dictionary
        self.medians = medians

    def encode(self, dataset: DataFrame) -> DataFrame:
        """Impute sentinel zeros and encode string features, without assembling the columns."""
        string_cols = columns_of_type(dataset.select(*self.features), "string")
        return encode_categories(
            fill_sentinels(dataset, self.medians), self.dictionary, string_cols
        )

    def save_data(self, path: str) -> dict[str, Any]:
        """Write the dictionary as Parquet, and return the feature order and medians as state."""
        self.dictionary.write.parquet(path)
        return {"features": list(self.features), "medians": dict(self.medians)}

    @classmethod
    def load_data(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        """Restore the model from its Parquet dictionary and saved state."""
        return cls(state["features"], spark.read.parquet(path), state["medians"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return assemble_features(self.encode(dataset), self.features)
