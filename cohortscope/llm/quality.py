"""An attention-based multiple-instance quality classifier, trained on document-level labels.

Each passage of a document is featurized, the passages are pooled with gated attention, and the
pooled vector is scored. Feature extraction runs on the executors. The small network is trained on
a bounded sample and then scores all documents map-side, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.arrays import build_binary_array, flatten, iter_text_slices
from cohortscope.llm.attention import Weights, forward, train
from cohortscope.llm.passages import N_FEATURES, extract_passage_features
from cohortscope.session import checkpoint_and_free_shuffles


@dataclass(frozen=True)
class QualitySettings:
    """Training settings. Whole documents are sampled up to ``max_documents``/``max_passages``."""

    max_documents: int = 6000
    max_passages: int = 50_000
    steps: int = 600
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier (about 70 kB of weights)."""

    weights: Weights

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, using all passages regardless of text length.

        A null or empty text is treated as one empty passage. The score depends only on the text.
        """
        return self.assess(text)["score"]

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the document ``score`` and the per-passage ``attention`` weights."""
        weights = self.weights

        @F.arrow_udf("score double, attention array<float>")
        def assess_passages(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _score_texts(weights, texts[chunk])
                    for chunk in iter_text_slices(texts)
                ]
            )

        return assess_passages(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train the classifier on a seeded sample of the documents labelled 0 or 1.

    Null ids and other label values are ignored. Multiple labels for a document are averaged, and
    rows are deduplicated to one text per id. If no document is labelled, every score is 0.5.
    """
    texts = docs.select(id_col, text_col).toDF("doc_id", "text")
    doc_labels = labels.select(id_col, F.col(label_col).cast("double")).toDF(
        "doc_id", "label"
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = doc_labels.join(texts.select("doc_id"), "doc_id", "semi")
    hashed_labels = matched_labels.withColumn(
        "lot", F.xxhash64("doc_id", F.lit(settings.seed))
    )
    sampled_labels = F.broadcast(
        hashed_labels.orderBy("lot").limit(settings.max_documents)
    )

    sample = (
        texts.join(sampled_labels, "doc_id")
        .groupBy("lot", "label")
        .agg(F.max("text").alias("text"))
    )
    featurize_udf = F.arrow_udf(_featurize_texts, "binary")
    bags = checkpoint_and_free_shuffles(
        sample.select("lot", "label", featurize_udf("text").alias("features"))
    )
    train_table = (
        _limit_to_passage_budget(bags, settings.max_passages).toArrow().sort_by("lot")
    )

    features, offsets = flatten(train_table["features"], np.float16)
    instances = features.reshape(-1, N_FEATURES)
    targets = train_table["label"].to_numpy()
    return QualityModel(
        train(instances, offsets // N_FEATURES, targets, settings.steps, settings.seed)
    )


def _limit_to_passage_budget(bags: DataFrame, max_passages: int) -> DataFrame:
    """Select bags in hash (``lot``) order up to the budget, skipping any over 1/16 of it."""
    n_passages = F.octet_length("features") / (np.float16().itemsize * N_FEATURES)
    eligible = bags.filter(n_passages <= max(max_passages // 16, 1))
    sizes = sorted(eligible.select("lot", n_passages).collect())
    n_selected = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_passages, "right"
    )
    return (
        eligible
        if n_selected == len(sizes)
        else eligible.filter(F.col("lot") < sizes[n_selected].lot)
    )


def _featurize_texts(texts: pa.Array) -> pa.Array:
    feature_batches = (
        extract_passage_features(texts[chunk]) for chunk in iter_text_slices(texts)
    )
    return pa.concat_arrays(
        [
            build_binary_array(features.astype(np.float16), offsets * N_FEATURES)
            for features, offsets in feature_batches
        ]
    )


def _score_texts(weights: Weights, texts: pa.Array) -> pa.StructArray:
    features, offsets = extract_passage_features(texts)
    result = forward(weights, features, offsets)
    attention = pa.ListArray.from_arrays(offsets, result.attention.astype(np.float32))
    return pa.StructArray.from_arrays([result.score, attention], ["score", "attention"])
