"""Predefined corpus queries over the ``documents``, ``labels`` and ``embeddings`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.embedding_duplicates import cluster_embeddings
from cohortscope.llm.exact_duplicates import WHITESPACE, find_exact_duplicates
from cohortscope.llm.identifiers import PII_KINDS
from cohortscope.llm.language import fit_language_model
from cohortscope.llm.mixing import (
    MixSettings,
    Mixture,
    assign_cyclic_weights,
    mix_sources,
)
from cohortscope.llm.near_duplicates import cluster_near_duplicates
from cohortscope.llm.packing import pack_documents, explode_pieces
from cohortscope.llm.quality import QualityModel, fit_quality_model
from cohortscope.llm.repeats import remove_repeated_passages
from cohortscope.llm.sanitising import sanitise
from cohortscope.llm.token_store import read_token_store, write_token_store
from cohortscope.llm.tokenizing import TextEncoder
from cohortscope.session import new_run_dir
from cohortscope.sources.tables import read_table

QUALITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = MixSettings(volume=1.5, max_epochs=2)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at weighted Jaccard 0.8 over five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_classifier(docs, read_table(spark, data_dir, "labels")).score(
        "text"
    )
    scored = docs.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    duplicates = find_duplicates_ignoring_whitespace(
        read_table(spark, data_dir, "documents")
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return duplicates.select("doc_id", "keep_id", "group_size", is_kept, digest)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors at cosine similarity 0.98 and find their connected components."""
    clustered = cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), within="label"
    )
    return clustered.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as 13-grams found in an earlier document."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    zero = F.lit(0).cast("long")
    n_removed = F.aggregate(
        "repeats", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", n_removed.alias("n_removed"), digest)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read back a per-document summary."""
    store_dir = output_dir or new_run_dir(spark, "token_store")
    encoder = _load_encoder(spark, tokenizer_dir, "word_bpe_49k.json", end_id=1)
    write_token_store(read_table(spark, data_dir, "documents"), store_dir, encoder)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    stored = read_token_store(spark, store_dir)
    return stored.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's direct identifiers (PII) and the terms that disclose identifiers."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ],
        F.sha2(format_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document by a weighted mixture of the sources."""
    return build_weighted_mixture(read_table(spark, data_dir, "documents")).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    prediction = fit_language_model(docs.filter(~held_out)).identify("text")
    scored = docs.select("doc_id", held_out.alias("held_out"), prediction.alias("best"))
    return scored.select(
        "doc_id", "held_out", F.col("best.lang").alias("lang_pred"), "best.score"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    return pack_and_list_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding the held-out third of the labels."""
    return fit_quality_model(docs, labels.filter(~_in_fold(1, of=3)))


def find_duplicates_ignoring_whitespace(docs: DataFrame) -> DataFrame:
    """Find exact duplicates ignoring whitespace, keeping the longest text as the best formatted."""
    return find_exact_duplicates(docs, ignored=WHITESPACE, rank=-F.length("text"))


def build_weighted_mixture(docs: DataFrame) -> Mixture:
    """Mix sources with weights 5, 2, 1 to 1.5x the corpus size, at most two epochs per source."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SETTINGS)


def pack_and_list_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents and return one row per piece, with a checksum of its packed token ids."""
    encoder = _load_encoder(
        docs.sparkSession, tokenizer_dir, "byte_bpe_50k.json", end_id=0
    )
    pieces = explode_pieces(pack_documents(docs, encoder)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _load_encoder(
    spark: SparkSession, tokenizer_dir: str | None, filename: str, end_id: int
) -> TextEncoder:
    return TextEncoder.load(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename),
        end_id,
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``of`` equals ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


CATALOG = {
    query.__name__: query
    for query in (
        quality_scores,
        document_languages,
        personal_data,
        exact_duplicate_documents,
        near_duplicate_documents,
        near_duplicate_embeddings,
        repeated_passages,
        source_mix,
        packed_sequences,
        stored_token_ids,
    )
}
