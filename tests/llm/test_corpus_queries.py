"""Tests for the predefined corpus queries and the corpus pipeline."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortscope.llm import queries, queries_sql
from cohortscope.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicate_documents, queries_sql.EXACT_DUPLICATE_DOCUMENTS_SQL),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact duplicates", "repeated passages"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(query(spark, medium_dir), connection.sql(sql).to_arrow_table())


def test_quality_classifier_recall_on_held_out_set(spark, medium_dir):
    held_out_df = queries.quality_scores(spark, medium_dir).filter("held_out")
    labeled_df = held_out_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    recalls = (
        labeled_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.9 for _, recall in recalls)


def test_language_id_accuracy_on_held_out_set(spark, medium_dir):
    held_out_df = queries.document_languages(spark, medium_dir).filter("held_out")
    labeled_df = held_out_df.join(read_table(spark, medium_dir, "documents"), "doc_id")
    assert labeled_df.agg(F.expr("avg(int(lang_pred = lang))")).first()[0] > 0.97


@pytest.fixture(scope="module")
def stages(spark, small_dir, tmp_path_factory):
    """The input and each stage's output, for documents with injected duplicates and edge cases."""
    data_dir = tmp_path_factory.mktemp("corpus")
    docs, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    longest_df = (
        docs.join(labels, "doc_id").groupBy("quality").agg(F.max_by("text", "n_chars"))
    )
    (_, bad_text), (_, good_text) = sorted(longest_df.collect())
    reversed_bad, reversed_good = (
        " ".join(reversed(split_words(text))) for text in (bad_text, good_text)
    )
    texts = [
        reversed_good,
        reversed_good.replace(" ", "  "),
        replace_random_words(reversed_good, 1, 3),
        reversed_bad,
    ]
    injected_rows = [
        *enumerate(texts + EDGE_CASE_TEXTS, start=1000),
        (1001, texts[1]),
        (None, good_text),
    ]
    injected_df = spark.createDataFrame(
        [(*row, None, None, None) for row in injected_rows], docs.schema
    )
    with_conflicting_columns(docs.union(injected_df)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    paths = {name: f"out/{name}" for name, _ in corpus_pipeline.STAGES}
    paths["input"] = "documents.parquet"
    return {
        name: spark.read.parquet(f"{data_dir}/{path}") for name, path in paths.items()
    }


def test_stages_preserve_input_schema(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].dtypes == stages["input"].dtypes


def test_each_filter_removes_expected_injected_rows(stages):
    def get_injected_ids(name):
        return sorted(
            row.doc_id
            for row in stages[name].filter("doc_id BETWEEN 1000 AND 1003").collect()
        )

    assert get_injected_ids("quality_filter") == [1000, 1001, 1001, 1002]
    assert get_injected_ids("exact_dedup") == [1001, 1002]
    assert get_injected_ids("near_dedup") == [1001]
    assert stages["near_dedup"].count() > 0.65 * stages["input"].count()


def test_packing_covers_source_mix_output(stages):
    deduped, mixed = (stages[name].collect() for name in ("near_dedup", "source_mix"))
    n_deduped_words, n_mixed_words = (
        sum(len(split_words(row.text)) for row in rows) for rows in (deduped, mixed)
    )
    assert n_mixed_words == pytest.approx(1.5 * n_deduped_words, abs=11)
    first_pieces = stages["packing"].filter("start = 0").collect()
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        row.doc_id for row in mixed
    )
    assert stages["packing"].agg(F.sum("length")).first()[0] == sum(
        p.doc_tokens for p in first_pieces
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Edge cases: very long duplicates, a tie, a duplicate row, blanks and nulls in every column."""
    long_text = random_text(1, 60_000)
    texts = [
        long_text,
        f"{long_text} ",
        replace_random_words(long_text, 1, 20),
        *[random_text(2, 30)] * 2,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, random_text(3, 30))]
    rows_with_metadata = [
        (*row, None, [None, "a"][i % 2], None) for i, row in enumerate(rows)
    ]
    return documents(
        spark, rows_with_metadata, ", lang string, source string, n_chars long"
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.drop_exact_copies, [1, 2, 3, 7, 8, 9, 10, 11]),
        (corpus_pipeline.drop_near_copies, [0, 3, 5, 8, 9, 10, 11]),
    ],
)
def test_dedup_stages_handle_edge_cases(spark, odd_docs, small_dir, stage, kept):
    expected = odd_docs.filter(F.col("doc_id").isin(kept)).dropDuplicates(["doc_id"])
    actual = stage(spark, odd_docs, small_dir)
    assert actual.dtypes == odd_docs.dtypes
    assert_same_rows(actual.drop("source"), expected.drop("source"))


def test_quality_filter_keeps_all_rows_without_labels(
    spark, odd_docs, small_dir, tmp_path
):
    read_table(spark, small_dir, "labels").limit(0).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(
        corpus_pipeline.keep_good_documents(spark, odd_docs, str(tmp_path)), odd_docs
    )


def test_mixing_and_packing_stages_handle_edge_cases(spark, odd_docs, small_dir):
    input_rows = odd_docs.collect()
    mixed_df = corpus_pipeline.mix_by_source(spark, odd_docs, small_dir)
    n_input_words, n_mixed_words = (
        sum(len(split_words(r.text)) for r in rows)
        for rows in (input_rows, mixed_df.collect())
    )
    assert mixed_df.dtypes == odd_docs.dtypes and n_mixed_words == pytest.approx(
        1.5 * n_input_words, abs=1
    )
    first_pieces = (
        corpus_pipeline.pack_sequences(spark, odd_docs, small_dir)
        .filter("start = 0")
        .collect()
    )
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        row.doc_id for row in input_rows
    )


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
