"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
All stages but the last preserve the schema of ``docs``, including any extra columns. Null texts are
treated as empty, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.llm import queries
from cohortscope.llm.near_duplicates import cluster_near_duplicates
from cohortscope.sources.tables import read_table
from cohortscope.sources.workspace import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows below the quality threshold. If there are no labels, keep all rows."""
    model = queries.train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= queries.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest text and one row per id."""
    return _select_docs_by_id(
        docs,
        queries.find_duplicates_ignoring_whitespace(docs).filter("doc_id = keep_id"),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, one row per id."""
    return _select_docs_by_id(docs, cluster_near_duplicates(docs).filter("kept"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, returning one row per sample with the sampled words.

    A document sampled twice has the same id in both rows. Documents with no words are never sampled.
    """
    overrides = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    columns = [
        overrides.get(name, F.col("row")[name]).alias(name) for name in docs.columns
    ]
    return queries.build_weighted_mixture(docs).texts().select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return the position of each document piece."""
    return queries.pack_and_list_pieces(docs)


STAGES = [
    ("quality_filter", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output for the next to read."""
    workspace = Workspace.open(spark, "corpus_pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.write(name, stage(spark, docs, sf_dir))
    return docs


def _select_docs_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the row with the longest text for each id in ``ids_df``. Null ids never match."""
    keyed_df = docs.select("doc_id", F.struct("*").alias("row"))
    keyed_df = keyed_df.join(ids_df.select("doc_id"), "doc_id", "semi")
    longest_first = Window.partitionBy("doc_id").orderBy(
        F.desc(F.length("row.text")), "row.text"
    )
    ranked_df = keyed_df.withColumn("copy", F.row_number().over(longest_first))
    return ranked_df.filter("copy = 1").select("row.*")
