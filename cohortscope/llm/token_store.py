"""Read and write a corpus as files of bit-packed token ids, sorted by ascending document id.

A store is a directory containing ``tokens/`` (data files in the ``token_file`` format) and
``manifest/`` (a Parquet table listing those files). Only files listed in the manifest belong to the
store, and Spark commits the manifest last. Each task attempt writes to unique file names, so a lost
executor can leave an orphaned file but cannot corrupt a committed one. Tasks access the directory
through ``pyarrow.fs``.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    run_offsets,
    iter_text_slices,
)
from cohortscope.llm.token_file import (
    IDS_PER_CHUNK,
    TokenFile,
    required_bit_width,
    serialize_token_file,
)
from cohortscope.llm.tokenizing import TextEncoder
from cohortscope.operators.ordering import running_totals
from cohortscope.session import checkpoint_and_free_shuffles
from cohortscope.sources.files import exists, qualified_uri

IDS_PER_FILE = 2**22
FILE_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_ids long"
)


def write_token_store(
    docs_df: DataFrame,
    store_path: str,
    encoder: TextEncoder,
    id_col: str = "doc_id",
    text_col: str = "text",
    file_ids: int = IDS_PER_FILE,
) -> None:
    """Tokenize each document and write its token ids at the minimum bit width for the vocabulary.

    The writer rolls over to a new file once it reaches ``file_ids`` tokens; a document is never
    split across files. ``store_path`` must not already contain a store.

    A null or empty text is stored as just the end-of-text token. Rows with duplicate ids are all
    kept, sorted by text, and rows with a null id sort last. Texts are never truncated, and other
    columns are ignored. An empty DataFrame produces an empty store.
    """
    spark = docs_df.sparkSession
    if exists(spark, f"{store_path}/manifest"):
        raise FileExistsError(f"{store_path} already holds a token store")
    texts_df = docs_df.select(F.col(id_col).cast("long"), text_col).toDF(
        "doc_id", "text"
    )
    sort_key = F.asc_nulls_last("doc_id")
    sorted_df = texts_df.repartitionByRange(sort_key).sortWithinPartitions(
        sort_key, "text"
    )
    write_partition = partial(
        _write_files, qualified_uri(spark, f"{store_path}/tokens"), encoder, file_ids
    )
    files_df = checkpoint_and_free_shuffles(
        sorted_df.mapInArrow(write_partition, FILE_SCHEMA)
    )

    cumulative_df = running_totals(files_df, ["n_ids"], [F.col("file")])
    start_offset = (F.col("n_ids_so_far") - F.col("n_ids")).alias("start")
    cumulative_df.select(*files_df.columns, start_offset).write.parquet(
        f"{store_path}/manifest"
    )


def read_token_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Read a token store as one row per document.

    The columns are ``doc_id``, ``start`` (global token offset) and ``ids`` (little-endian u32).
    """
    manifest_df = spark.read.parquet(f"{store_path}/manifest").select("file", "start")
    n_partitions = max(manifest_df.count() // 8, spark.sparkContext.defaultParallelism)
    read_partition = partial(_read_files, qualified_uri(spark, f"{store_path}/tokens"))
    return manifest_df.repartition(n_partitions).mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def read_token_range(
    spark: SparkSession, store_path: str, start: int, end: int
) -> np.ndarray:
    """Return the token ids at global positions ``[start, end)``, reading only their blocks."""
    manifest_df = spark.read.parquet(f"{store_path}/manifest")
    overlapping_df = manifest_df.filter(
        (F.col("start") < end) & (F.col("start") + F.col("n_ids") > start)
    )
    file_system, root = FileSystem.from_uri(
        qualified_uri(spark, f"{store_path}/tokens")
    )
    chunks = [np.empty(0, "<u4")]
    for row in sorted(overlapping_df.collect(), key=lambda row: row.start):
        with file_system.open_input_file(f"{root}/{row.file}") as source:
            local_range = max(start - row.start, 0), min(end - row.start, row.n_ids)
            chunks.append(TokenFile.of(source).read(*local_range))
    return np.concatenate(chunks)


def _write_files(
    uri: str, encoder: TextEncoder, file_ids: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    file_system.create_dir(root)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    for file_index, chunks in enumerate(
        _encode_file_chunks(encoder, file_ids, batches)
    ):
        doc_ids, token_ids, lengths = zip(*chunks)
        doc_ids = pa.concat_arrays(doc_ids)
        doc_offsets = lengths_to_offsets(np.concatenate(lengths))
        file_name = f"part-{partition_id:08d}-{file_index:06d}-{attempt_id}.tokens"
        with file_system.open_output_stream(f"{root}/{file_name}") as sink:
            sink.write(
                serialize_token_file(
                    doc_ids,
                    np.concatenate(token_ids),
                    doc_offsets,
                    required_bit_width(encoder.n_ids),
                )
            )
        yield pa.record_batch(
            {
                "file": [file_name],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "n_documents": [len(doc_ids)],
                "n_ids": doc_offsets[-1:],
            }
        )


def _encode_file_chunks(
    encoder: TextEncoder, file_ids: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Yield a list of ``(doc_ids, token_ids, doc_lengths)`` chunks for each output file."""
    chunks, n_tokens = [], 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            token_ids, doc_offsets = encoder.encode(batch["text"][row_slice])
            chunks.append((batch["doc_id"][row_slice], token_ids, np.diff(doc_offsets)))
            n_tokens += len(token_ids)
            if n_tokens >= file_ids:
                yield chunks
                chunks, n_tokens = [], 0
    if chunks:
        yield chunks


def _read_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
        with file_system.open_input_file(f"{root}/{manifest_entry['file']}") as source:
            reader = TokenFile.of(source)
            doc_ids, doc_offsets = reader.documents()
            chunk_bounds = run_offsets(doc_offsets[:-1] // IDS_PER_CHUNK).tolist()
            for start_doc, end_doc in zip(chunk_bounds, chunk_bounds[1:]):
                offsets = doc_offsets[start_doc : end_doc + 1]
                token_ids = build_binary_array(
                    reader.read(int(offsets[0]), int(offsets[-1])), offsets - offsets[0]
                )
                global_offsets = manifest_entry["start"] + offsets[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start_doc:end_doc],
                        "start": global_offsets,
                        "ids": token_ids,
                    }
                )
