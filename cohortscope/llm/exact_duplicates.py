"""Exact deduplication that compares the full bytes of each text using Patricia tries.

Each input partition is first deduplicated locally in its own trie. Only the first occurrence of a
text, the *candidate*, is shuffled with its content; later duplicates reference it by id in the
``claimant`` column. A text that makes up a third of the corpus is therefore shuffled once per task.

Candidates are partitioned by length and content hash and inserted into one trie per partition,
whose terminal nodes keep the smallest id. A trie that exceeds its memory budget spills whole
subtrees as rows, which are repartitioned in another pass.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortscope.llm.arrays import SLICE_BYTES
from cohortscope.llm.patricia import BYTES_PER_KEY, PatriciaTrie
from cohortscope.session import checkpoint_and_free_shuffles

WHITESPACE = b" \t\n\v\f\r"
TRIE_BYTES = 128 * 2**20

# Candidate rows set `content`, local duplicates set `claimant`, and resolved groups set neither.
ROW_SCHEMA = pa.schema(
    {
        "ids": pa.list_(pa.int64()),
        "digest": pa.binary(),
        "rank": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "content": pa.binary(),
        "claimant": pa.int64(),
    }
)


def find_exact_duplicates(
    docs_df: DataFrame,
    ignored: bytes = b"",
    rank: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size`` and SHA-256 content ``digest``.

    The content is the UTF-8 text with the ASCII characters in ``ignored`` removed. Each duplicate
    group keeps the row with the smallest integer ``rank`` (null counts as 0), breaking ties by the
    smallest id.

    Null text is treated as empty. Repeated rows are all counted and get the same result. Rows with
    a null id are dropped. A text larger than ``trie_bytes`` is held in memory on its own. Other
    columns are ignored. Empty input returns no rows.
    """
    if not ignored.isascii():
        raise ValueError("only ASCII characters can be ignored")
    rank = F.lit(0) if rank is None else F.zeroifnull(rank)
    text = F.coalesce(text_col, F.lit("")).cast("binary")
    df = docs_df.where(F.col(id_col).isNotNull())
    df = df.select(F.col(id_col).cast("long"), rank.cast("long"), text)
    # Sort so that a retried task deterministically picks the same candidates.
    df = df.toDF("doc_id", "rank", "text").sortWithinPartitions(
        "doc_id", "rank", "text"
    )
    deduplicate = partial(_deduplicate_partition, ignored, trie_bytes)
    pending_df = df.mapInArrow(deduplicate, from_arrow_schema(ROW_SCHEMA))

    resolved_df = _deduplicate_in_passes(pending_df, trie_bytes).withColumn(
        "doc_id", F.explode("ids")
    )
    candidates_df = resolved_df.where("claimant IS NULL").select(
        "doc_id", "keep_id", "group_size", "digest"
    )
    groups = candidates_df.withColumnRenamed("doc_id", "claimant").groupBy(
        "claimant", "digest"
    )
    groups = groups.agg(
        *[F.max(name).alias(name) for name in ("keep_id", "group_size")]
    )
    duplicates_df = resolved_df.where("claimant IS NOT NULL").select(
        "doc_id", "claimant", "digest"
    )
    return candidates_df.unionByName(
        duplicates_df.join(groups, ["claimant", "digest"]).drop("claimant")
    )


def _deduplicate_in_passes(pending_df: DataFrame, trie_bytes: int) -> DataFrame:
    """Resolve all candidates into groups, repartitioning spilled rows to fit in the next pass."""
    resolved_dfs, n_partitions = [], []
    while True:
        # Local duplicates pass through unchanged, so partition them by their own id.
        content_hash = F.xxhash64("digest", F.lit(len(resolved_dfs)))
        partition_key = F.when(F.isnull("claimant"), content_hash).otherwise(
            F.xxhash64("ids")
        )
        partitioned_df = pending_df.repartition(
            *n_partitions, F.octet_length("content"), partition_key
        )
        merged_df = checkpoint_and_free_shuffles(
            partitioned_df.mapInArrow(
                partial(_merge_candidates, trie_bytes), partitioned_df.schema
            )
        )
        resolved_dfs.append(merged_df.where("content IS NULL"))
        pending_df = merged_df.where("content IS NOT NULL")
        spilled_bytes = pending_df.agg(
            F.sum(F.octet_length("content") + BYTES_PER_KEY)
        ).first()[0]
        if not spilled_bytes:
            return reduce(DataFrame.union, resolved_dfs)
        n_partitions = [math.ceil(2 * spilled_bytes / trie_bytes)]


@dataclass
class _Terminal:
    """Trie entry for one distinct content: its candidate ids, the id to keep and its row count."""

    ids: list[int]
    digest: bytes
    rank: int
    keep_id: int
    group_size: int

    def count_in(self, other: "_Terminal") -> None:
        self.rank, self.keep_id = min(
            (self.rank, self.keep_id), (other.rank, other.keep_id)
        )
        self.group_size += other.group_size

    def row(self, content: bytes | None = None) -> dict:
        return {**vars(self), "content": content}


def _deduplicate_partition(
    ignored: bytes, trie_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict]:
        trie = PatriciaTrie()
        for batch in batches:
            for doc_id, rank, text in zip(*batch.columns):
                doc_id = doc_id.as_py()
                content = text.as_py().translate(None, ignored)
                new_entry = _Terminal(
                    [doc_id], hashlib.sha256(content).digest(), rank.as_py(), doc_id, 1
                )
                stored_entry = trie.setdefault(content, new_entry)
                if stored_entry is not new_entry:
                    stored_entry.count_in(new_entry)
                    yield {**new_entry.row(), "claimant": stored_entry.ids[0]}
                yield from (
                    entry.row(key)
                    for key, entry in trie.spill(trie_bytes, for_good=False)
                )
        yield from (entry.row(key) for key, entry in trie.items())

    return _to_record_batches(iter_rows())


def _merge_candidates(
    trie_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie = PatriciaTrie()

    def insert_candidates(candidates: pa.RecordBatch) -> Iterator[dict]:
        for candidate in candidates.drop_columns("claimant").to_struct_array():
            fields = candidate.as_py()
            content = fields.pop("content")
            new_entry = _Terminal(**fields)
            stored_entry = trie.setdefault(content, new_entry)
            if stored_entry is None:
                yield new_entry.row(content)
            elif stored_entry is not new_entry:
                stored_entry.count_in(new_entry)
                stored_entry.ids += new_entry.ids
            yield from (
                entry.row(key) for key, entry in trie.spill(trie_bytes, for_good=True)
            )

    for batch in batches:
        yield batch.filter(batch["claimant"].is_valid()).cast(ROW_SCHEMA)
        yield from _to_record_batches(
            insert_candidates(batch.filter(batch["claimant"].is_null()))
        )
    yield from _to_record_batches(entry.row() for _, entry in trie.items())


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row["content"] or b"") + BYTES_PER_KEY
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, ROW_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, ROW_SCHEMA)
