"""Test that shards receive corpus-wide aggregates with bounded fan-in and fan-out per task."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscope.llm import shards
from cohortscope.llm.near_duplicates import DOCUMENT_FREQUENCY
from cohortscope.llm.shards import FAN_OUT, SHARD_BYTES, ShardedCorpus, plan_hops
from tests.llm.corpora import documents, random_text


@pytest.mark.parametrize(
    ("n_shards", "max_fan_out", "n_hops"),
    [
        (1, 4, 1),
        (4, 4, 1),
        (5, 4, 2),
        (17, 4, 3),
        (100 * 10**12 // SHARD_BYTES, FAN_OUT, 2),
    ],
)
def test_key_routes_to_same_partition_from_every_shard(n_shards, max_fan_out, n_hops):
    rng = np.random.default_rng(n_shards)
    hops = plan_hops(n_shards, max_fan_out)
    assert len(hops) == n_hops
    keys = np.sort(rng.integers(2**64, size=50_000, dtype=np.uint64))
    keys[0], keys[-1] = 0, 2**64 - 1
    for hop in hops:
        receivers = hop.receivers(keys, n_shards - 1)
        assert len(set(receivers)) <= max_fan_out and 0 <= receivers.min()

    def route_key(key, partition):
        for hop in hops:
            (partition,) = hop.receivers(np.array([key]), partition)
        return partition

    for key in [*keys[::1000], keys[-1]]:
        assert (
            len({route_key(key, shard) for shard in rng.integers(n_shards, size=20)})
            == 1
        )


@pytest.mark.parametrize("fan_out", [3, 6, FAN_OUT])
def test_aggregates_document_frequency_with_hot_key(spark, monkeypatch, fan_out):
    monkeypatch.setattr(shards, "FAN_OUT", fan_out)
    key_pool = (
        np.random.default_rng(0).integers(2**64, size=400, dtype=np.uint64).tolist()
    )
    keys_per_doc = [
        {key_pool[0], key_pool[1 + n % 7], key_pool[8 + n // 2], key_pool[200 + n]}
        for n in range(200)
    ]
    docs = documents(
        spark,
        [(n, " ".join(map(str, doc_keys))) for n, doc_keys in enumerate(keys_per_doc)],
    )
    corpus = ShardedCorpus.of(docs, "doc_id", "text", shard_bytes=1200)

    def emit_key_counts(shard):
        shard_keys = np.array(" ".join(shard["text"].to_pylist()).split(), np.uint64)
        return {"key": shard_keys, "documents": np.ones(len(shard_keys), np.int64)}

    responses_df = corpus.consult(DOCUMENT_FREQUENCY, emit_key_counts).rows
    totals = DOCUMENT_FREQUENCY.read(responses_df.toArrow())
    frequency = Counter(key for doc_keys in keys_per_doc for key in doc_keys)
    expected = {(key, n) for key, n in frequency.items() if n > 1}
    assert set(zip(totals["key"].tolist(), totals["documents"].tolist())) == expected
    assert corpus.n_shards > 20
    for side in ("sender", "receiver"):
        assert (
            responses_df.groupBy(side).count().agg(F.max("count")).first()[0] <= fan_out
        )


def test_duplicate_rows_are_distributed_across_shards(spark, monkeypatch):
    monkeypatch.setattr(shards, "COPIES_PER_RUN", 64)
    rows = [(n, random_text(n, 10)) for n in range(300)]
    rows += [rows[0]] * 320 + [(None, "")] * 321 + [rows[1]]
    sharded_rows = ShardedCorpus.of(
        documents(spark, rows), "doc_id", "text", 4000
    ).rows.collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert max(Counter(row.shard for row in sharded_rows).values()) < 70

    reordered_corpus = ShardedCorpus.of(
        documents(spark, rows[::-1]).coalesce(1), "doc_id", "text", 4000
    )
    assert Counter(reordered_corpus.rows.collect()) == Counter(sharded_rows)
