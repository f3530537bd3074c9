"""Test that source mixing meets its targets and epoch limit, and runs without Python workers."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscope.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    permute_index,
)
from cohortscope.session import create_small_dataframe
from tests.llm.corpora import BLANK_TEXTS, documents, split_words

SETTINGS = MixSettings(volume=1.5, max_epochs=2, block_words=16, shard_blocks=40)

# Sorted by code point with nulls last, so the assigned weights are 5, 2, 1, 5, 2, 1.
SOURCES = ["Z", "a", "empty", "hot", "é", None]


def numbered_text(doc_id, n_words):
    return "\n ".join(f"{doc_id}:{position}" for position in range(n_words))


ROWS = [
    *[
        (i, numbered_text(i, 1 + i % 40), ["Z", "hot", "a", "hot", "é", None][i % 6])
        for i in range(240)
    ],
    (300, numbered_text(300, 5000), "a"),
    (301, numbered_text(301, 3000), None),
    *[(310 + i, text, "empty") for i, text in enumerate(BLANK_TEXTS)],
]


def run_mix(spark, rows, settings=SETTINGS):
    docs = documents(spark, rows, ", source string")
    return mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)), settings)


def reference_source_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        words_per_weight = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            s
            for s in weights.keys() - capped
            if words_per_weight * weights[s] > 2 * sizes[s]
        }
        if not over_cap:
            return {
                s: 2 * sizes[s] if s in capped else words_per_weight * weights[s]
                for s in weights
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def mixture(spark):
    return run_mix(spark, ROWS)


@pytest.fixture(scope="module")
def usage(mixture):
    return sorted(mixture.usage().collect())


@pytest.fixture(scope="module")
def blocks(mixture):
    return mixture.blocks().collect()


def test_each_source_meets_its_target(usage):
    sizes, sampled_counts = Counter(), Counter()
    for row, (doc_id, text, source) in zip(usage, ROWS, strict=True):
        assert (row.doc_id, row.size, row.source) == (
            doc_id,
            len(split_words(text)),
            source,
        )
        assert 0 <= row.taken <= 2 * row.size
        sizes[source] += row.size
        sampled_counts[source] += row.taken
    targets = reference_source_targets(sizes, dict(zip(SOURCES, [5, 2, 1] * 2)))
    for row in usage:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_blocks_contain_the_sampled_words(usage, blocks):
    word_counts = Counter(word for block in blocks for word in block.words)
    assert max(word_counts.values()) == 2
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == Counter({row.doc_id: row.taken for row in usage})
    partial_block_counts = Counter(
        block.source for block in blocks if len(block.words) != SETTINGS.block_words
    )
    assert max(partial_block_counts.values()) <= SETTINGS.max_epochs


def test_shards_have_contiguous_slots_and_multinomial_source_counts(blocks):
    shard_sizes = Counter(block.shard for block in blocks)
    expected_slots = {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }
    assert {(block.shard, block.slot) for block in blocks} == expected_slots
    hot_counts = Counter(block.shard for block in blocks if block.source == "hot")
    hot_fraction = hot_counts.total() / len(blocks)
    squared_z_scores = [
        (hot_counts[shard] - hot_fraction * n) ** 2
        / (n * hot_fraction * (1 - hot_fraction))
        for shard, n in shard_sizes.items()
    ]
    assert 0.4 < np.mean(squared_z_scores) < 2.5


def test_texts_match_sampled_words_and_preserve_full_documents(mixture, blocks):
    samples = mixture.texts().collect()
    word_counts = Counter(word for row in samples for word in split_words(row.text))
    assert word_counts == Counter(word for block in blocks for word in block.words)
    full_docs = [
        row for row in samples if split_words(row.text) == split_words(row.row.text)
    ]
    assert 0 < len(full_docs) < len(samples) and all(
        row.text == row.row.text for row in full_docs
    )


def test_handles_duplicate_ids_null_ids_and_unweighted_source(spark):
    rows = [
        (1, "a b c", "x"),
        (1, "a b c", "x"),
        (None, "d e", "x"),
        (2, "f", "unlisted"),
    ]
    weights = create_small_dataframe(
        spark, [("x", 1.0)], "source string, weight double"
    )
    settings = MixSettings(volume=9, max_epochs=2)
    mixture = mix_sources(documents(spark, rows, ", source string"), weights, settings)
    usage_counts = Counter((row.doc_id, row.taken) for row in mixture.usage().collect())
    assert usage_counts == {(1, 6): 2, (None, 4): 1, (2, 0): 1}
    assert Counter(row.text for row in mixture.texts().collect()) == {
        "a b c": 4,
        "d e": 2,
    }


def test_empty_input_returns_empty_mixture(spark):
    assert run_mix(spark, []).usage().collect() == []


@pytest.mark.parametrize("size", [1, 2, 97, 1024])
def test_different_keys_produce_different_permutations(spark, size):
    permutation_cols = [
        permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2)
    ]
    first, second = zip(*spark.range(size).select(*permutation_cols).collect())
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 3 or abs(np.corrcoef([first, second, range(size)])[0, 1:]).max() < 0.3
