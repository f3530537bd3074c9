"""Test weighted MinHash clustering against a brute-force all-pairs comparison."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cohortscope.llm import shards
from cohortscope.llm.near_duplicates import MinHashSettings, cluster_near_duplicates
from cohortscope.llm.weighted_minhash import WeightedMinHashSampler
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    reference_connected_components,
    split_words,
)


def brute_force_clusters(rows):
    rows = [(doc_id, split_words(text)) for doc_id, text in rows if doc_id is not None]
    shingle_counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for _, words in rows
    ]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    idf = {
        shingle: math.log(1 + 1 / (n / len(rows) + 0.01))
        for shingle, n in doc_freq.items()
    }
    vectors = [
        {shingle: n * idf[shingle] for shingle, n in counts.items()}
        for counts in shingle_counts
    ]
    totals = [sum(vector.values()) for vector in vectors]

    def weighted_jaccard(a, b):
        intersection = sum(
            min(vectors[a][s], vectors[b][s])
            for s in vectors[a].keys() & vectors[b].keys()
        )
        return intersection / (totals[a] + totals[b] - intersection)

    pairs = combinations(range(len(rows)), 2)
    edges = [
        (rows[a][0], rows[b][0])
        for a, b in pairs
        if weighted_jaccard(a, b) >= 0.8 - 1e-12
    ]
    return reference_connected_components([doc_id for doc_id, _ in rows], edges)


@pytest.fixture(scope="module")
def rows():
    base_text = random_text(1, 300)
    long_text = random_text(2, 30_000)
    boilerplate = random_text(3, 120)
    chain = [random_text(4, 400)]
    for step in range(8):
        chain.append(replace_random_words(chain[-1], step, 5))
    texts = [
        *[replace_random_words(base_text, seed, seed % 9) for seed in range(100, 160)],
        *chain,
        *[f"{boilerplate} {random_text(seed // 2, 20)}" for seed in range(20, 40)],
        *[random_text(seed, 80) for seed in range(50, 70)],
        *[
            long_text,
            replace_random_words(long_text, 1, 50),
            long_text[:30_000] + random_text(5, 25_000),
        ],
        *["la " * 104, "la " * 84, "la " * 24],
        *EDGE_CASE_TEXTS * 2,
    ]
    return [
        *enumerate(texts, start=-5),
        (3, texts[8]),
        (90, chain[0]),
        (None, base_text),
    ]


def assert_clusters_match_brute_force(spark, rows, settings):
    actual = cluster_near_duplicates(documents(spark, rows), settings).collect()
    expected = brute_force_clusters(rows)
    assert sorted(actual) == sorted(
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    )


def test_clusters_match_brute_force(spark, rows):
    assert 40 < len(set(brute_force_clusters(rows).values())) < 90
    assert_clusters_match_brute_force(spark, rows, MinHashSettings())


def test_clusters_match_brute_force_with_small_shards_and_low_fan_out(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(shards, "FAN_OUT", 4)
    assert_clusters_match_brute_force(spark, rows, MinHashSettings(shard_bytes=60_000))


def test_near_duplicates_covering_ten_percent_of_corpus_form_one_cluster(spark):
    near_duplicates = [
        replace_random_words(random_text(1, 400), seed, 3 * bool(seed))
        for seed in range(200)
    ]
    rows = enumerate(
        [*near_duplicates, *[random_text(seed, 10) for seed in range(2, 1802)]]
    )
    dropped = (
        cluster_near_duplicates(documents(spark, rows)).filter("NOT kept").collect()
    )
    assert sorted(dropped) == [(doc_id, 0, False) for doc_id in range(1, 200)]


def test_empty_input_returns_no_rows(spark):
    assert_clusters_match_brute_force(spark, [], MinHashSettings())


@pytest.mark.parametrize("n_features", [3, 200, 3000])
def test_collision_rate_approximates_weighted_jaccard_similarity(n_features):
    rng = np.random.default_rng(n_features)
    features = rng.integers(2**64, size=n_features, dtype=np.uint64)
    weights_a = rng.uniform(0.5, 30, n_features)
    weights_b = weights_a * rng.uniform(0.3, 2, n_features)
    sampler = WeightedMinHashSampler(4000, seed=1)
    matches = sampler.sample(features, weights_a) == sampler.sample(
        features[1:], weights_b[1:]
    )
    weights_b[0] = 0
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert matches.all(axis=1).mean() == pytest.approx(similarity, abs=0.03)
