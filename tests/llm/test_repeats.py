"""Test anchor-based repeated passage removal against a brute-force scan of all windows."""

import math
import random
from itertools import groupby

import pytest

from cohortscope.llm import shards
from cohortscope.llm.repeats import remove_repeated_passages
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, split_words


def brute_force_repeats(rows, window):
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, words in sorted(ranked_docs, reverse=True):
        min_rank_by_window |= {
            tuple(words[pos : pos + window]): rank
            for pos in range(len(words) - window + 1)
        }
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs):
        source_ranks = [
            min_rank_by_window.get(tuple(words[pos : pos + window]), rank)
            for pos in range(len(words))
        ]
        removed_positions = {
            pos + i
            for pos, source_rank in enumerate(source_ranks)
            if source_rank < rank
            for i in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        repeats = [
            (run[0], run[-1] + 1, min(source_ranks[pos] for pos in run)) for run in runs
        ]
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), repeats, kept_text


def assert_repeats_match_brute_force(spark, rows, window=13, **options):
    result_rows = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    actual = [
        (*row[:2], list(map(tuple, row.repeats)), row.kept_text) for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeats(rows, window), key=repr
    )


def test_matches_brute_force_for_all_alignments_and_edge_cases(spark):
    long_text = random_text(1, 40_000)
    footer = random_text(2, 60)
    texts = [
        f"{random_text(100 * copy + shift, shift + 3 * copy)} {random_text(1000 * length + shift, length)}"
        for shift in range(8)
        for length in (12, 13, 14)
        for copy in (1, 2)
    ]
    texts += [
        f"{random_text(seed, seed % 11)}\n{footer}\n{random_text(-seed, 9)}"
        for seed in range(500, 540)
    ]
    texts += [
        long_text,
        f"{random_text(3, 50)} {long_text[-900:]}",
        random_text(4, 20) * 3,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += ["la " * 500, "la " * 13, footer.upper(), footer.replace(" ", "\t\n")]
    duplicate_id_rows = [(900, random_text(5, 30)), (900, random_text(5, 30))]
    assert_repeats_match_brute_force(
        spark, [*enumerate(texts, start=-9), *duplicate_id_rows, (None, footer)]
    )


@pytest.mark.parametrize("fan_out", [2, 4])
def test_multi_hop_shuffle_does_not_change_results(spark, monkeypatch, fan_out):
    monkeypatch.setattr(shards, "FAN_OUT", fan_out)
    texts = [
        f"{random_text(seed, seed % 9)} {random_text(seed % 5, 10 + seed % 7)}"
        for seed in range(10, 70)
    ]
    assert_repeats_match_brute_force(
        spark, list(enumerate([*texts, *EDGE_CASE_TEXTS])), shard_bytes=1500
    )


def test_handles_duplicate_rows_exceeding_shard_size(spark):
    rows = [
        (1, random_text(1, 20)),
        *[(2, random_text(1, 30)), (None, random_text(1, 40))] * 50,
    ]
    assert_repeats_match_brute_force(spark, rows, shard_bytes=2000)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_tables_and_texts(spark, rows):
    assert_repeats_match_brute_force(spark, rows)
