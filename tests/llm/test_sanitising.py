"""Test pattern-based PII detection and disclosure-based term redaction.

All names, addresses and numbers in these tests are synthetic.
"""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortscope.llm.identifiers import PII_PREFILTER_PATTERN, find_pii_spans
from cohortscope.llm.sanitising import (
    DisclosureSettings,
    compute_disclosure_scores,
    sanitise,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.support import by_key

FRAGMENTS = [
    *"@.+- ()a_é",
    "1",
    "25",
    "256",
    "007",
    "4111",
    "1111",
    "1.2.",
    "555-0100",
    "x.org",
]
SETTINGS = DisclosureSettings(protected=["blue fever"], broader={"zorvex": "medicine"})

CLEAN_TEXTS = [f"the quiet medicine {random_text(seed, 20)}" for seed in range(60)]
TEXTS = [
    *[
        f"{random_text(seed, 3)} the (Quillby), ann@example.org Xanthe"
        for seed in range(30)
    ],
    "😀 Quillby came",
    *[f"{random_text(seed, 3)} took Zorvex for Blue Fever" for seed in range(100, 104)],
    *["copied word 10.0.0.1"] * 20,
    "copied word",
    f"{random_text(7, 50_000)} +4111111111111111 or +1 555 010 0100.",
    "call +378282246310005",
    *CLEAN_TEXTS,
    *EDGE_CASE_TEXTS,
]


def reference_identifier_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn_check(match):
        scaled = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        ]
        return sum(value - 9 * (value > 9) for value in scaled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and passes_luhn_check(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
@settings(max_examples=500)
def test_pii_spans_match_reference_patterns(text):
    spans = [span[:3] for span in find_pii_spans(text)]
    assert spans == reference_identifier_spans(text)
    assert all(
        re.search(PII_PREFILTER_PATTERN, text[start:end]) for _, start, end in spans
    )


def test_pii_detection_takes_linear_time_on_long_runs():
    text = f"{'a' * 10**6} @ {'1' * 10**5}.2.3.4 {'0' * 5000}1.2.3.4"
    assert [span.kind for span in find_pii_spans(text)] == ["ip"]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, enumerate(TEXTS))


@pytest.fixture(scope="module")
def results(docs):
    return sorted(sanitise(docs, SETTINGS).collect())


def test_disclosure_score_is_pmi_divided_by_information_content(docs):
    scores = by_key(compute_disclosure_scores(docs, SETTINGS), "entity", "term")
    information_content = math.log(len(TEXTS) / 30)
    for term, n_documents in {"xanthe": 30, "quillby": 31, "the": 90}.items():
        expected = math.log(30 / n_documents / (30 / len(TEXTS))) / information_content
        assert scores["email:ann@example.org", term].disclosure == pytest.approx(
            expected
        )
    assert not any(entity.startswith("ip:") for entity, _ in scores)


def test_high_disclosure_terms_are_generalised_or_removed(results):
    assert results[0].text.endswith("the (q*), [EMAIL] [REMOVED]")
    assert [span.kind for span in results[0].spans] == ["term", "email", "term"]
    assert results[31].text.endswith(" t* medicine f* [REMOVED]")


def test_term_is_masked_in_documents_without_its_entity(results):
    assert results[30][1:] == ("😀 q* came", [("term", 2, 9, "q*")])


def test_duplicates_do_not_inflate_disclosure_and_clean_texts_are_unchanged(results):
    assert results[35].text == "copied word [IP]"
    for doc_id in (55, *range(58, len(TEXTS))):
        assert results[doc_id][1:] == (TEXTS[doc_id] or "", [])


def test_handles_long_texts_and_overlapping_pii_spans(results):
    assert results[56].text.endswith(" +[CARD] or [PHONE].")
    assert [span[:3] for span in results[57].spans] == [
        ("phone", 5, 21),
        ("card", 6, 21),
    ]
    assert results[57].text == "call [PHONE]"


@pytest.mark.parametrize("ids", [[], [None, 1, 1]])
def test_sanitise_preserves_all_rows(spark, ids):
    rows = [(doc_id, f"a@b.org word{i}") for i, doc_id in enumerate(ids)]
    actual = sorted(sanitise(documents(spark, rows)).select("text", "doc_id").collect())
    assert actual == [(f"[EMAIL] word{i}", doc_id) for i, doc_id in enumerate(ids)]
