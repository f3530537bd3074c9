"""Information-theoretic sanitisation (based on Sanchez and Batet's C-sanitisation, 2016).

The protected *entities* are the direct identifiers (PII) in the corpus and any caller-supplied
phrases. Masking them is not enough if they can be inferred from other words. An entity ``c`` has
information content ``-log p(c)``, of which a term ``t`` discloses ``log(p(c | t) / p(c))``, their
pointwise mutual information. Both are estimated from corpus-wide document frequencies. A term that
discloses too large a fraction of any entity is replaced everywhere by its generalisation, or
redacted if the generalisation also discloses too much.

A *term* is a lowercased word with surrounding punctuation stripped.
"""

import re
import string
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.arrays import run_offsets, iter_text_slices
from cohortscope.llm.grouping import salted_left_join, with_group_aggregates
from cohortscope.llm.identifiers import (
    PII_PREFILTER_PATTERN,
    PII_KINDS,
    Span,
    find_pii_spans,
)
from cohortscope.llm.words import WORD_PATTERN, Words
from cohortscope.session import checkpoint_and_free_shuffles

SPAN_KINDS = (*PII_KINDS, "entity", "term")
PUNCTUATION = string.punctuation + "«»‘’‚“”„¡¿…"
REDACTION_PLACEHOLDER = "[REMOVED]"
BROADCAST_BYTES = 8 * 2**20

# Generalisations are counted alongside terms. No word has this prefix, so the two cannot collide.
GENERALISATION_MARKER = " "

SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "replacement": pa.string(),
    }
)
RESULT_SCHEMA = (
    "doc_id long, text string,"
    " spans array<struct<kind: string, start: long, end: long, replacement: string>>"
)


@dataclass(frozen=True)
class DisclosureSettings:
    """Settings for the protected entities and the disclosure threshold.

    A term co-occurs with an entity if it is at most ``window`` words away. To rule out chance and
    duplicated documents, they must co-occur in at least ``min_contexts`` distinct contexts.
    ``broader`` maps terms to generalisations; any other term is generalised to its first character.
    """

    max_disclosure: float = 0.95
    window: int = 8
    min_contexts: int = 3
    protected: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)


def sanitise(
    docs: DataFrame,
    settings: DisclosureSettings = DisclosureSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, sanitised ``text``, and replaced ``spans`` of the original.

    Span offsets are in code points. Spans are sorted by start, then by kind in ``SPAN_KINDS``
    order. Identifiers of different kinds may overlap, in which case the first replacement is used.

    Null text is treated as empty. Every row is a separate document, even if its id is null or
    duplicated. Texts are never truncated, and other columns are ignored. Empty input returns no
    rows.
    """
    df = docs.select(F.col(id_col).cast("long"), F.coalesce(text_col, F.lit("")))
    df = df.toDF("doc_id", "text")
    high_disclosure = compute_disclosure_scores(df, settings).filter(
        F.col("disclosure") >= settings.max_disclosure
    )
    revealing_terms = checkpoint_and_free_shuffles(
        high_disclosure.select("term").distinct()
    )

    if (
        revealing_terms.agg(F.sum(F.octet_length("term") + 64)).first()[0] or 0
    ) <= BROADCAST_BYTES:
        global_terms = revealing_terms.toArrow()["term"].to_pylist()
        df = df.withColumn("revealing", F.array().cast("array<string>"))
    else:
        global_terms = []
        df = _join_revealing_terms(df, revealing_terms, settings)
    broadcast_terms = docs.sparkSession.sparkContext.broadcast(global_terms)
    return df.mapInArrow(
        partial(_redact_batches, settings, broadcast_terms), RESULT_SCHEMA
    )


def compute_disclosure_scores(
    docs: DataFrame,
    settings: DisclosureSettings = DisclosureSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Return ``entity``, ``term`` and ``disclosure``, the fraction of entity information revealed.

    Disclosure is 1 if the term only occurs with the entity, and null if the entity is in every
    document.
    """
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"))
    n_documents = texts.count()
    mentions = texts.mapInArrow(
        partial(_extract_entity_contexts, settings),
        "entity string, terms array<string>",
    )
    contexts = checkpoint_and_free_shuffles(mentions.groupBy("entity", "terms").count())
    entity_aggs = {"with_entity": F.sum("count"), "contexts": F.count("*")}
    has_min_support = F.col("contexts") >= settings.min_contexts
    contexts = with_group_aggregates(contexts, ["entity"], entity_aggs, "terms").filter(
        has_min_support
    )

    cooccurrences = contexts.withColumn("term", F.explode("terms")).groupBy(
        "entity", "with_entity", "term"
    )
    pairs = cooccurrences.agg(
        F.sum("count").alias("with_both"), F.count("*").alias("contexts")
    )
    partial_counts = texts.mapInArrow(
        partial(_count_terms, settings), "term string, documents long"
    )
    doc_frequencies = partial_counts.groupBy("term").agg(
        F.sum("documents").alias("with_term")
    )
    pairs = salted_left_join(
        checkpoint_and_free_shuffles(pairs.filter(has_min_support)),
        doc_frequencies,
        "term",
        "entity",
    )

    information = F.log(n_documents / F.col("with_entity"))
    mutual_information = information + F.log(F.col("with_both") / F.col("with_term"))
    disclosure = F.try_divide(mutual_information, information)
    return pairs.select("entity", "term", disclosure.alias("disclosure"))


def _join_revealing_terms(
    df: DataFrame, revealing_terms: DataFrame, settings: DisclosureSettings
) -> DataFrame:
    """Join each document to its ``revealing`` terms, for term sets too large to broadcast."""
    df = df.withColumn("row_key", F.xxhash64("doc_id", "text"))
    doc_terms = df.mapInArrow(
        partial(_list_terms, settings), "row_key long, term string"
    )
    flagged = salted_left_join(
        doc_terms, revealing_terms.withColumn("reveals", F.lit(True)), "term", "row_key"
    )
    revealing_by_doc = (
        flagged.filter("reveals")
        .groupBy("row_key")
        .agg(F.collect_set("term").alias("revealing"))
    )
    return df.join(revealing_by_doc, "row_key", "left")


@dataclass(frozen=True)
class _Terms:
    """The term and generalisation of each word in a batch, dictionary-encoded against ``names``."""

    words: Words
    names: pa.Array
    specific: np.ndarray
    general: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, generalisations: Mapping[str, str]) -> "_Terms":
        # A literal mention of a generalisation also counts as an occurrence of it.
        generalisations = {
            form.lower(): form for form in generalisations.values()
        } | dict(generalisations)
        words = Words.of(texts)
        terms = pc.utf8_lower(
            pc.utf8_trim(words.vocabulary.cast(pa.string()), PUNCTUATION)
        )
        lookup_idx = pc.index_in(terms, pa.array(list(generalisations), pa.string()))
        initials = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, 1), "*", ""
        )
        forms = pc.coalesce(
            pa.array(list(generalisations.values()), pa.string()).take(lookup_idx),
            initials,
        )
        forms = pc.binary_join_element_wise(GENERALISATION_MARKER, forms, "")
        encoded = pa.concat_arrays([terms, forms]).dictionary_encode()
        specific, general = np.split(encoded.indices.to_numpy(), 2)
        return cls(
            words, encoded.dictionary, specific[words.codes], general[words.codes]
        )

    def postings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and code of each distinct term and generalisation per text."""
        rows = self.words.rows << 32
        pairs = np.sort(np.concatenate([rows | self.specific, rows | self.general]))
        distinct = pairs[run_offsets(pairs)[:-1]]
        return distinct >> 32, distinct & (2**32 - 1)

    def named(self, row: int, positions: Sequence[int]) -> list[tuple[str, str]]:
        """Return the (term, generalisation) pairs at the given word positions of a text."""
        indices = self.words.bounds[row] + np.array(positions, np.int64)
        columns = [
            self.names.take(codes[indices]).to_pylist()
            for codes in (self.specific, self.general)
        ]
        return list(zip(*columns))


def _find_entity_mentions(
    texts: pa.Array, protected: Sequence[str]
) -> dict[int, list[Span]]:
    """Return protected entity spans keyed by row index, omitting rows with no matches."""
    spans_by_row = defaultdict(list)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)
    ).to_pylist():
        for span in find_pii_spans(texts[row].as_py()):
            spans_by_row[row].append(span)
    if protected:
        alternation = "|".join(map(re.escape, sorted(protected, key=len, reverse=True)))
        phrase_pattern = re.compile(rf"(?<!\w)(?:{alternation})(?!\w)", re.IGNORECASE)
        for row, text in enumerate(texts.to_pylist()):
            for match in phrase_pattern.finditer(text):
                spans_by_row[row].append(
                    Span("entity", *match.span(), REDACTION_PLACEHOLDER)
                )
    return spans_by_row


def _extract_entity_contexts(
    settings: DisclosureSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document and entity, with the surrounding terms and generalisations."""
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in iter_text_slices(batch["text"])
    ):
        mentions = _find_entity_mentions(texts, settings.protected)
        texts = texts.take(pa.array(mentions, pa.int64()))
        terms, contexts = _Terms.of(texts, settings.broader), defaultdict(set)
        for row, (text, spans) in enumerate(zip(texts.to_pylist(), mentions.values())):
            starts, ends = zip(
                *[word.span() for word in re.finditer(WORD_PATTERN, text)]
            )
            for kind, start, end, _ in spans:
                word_start, word_end = bisect_right(ends, start), bisect_left(
                    starts, end
                )
                context_range = range(
                    max(word_start - settings.window, 0),
                    min(word_end + settings.window, len(ends)),
                )
                neighbours = terms.named(
                    row,
                    [pos for pos in context_range if not word_start <= pos < word_end],
                )
                names = {
                    name for term, form in neighbours if term for name in (term, form)
                }
                contexts[row, f"{kind}:{text[start:end].lower()}"] |= names
        if contexts:
            term_lists = pa.array(map(sorted, contexts.values()), pa.list_(pa.string()))
            yield pa.record_batch(
                {"entity": [entity for _, entity in contexts], "terms": term_lists}
            )


def _count_terms(
    settings: DisclosureSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in iter_text_slices(batch["text"])
    ):
        terms = _Terms.of(texts, settings.broader)
        yield pa.record_batch(
            {"term": terms.names, "documents": np.bincount(terms.postings()[1])}
        )


def _list_terms(
    settings: DisclosureSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for sub_batch in (
        batch[chunk] for batch in batches for chunk in iter_text_slices(batch["text"])
    ):
        terms = _Terms.of(sub_batch["text"], settings.broader)
        rows, codes = terms.postings()
        yield pa.record_batch(
            {
                "row_key": sub_batch["row_key"].take(rows),
                "term": terms.names.take(codes),
            }
        )


def _redact_batches(
    settings: DisclosureSettings, shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    global_terms = pa.array(shared.value, pa.string())
    for sub_batch in (
        batch[chunk] for batch in batches for chunk in iter_text_slices(batch["text"])
    ):
        revealing_terms = pa.concat_arrays(
            [global_terms, sub_batch["revealing"].flatten().cast(pa.string())]
        )
        texts, spans_by_row = sub_batch["text"].to_pylist(), _find_entity_mentions(
            sub_batch["text"], settings.protected
        )
        for row, spans in _find_term_spans(
            sub_batch["text"], revealing_terms, settings.broader
        ):
            masked = np.zeros(len(texts[row]), bool)
            for mention in spans_by_row[row]:
                masked[mention.start : mention.end] = True
            spans_by_row[row] += [
                span for span in spans if not masked[span.start : span.end].all()
            ]
        for row, spans in spans_by_row.items():
            spans.sort(key=lambda span: (span.start, SPAN_KINDS.index(span.kind)))
            texts[row] = _replace_spans(texts[row], spans)
        spans = pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(SPAN_TYPE),
        )
        yield pa.record_batch(
            {"doc_id": sub_batch["doc_id"], "text": texts, "spans": spans}
        )


def _find_term_spans(
    texts: pa.Array, revealing_terms: pa.Array, generalisations: Mapping[str, str]
) -> Iterator[tuple[int, list[Span]]]:
    """Yield the row index and term spans of each text that contains revealing terms."""
    terms = _Terms.of(texts, generalisations)
    is_revealing = pc.is_in(terms.names, revealing_terms).to_numpy(zero_copy_only=False)
    hits = np.flatnonzero(is_revealing[terms.specific])
    hit_offsets = np.searchsorted(hits, terms.words.bounds)
    for row in np.flatnonzero(np.diff(hit_offsets)).tolist():
        words = list(re.finditer(WORD_PATTERN, texts[row].as_py()))
        spans = []
        for hit in hits[hit_offsets[row] : hit_offsets[row + 1]]:
            word = words[hit - terms.words.bounds[row]]
            general_code = terms.general[hit]
            start = word.end() - len(word[0].lstrip(PUNCTUATION))
            end = word.start() + len(word[0].rstrip(PUNCTUATION))
            generalisation = (
                terms.names[general_code].as_py().removeprefix(GENERALISATION_MARKER)
            )
            spans.append(
                Span(
                    "term",
                    start,
                    end,
                    (
                        REDACTION_PLACEHOLDER
                        if is_revealing[general_code]
                        else generalisation
                    ),
                )
            )
        yield row, spans


def _replace_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
