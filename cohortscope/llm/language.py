"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is parsed into the longest phrases that occur in a language's reference text. Encoding a
phrase costs the log of the reference length, so phrase count times that cost estimates the cross
entropy, even across references of different lengths. The lowest-cost language is selected.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.arrays import flatten, lengths_to_row_indices, iter_text_slices
from cohortscope.llm.suffix_automaton import PAD_BYTE, build_automaton, count_phrases

UNDETERMINED = "und"
PASSAGE_BYTES = 256
SLOTS_PER_PASSAGE = 4

# Texts are split into lanes of this size for vectorised parsing, so phrases end at lane boundaries.
LANE_BYTES = 128

# Cap on a language's cost per lane, in bits above the best language for that lane. Without it, a
# short quotation in another script would outweigh the rest of the text.
MAX_EXCESS_BITS = 2 * LANE_BYTES

# Softmax temperature: the cost difference in bits that makes one language e times as likely.
BITS_PER_LOG_ODDS = 16


@dataclass(frozen=True)
class LanguageModel:
    """A broadcast list of each language's name, bits per phrase and suffix automaton."""

    languages: Broadcast

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the text's most likely ``lang`` and a ``score`` from 0 to 1.

        Null texts and texts without letters return ``und`` with score 0, as do all texts if the
        model has no languages. Ties are broken by language name. Texts are never truncated, and
        identical texts get identical results.
        """
        languages = self.languages

        @F.arrow_udf("lang string, score double")
        def cross_parse(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _detect_languages(languages.value, texts[chunk])
                    for chunk in iter_text_slices(texts)
                ]
            )

        return cross_parse(text)


def fit_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    reference_bytes: int = 2**16,
    total_bytes: int = 2**22,
) -> LanguageModel:
    """Build one suffix automaton per language from a sample of its distinct passages.

    The sample depends only on the texts. It is capped at ``reference_bytes`` per language and
    ``total_bytes`` overall; the model is about 30 times that size. Rows with a null language or
    no letters are not sampled, and duplicate rows count once.
    """
    training_df = labelled_df.select(F.col(lang_col).cast("string"), text_col).toDF(
        "lang", "text"
    )
    training_df = training_df.filter("lang IS NOT NULL")
    n_languages = max(training_df.select("lang").distinct().count(), 1)
    n_passages = min(reference_bytes, total_bytes // n_languages) // PASSAGE_BYTES
    if not n_passages:
        raise ValueError(
            f"each of {n_languages} languages needs at least {PASSAGE_BYTES} bytes"
        )

    sample_partition = partial(_sample_passages, SLOTS_PER_PASSAGE * n_passages)
    candidates = training_df.mapInArrow(
        sample_partition, "lang string, slot long, lot long, passage binary"
    )
    slot_minima = candidates.groupBy("lang", "slot").agg(
        F.min(F.struct("lot", "passage")).alias("winner")
    )
    sample = F.slice(F.sort_array(F.collect_list("winner")), 1, n_passages)["passage"]
    references = slot_minima.groupBy("lang").agg(sample.alias("passages"))
    automata = references.mapInArrow(
        _build_automata, "lang string, bits double, edges binary"
    )
    languages = [
        (lang, bits, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for lang, bits, edges in sorted(automata.collect())
    ]
    return LanguageModel(labelled_df.sparkSession.sparkContext.broadcast(languages))


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\p{L}").fill_null(False)


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts and collapse each run of ASCII non-letters to a space, or drop it if leading."""
    data, offsets = flatten(pc.utf8_lower(texts.fill_null("")), np.uint8)
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[offsets] = False
    masked = np.where(
        is_letter, data, follows_letter[:-1] * np.uint8(ord(" "))
    ).tobytes()
    return [
        masked[start:end].replace(b"\0", b"")
        for start, end in zip(offsets, offsets[1:])
    ]


def _sample_passages(
    n_slots: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash passages to a slot and a rank (``lot``), keeping the lowest rank per language and slot."""
    slot_minima: dict[tuple[str, int], tuple[int, bytes]] = {}
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            rows = batch[chunk].filter(_has_letter(batch["text"][chunk]))
            for lang, text in zip(
                rows["lang"].to_pylist(), _normalise_texts(rows["text"])
            ):
                for start in range(0, len(text), PASSAGE_BYTES):
                    passage = text[start : start + PASSAGE_BYTES]
                    rank, slot = divmod(xxhash.xxh3_64_intdigest(passage), n_slots)
                    if rank < slot_minima.get((lang, slot), (math.inf,))[0]:
                        slot_minima[lang, slot] = rank, passage
    if slot_minima:
        columns = zip(*[(*key, *value) for key, value in slot_minima.items()])
        yield pa.record_batch(
            list(map(list, columns)), ["lang", "slot", "lot", "passage"]
        )


def _build_automata(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        reference = b"\n".join(row["passages"])
        # A phrase is encoded as either a position in the reference or one of 256 literal bytes.
        bits = math.log2(len(reference) + 256)
        edges = build_automaton(reference).tobytes()
        yield pa.record_batch({"lang": [row["lang"]], "bits": [bits], "edges": [edges]})


def _detect_languages(
    languages: list[tuple[str, float, np.ndarray]], texts: pa.Array
) -> pa.StructArray:
    names = pa.array([*(name for name, _, _ in languages), UNDETERMINED])
    best_indices = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    has_letter = _has_letter(texts).to_numpy(zero_copy_only=False)
    if languages and has_letter.any():
        lanes, row_indices = _split_into_lanes(
            _normalise_texts(texts.filter(has_letter))
        )
        lane_costs = np.array(
            [bits * count_phrases(edges, lanes) for _, bits, edges in languages]
        )
        capped_costs = np.minimum(lane_costs, lane_costs.min(axis=0) + MAX_EXCESS_BITS)
        costs = np.array(
            [np.bincount(row_indices, lang_costs) for lang_costs in capped_costs]
        )
        best_indices[has_letter] = costs.argmin(axis=0)
        scores[has_letter] = 1 / np.exp(
            (costs.min(axis=0) - costs) / BITS_PER_LOG_ODDS
        ).sum(axis=0)
    return pa.StructArray.from_arrays(
        [names.take(best_indices), scores], ["lang", "score"]
    )


def _split_into_lanes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded byte matrix with one column per lane, and the text index of each lane."""
    n_lanes = [-(-len(text) // LANE_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(n * LANE_BYTES, bytes([PAD_BYTE])) for text, n in zip(texts, n_lanes)
    )
    return np.frombuffer(padded, np.uint8).reshape(
        -1, LANE_BYTES
    ).T.copy(), lengths_to_row_indices(n_lanes)
