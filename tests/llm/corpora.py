"""Small synthetic corpora and reference implementations for the tests."""

import os
import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortscope.session import create_small_dataframe

BLANK_TEXTS = [None, "", " \t\n\v\f\r"]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "one",
    "été 漢字 😀 İstanbul ΣΑΣ e\u0301 \u0301x",
    "no\u00a0break \u2003wide \u0085next \x1cfile \x00nul",
    "  two  spaces \n\n and 's it's <|endoftext|> 12 345 ",
]

# Column names that the operators use internally or return.
CONFLICTING_COLUMN_NAMES = (
    "shard score kept size label rank digest row origin identity start length ids root copy epoch"
    " words terms spans vector scope first best lot _salt _section"
).split()


def random_words(
    seed: int, count: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    """Generate random words of four to eight letters."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    """Generate a random text that shares no word sequence with texts from other seeds."""
    return " ".join(random_words(seed, count))


def replace_random_words(text: str, seed: int, n_changes: int) -> str:
    """Replace ``n_changes`` randomly chosen words with new ones."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), n_changes):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, treating ``None`` as empty."""
    return re.findall(r"[^ \t-\r]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus conflicting columns."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, f"doc_id long, text string{extra_schema}")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that expose name collisions in operators, and split into three partitions."""
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_columns).repartition(3)


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def tokenizer_path(name: str) -> str:
    """Return the path to a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    name: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append ``end_id``."""
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]
