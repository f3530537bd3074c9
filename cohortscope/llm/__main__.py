"""Run a built-in corpus query: ``python -m cohortscope.llm``."""

from cohortscope.cli import run_query
from cohortscope.llm.queries import CATALOG

if __name__ == "__main__":
    run_query(
        CATALOG,
        "cohortscope.llm",
        "Prepare a text corpus for training language models.",
    )
