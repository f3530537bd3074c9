"""Run a query: ``python -m cohortscope QUERY DATA_DIR OUTPUT_DIR``."""

from cohortscope.cli import main

main()
