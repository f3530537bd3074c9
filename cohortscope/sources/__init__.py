"""Readers and writers for input tables, CSV, job output directories and upsert tables."""
