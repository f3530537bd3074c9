"""Pipeline stages of an exam study: ingestion, analysis, exploration and model training.

Each stage takes DataFrames, writes its tables to a ``Workspace`` and returns a summary.
"""
