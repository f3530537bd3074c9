"""Compare every deterministic query with its DuckDB reference SQL."""

from functools import partial
from importlib import import_module

import pytest

from cohortscope.plans.catalog import catalog
from tests.support import assert_same_rows, run_queries_concurrently, run_sql

QUERIES = catalog()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# Queries whose plans change once tables are too large for a single task or a broadcast.
SIZE_DEPENDENT_QUERIES = [
    "category_codes",
    "csv_header_check",
    "csv_infer_schema",
    "describe_markers",
    "exact_gini_tree",
    "marker_spearman_pairs",
    "roc_auc",
    "roc_curve",
    "search_candidate_ranking",
    "site_model_scorecard",
    "site_quality_audit",
    "sort_exams",
    "value_counts",
]


def run_selected_queries(request, spark, data_dir):
    """Run the queries for the selected tests that use the requesting fixture."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in test_items]
    return run_queries_concurrently(
        {name: partial(QUERIES[name], spark, data_dir) for name in query_names}
    )


@pytest.fixture(scope="module")
def ordinary_results(request, spark, small_dir):
    return run_selected_queries(request, spark, small_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    return run_selected_queries(request, spark, awkward_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_typical_data(ordinary_results, small_dir, name):
    assert_same_rows(
        ordinary_results[name].result(), run_sql(small_dir, STATEMENTS[name])
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_case_data(awkward_results, awkward_dir, name):
    assert_same_rows(
        awkward_results[name].result(), run_sql(awkward_dir, STATEMENTS[name])
    )
