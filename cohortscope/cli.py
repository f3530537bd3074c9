"""Command-line interface for running a built-in query on an input and an output directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from cohortscope.plans.catalog import catalog
from cohortscope.session import build_session
from cohortscope.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the exam queries."""
    description = "Profile, clean, screen and model tables of cardiac exams."
    run_query(catalog(), "cohortscope", description, argv)


def run_query(
    queries: Mapping[str, Callable[..., DataFrame]],
    prog: str,
    description: str,
    argv: Sequence[str] | None = None,
) -> None:
    """Run a query, write its output as ``result`` alongside its other tables, and preview it."""
    summaries = {name: query.__doc__.splitlines()[0] for name, query in queries.items()}
    query_help = "\n".join(
        f"  {name}\n      {summary}" for name, summary in summaries.items()
    )
    parser = argparse.ArgumentParser(
        prog=prog,
        description=description,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries, metavar="QUERY", help="one of the queries below"
    )
    parser.add_argument(
        "data_dir", help="folder of the input tables, or of CSV exports"
    )
    parser.add_argument(
        "output_dir", help="folder for the results; name it again to resume a job"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--interval", help="keep a stream running, with batches as in '5 minutes'"
    )
    args = parser.parse_args(argv)

    query = queries[args.query]
    query_params = inspect.signature(query).parameters
    if args.interval and "interval" not in query_params:
        parser.error(f"{args.query} is not a stream, so it takes no --interval")
    kwargs = {
        name: getattr(args, name)
        for name in {"output_dir", "interval"} & query_params.keys()
    }

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cohortscope").setLevel(logging.INFO)
    spark = build_session(args.master)
    result_df = query(spark, args.data_dir, **kwargs)
    Workspace.open(spark, args.query, args.output_dir).write("result", result_df).show()
