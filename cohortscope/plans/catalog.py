"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortscope.plans import (
    association,
    browsing,
    cleaning,
    correlation,
    distributions,
    encoding,
    evaluation,
    exports,
    modelling,
    monitoring,
    profiling,
    studies,
    upkeep,
)

MODULES = (
    studies,
    exports,
    browsing,
    cleaning,
    encoding,
    profiling,
    distributions,
    association,
    correlation,
    modelling,
    evaluation,
    upkeep,
    monitoring,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
