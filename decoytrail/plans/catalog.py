"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from decoytrail.plans import (
    audits,
    changes,
    loading,
    logged_walks,
    matching,
    models,
    network,
    streams,
    walks,
)

QUERY_MODULES = (
    audits,
    loading,
    matching,
    walks,
    logged_walks,
    network,
    changes,
    streams,
    models,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
