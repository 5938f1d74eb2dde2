"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cotally.queries import (
    corpora,
    estimates,
    items,
    learning,
    ratings,
    recommendations,
    streams,
    updates,
    words,
)

_QUERY_MODULES = (
    words,
    corpora,
    ratings,
    items,
    recommendations,
    updates,
    streams,
    estimates,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def find_query(name: str) -> Callable[..., DataFrame]:
    """Look up a query by name."""
    if query := all_queries().get(name):
        return query
    raise ValueError(f"there is no query {name!r}; list-queries shows the names")
