"""Registry of named queries. Each takes a session and a data directory and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_QUERY_PACKAGES = ("shoptrail.plans", "shoptrail.streaming")
_SHARED_VIEWS_PATH = Path(__file__).parent / "plans" / "shared_views.sql"
_query_registry: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function as a CLI query under its own name."""
    _query_registry[function.__name__] = function
    return function


def get_all_queries() -> dict[str, Query]:
    """Import the query modules and return all registered queries, sorted by name."""
    for name in _QUERY_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(name).__path__, f"{name}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_query_registry.items()))


def load_reference_sql(function: Query) -> str | None:
    """Load a query's DuckDB reference SQL from `<name>.sql` next to its module, if present.

    The SQL is written for clarity, not for scale. The tests validate each query against it.
    """
    path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    return with_shared_views(path.read_text("utf-8")) if path.exists() else None


def with_shared_views(sql: str) -> str:
    """Prepend the shared view definitions to make a SQL statement self-contained."""
    return f"{_SHARED_VIEWS_PATH.read_text('utf-8')}SELECT * FROM (\n{sql})"
