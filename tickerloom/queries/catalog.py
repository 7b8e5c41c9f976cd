"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

MODULES = (
    "landing",
    "prices",
    "news",
    "passages",
    "search",
    "users",
    "refresh",
    "audits",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name, in definition order."""
    modules = [import_module(f"{__package__}.{name}") for name in MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_statement(query: Query) -> str | None:
    """Return the query's DuckDB equivalent, or None if it cannot be expressed in SQL."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
