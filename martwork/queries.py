"""Query discovery and lookup by name.

A query is a public function whose only required parameters are ``spark`` and ``data_dir``. Most
have a ``sql/<name>.sql`` file next to their module with equivalent DuckDB SQL over the source
tables. It documents the query and serves as the reference implementation in tests.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = (
    "martwork.plans",
    "martwork.lake",
    "martwork.warehouse",
    "martwork.streaming",
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    queries = {}
    for package in map(import_module, _PACKAGES):
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(info.name), inspect.isfunction
            ):
                if function.__module__ == info.name and _is_query(function):
                    queries[name] = function
    return queries


def equivalent_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_query(function: Callable[..., object]) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
