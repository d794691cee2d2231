"""Discovery of the built-in queries and their reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridloom import plans

QueryFunction = Callable[[SparkSession, str], DataFrame]

SUPPORT_MODULES = {"index", "inputs", "sql_parts"}


def discover_queries() -> dict[str, QueryFunction]:
    """Return the public `(spark, data_dir)` functions in this package's query modules, keyed by name."""
    module_names = {
        module.name for module in pkgutil.iter_modules(plans.__path__)
    } - SUPPORT_MODULES
    modules = [
        importlib.import_module(f"{plans.__name__}.{module_name}")
        for module_name in sorted(module_names)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(function) is module and not name.startswith("_")
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql(query: QueryFunction) -> str | None:
    """Return the DuckDB SQL that defines a query's expected result, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
