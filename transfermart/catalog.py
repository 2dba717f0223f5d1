"""Query discovery. A query is any function whose required parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "streaming", "analytics", "learning")


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package and module order."""
    queries = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"transfermart.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            queries |= get_module_queries(importlib.import_module(module_info.name))
    return queries


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries defined in `module`, keyed by name."""
    return {
        name: value for name, value in vars(module).items() if _is_query(value, module)
    }


def _is_query(member: object, module: ModuleType) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module.__name__:
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]
