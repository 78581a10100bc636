"""Discovery of built-in fraud queries: functions of the form ``(spark, data_dir) -> DataFrame``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = """
    analysis evaluation features learning monitoring plans quality scoring sources streaming
""".split()

_QUERY_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def find_queries() -> dict[str, Query]:
    """Return the query functions keyed by name, excluding plain table readers."""
    packages = (importlib.import_module(f"swipelens.{name}") for name in PACKAGES)
    return {
        name: function
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in inspect.getmembers(importlib.import_module(module.name))
        if inspect.isfunction(function) and function.__annotations__ == _QUERY_SIGNATURE
        if not name.startswith("read_")
    }
