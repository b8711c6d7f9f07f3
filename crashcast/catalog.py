"""Discover built-in queries by name and parse their options from strings."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from crashcast import plans
from crashcast.schedule import as_day

Query = Callable[..., DataFrame]

_HELPER_MODULES = ("defaults", "workspace")


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions by name. Each takes a SparkSession and an input directory."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.name not in _HELPER_MODULES
        and not module_info.name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_query_options(
    query: Query, raw_options: Mapping[str, str]
) -> dict[str, object]:
    """Cast each option to the type of its default value. Raise ValueError for unknown options."""
    parameters = inspect.signature(query).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
    if unknown := sorted(raw_options.keys() - defaults.keys()):
        raise ValueError(
            f"{query.__name__} has no option {', '.join(unknown)}; it has {', '.join(defaults) or 'none'}"
        )
    return {
        name: _cast_option(defaults[name], raw_value)
        for name, raw_value in raw_options.items()
    }


def _cast_option(default: object, raw_value: str) -> object:
    if isinstance(default, tuple):
        return tuple(_cast_option(default[0], part) for part in raw_value.split(","))
    if isinstance(default, date):
        return as_day(raw_value)
    return int(raw_value) if isinstance(default, int) else raw_value
