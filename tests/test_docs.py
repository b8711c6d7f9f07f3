from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from pathlib import Path

from crashcast import plans
from crashcast.catalog import discover_queries

HELPERS = {"defaults", "workspace"}


def test_all_queries_are_documented_and_discoverable():
    names = {
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if not module.name.endswith("_sql")
    }
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in names - HELPERS
    ]
    queries = [
        name
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]
    sections = (
        (Path(__file__).parents[1] / "QUERIES.md").read_text().partition("\n## `")[2]
    )
    assert sorted(re.findall(r"^\| `(\w+)` \|", sections, re.MULTILINE)) == sorted(
        queries
    )
    assert sorted(discover_queries()) == sorted(queries)
