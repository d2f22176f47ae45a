"""Discover the library's entry points: the public functions that take ``(spark, data_dir)`` and return a result."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = ("sources", "jobs", "plans", "streaming", "audits", "analytics", "models")

# Functions with these prefixes are input helpers or private, not entry points.
_EXCLUDED_PREFIXES = ("read_", "stream_", "has_", "open_", "_")


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    entry_points = {}
    for module in _iter_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            matches_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if matches_signature and not name.startswith(_EXCLUDED_PREFIXES):
                entry_points[name] = function
    return dict(sorted(entry_points.items()))


def _iter_modules() -> Iterator[ModuleType]:
    for name in PACKAGES:
        package = importlib.import_module(f"tidemark.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)
