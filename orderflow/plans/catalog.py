"""Discovery and parameter parsing for the predefined queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from orderflow import plans
from orderflow.config import SettingsError
from orderflow.functions.times import utc
from orderflow.sources.cursor import Cursor

Query = Callable[[SparkSession, str], DataFrame]

# String parsers, keyed by the type of the parameter's default value.
_PARAMETER_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: utc,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
    Cursor: lambda timestamp: Cursor(utc(timestamp)),
    type(None): int,
}


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions by name, excluding those in helper modules."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name not in ("catalog", "common"):
            module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return dict(sorted(queries.items()))


def parse_parameters(query: Query, assignments: Iterable[str]) -> dict[str, Any]:
    """Parse strings like ``count=3`` into query arguments. Repeat a name for multiple values."""
    defaults = {
        p.name: p.default for p in [*inspect.signature(query).parameters.values()][2:]
    }
    arguments: dict[str, Any] = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise SettingsError(
                f"{query.__name__} takes {', '.join(defaults) or 'nothing'}"
            )
        default = defaults[name]
        try:
            if isinstance(default, tuple):
                arguments[name] = (
                    *arguments.get(name, ()),
                    _PARAMETER_PARSERS[type(default[0])](text),
                )
            else:
                arguments[name] = _PARAMETER_PARSERS[type(default)](text)
        except ValueError as error:
            raise SettingsError(f"{text!r} is no value for {name}") from error
    return arguments
