"""The ready-made queries by name, for the command line."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "sources",
    "selection",
    "model",
    "vocabulary",
    "quality",
    "analytics",
    "learning",
    "streaming",
)


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of each area's ``queries`` module. Each takes a session and a data folder."""
    modules = (import_module(f"cohortloom.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
