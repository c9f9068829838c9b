"""Index of all built-in queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PLAN_PACKAGES = (
    "plans.ingestion",
    "plans.cleaning",
    "plans.profiling",
    "plans.features",
    "plans.training",
    "plans.evaluation",
    "plans.registry",
    "plans.scoring",
    "plans.monitoring",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    return {
        name: member
        for module in (
            import_module(f"riskloom.{package}.queries") for package in PLAN_PACKAGES
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
