"""Registry of the jobs and queries in all plan packages, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

PLAN_PACKAGES = (
    "tallymill.plans.text",
    "tallymill.plans.records",
    "tallymill.plans.census",
    "tallymill.plans.repositories",
    "tallymill.plans.traffic",
    "tallymill.plans.firewall",
    "tallymill.plans.graph",
    "tallymill.plans.filestore",
    "tallymill.streaming",
)


def get_public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job entry points, which take input and output paths."""
    return get_public_functions(
        *(import_module(f"{package}.jobs") for package in PLAN_PACKAGES)
    )


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries that can run against a table directory."""
    return get_public_functions(
        *(import_module(f"{package}.queries") for package in PLAN_PACKAGES)
    )
