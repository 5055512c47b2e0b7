"""Registry of named queries, for the CLI and other callers that look up a query by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gagespark.plans import (
    audits,
    charts,
    database,
    exports,
    live,
    models,
    monitoring,
    study,
    variants,
)

PLAN_MODULES = (
    study,
    charts,
    variants,
    exports,
    database,
    audits,
    monitoring,
    models,
    live,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the plan modules, keyed by name, in definition order."""
    return {
        name: member
        for module in PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
