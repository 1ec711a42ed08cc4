"""Registry of predefined queries by name, used by the CLI and tests."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetsite import plans


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each ``fleetsite.plans`` subpackage by name, in subpackage order."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.ispkg:
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and name[0] != "_"
                ):
                    queries[name] = member
    return queries
