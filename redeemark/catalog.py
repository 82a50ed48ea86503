"""Job discovery for the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from redeemark import plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Find public functions in ``plans`` and ``streaming`` that take a session and a path and return a DataFrame."""
    registry = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name)).items()
            registry |= {
                name: member
                for name, member in members
                if _is_job(member) and member.__module__ == module_info.name
            }
    return registry


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        len(required) == 2
        and required[0] == "spark"
        and signature.return_annotation == "DataFrame"
    )
