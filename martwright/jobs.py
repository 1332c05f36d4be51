"""Discover the library's jobs and index them by name.

A job is any public function whose first two parameters are `spark` and `folder` and that returns
a DataFrame, so new jobs appear in the CLI without being registered.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import get_type_hints

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans",
    "quality",
    "profiling",
    "reports",
    "matching",
    "learning",
    "streaming",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"martwright.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name)).values()
            jobs |= {
                member.__name__: member
                for member in members
                if _is_job(member, module_info.name)
            }
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "folder"]
        and get_type_hints(member).get("return") is DataFrame
    )
