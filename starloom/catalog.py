"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from starloom import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all public functions taking ``(spark, data_dir)``, excluding ``read_`` helpers."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= _get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _get_module_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
