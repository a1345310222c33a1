"""Discovery of the jobs that run on a directory of input tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("billsift.plans", "billsift.models", "billsift.streaming")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions by name. A job's first parameters are ``spark, data_dir``."""
    jobs_by_name = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs_by_name |= {
                name: function
                for name, function in members
                if function.__module__ == module.name and _is_job_function(function)
            }
    return jobs_by_name


def _is_job_function(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
