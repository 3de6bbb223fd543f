"""Job discovery. A job is a public function whose first parameters are ``(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from podium import models, plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the package, keyed by name and ordered by module."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, obj in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(obj)
                    and obj.__module__ == module_info.name
                    and _is_job(obj)
                ):
                    jobs[name] = obj
    return jobs


def _is_job(func: Callable) -> bool:
    return list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
