"""Discovery of jobs that can be run by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from lootsmith import models, plans, reports, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in the job packages whose first parameters are ``spark, source``."""
    jobs = {}
    for package in (plans, reports, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(func).parameters)[:2]
                if not name.startswith("_") and leading_params == ["spark", "source"]:
                    jobs[name] = func
    return jobs
