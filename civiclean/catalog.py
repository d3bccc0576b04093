"""Batch job discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from civiclean import plans

Job = Callable[..., DataFrame]


def batch_jobs() -> dict[str, Job]:
    """Return all batch jobs, keyed and sorted by name.

    A job is any public function under ``civiclean.plans`` whose first two parameters are ``spark`` and ``source``.
    """
    jobs = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "source"]:
                jobs[name] = function
    return dict(sorted(jobs.items()))
