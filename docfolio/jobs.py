"""The catalogue of jobs that the command line offers."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job[Function: Job](function: Function) -> Function:
    """Mark a function of a session and plain parameters as a job. The function itself is left as it is."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Every batch and streaming job, by name."""
    for package in map(
        importlib.import_module, ("docfolio.plans", "docfolio.streaming")
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
