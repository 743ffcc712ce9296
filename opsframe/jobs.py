"""Registry of runnable jobs.

A job is a function `(spark, data_dir, ...) -> DataFrame` that reads its input tables from `data_dir`. Jobs that
write output also accept `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("opsframe.plans", "opsframe.streaming")
_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job, exposing it as a CLI subcommand of the same name."""
    _job_registry[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
