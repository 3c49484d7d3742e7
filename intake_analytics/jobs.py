"""Job discovery. A job is a public function whose first parameters are ``spark, sf_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from intake_analytics import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
    }


def describe(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def parameters(job: Job) -> list[str]:
    """Return the names of the job's optional parameters."""
    return list(inspect.signature(job).parameters)[2:]
