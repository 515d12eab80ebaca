"""Discovery of the jobs that run on a data folder."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from firmfold import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return public `(spark, data_dir)` functions in `plans` and `streaming`, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs |= {
                name: function
                for name, function in members
                if function.__module__ == module.name and _is_job(function)
            }
    return jobs


def writes_output(job: Job) -> bool:
    """Check whether the job writes its own tables, as indicated by an `output` parameter."""
    return "output" in inspect.signature(job).parameters


def _is_job(function: Job) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return leading_params == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )
