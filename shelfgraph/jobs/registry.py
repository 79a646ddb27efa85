"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfgraph.jobs import (
    cleaning,
    filtering,
    full_run,
    loading,
    profiling,
    ranking,
    recommending,
    streams,
    structure,
    updating,
)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    full_run,
    loading,
    filtering,
    cleaning,
    profiling,
    structure,
    ranking,
    recommending,
    updating,
    streams,
)


def _is_job(function: Callable) -> bool:
    """Return whether the function is public and takes exactly ``spark`` and ``data_dir`` positionally."""
    positional_args = inspect.getfullargspec(function).args
    return positional_args == [
        "spark",
        "data_dir",
    ] and not function.__name__.startswith("_")


def discover_jobs() -> dict[str, Job]:
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }
