"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from carecensus.plans import (
    classifications,
    cohorts,
    deactivations,
    estimates,
    history,
    learning,
    lifecycle,
    linkage,
    loading,
    practices,
    quality,
    reports,
    streams,
)

JOB_MODULES = (
    reports,
    loading,
    cohorts,
    practices,
    classifications,
    lifecycle,
    deactivations,
    quality,
    history,
    streams,
    linkage,
    estimates,
    learning,
)


def jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions that take ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
